"""Command line: run one job over a data folder.

    python -m tidings list
    python -m tidings run evaluate_holdout --data /data/tables --show 20
    spark-submit --py-files tidings.zip tidings/cli.py run keyword_sentiment_summary \
        --data s3a://bucket/tables --out s3a://bucket/out/summary

    python -m tidings stream live_feed --data /data/tables --state /data/live --seconds 3600

``stream`` starts a streaming job, or resumes it from its state folder.  Models are
kept below ``--models`` (or the ``spark.tidings.models`` setting), so that a later run
scores with a model that an earlier one trained.

The session comes from ``SparkSession.builder.getOrCreate()``, so master,
memory and ``spark.checkpoint.dir`` are whatever spark-submit or the
environment configure.
"""

from __future__ import annotations

import argparse
import sys
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession


def jobs() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Every job of the form ``job(spark, data_dir) -> DataFrame``, by name."""
    from tidings.plans import authors, cascades, contacts, corpus, feed, lexicon, posts, rated, relay_lines, sentiment, trends, tuning
    from tidings.streaming import queries as streams

    return {
        "clean_stream_lines": relay_lines.clean_stream_lines,
        "split_relay_lines": relay_lines.split_relay_lines,
        "flatten_line_breaks": relay_lines.flatten_line_breaks,
        "strip_line_urls": relay_lines.strip_line_urls,
        "strip_line_mentions": relay_lines.strip_line_mentions,
        "strip_line_hash_marks": relay_lines.strip_line_hash_marks,
        "strip_line_repost_marker": relay_lines.strip_line_repost_marker,
        "strip_line_colons": relay_lines.strip_line_colons,
        "strip_line_quotes": relay_lines.strip_line_quotes,
        "keep_line_alnum_comma": relay_lines.keep_line_alnum_comma,
        "training_null_profile": corpus.training_null_profile,
        "rated_null_profile": corpus.rated_null_profile,
        "contacts_null_profile": corpus.contacts_null_profile,
        "complete_training_rows": corpus.complete_training_rows,
        "normalized_training_corpus": corpus.normalized_training_corpus,
        "rated_dates": corpus.rated_dates,
        "corpus_label_index": corpus.corpus_label_index,
        "tokenized_corpus": corpus.tokenized_corpus,
        "corpus_without_stop_words": corpus.corpus_without_stop_words,
        "corpus_vocabulary": corpus.corpus_vocabulary,
        "corpus_term_counts": corpus.corpus_term_counts,
        "rated_vocabulary": corpus.rated_vocabulary,
        "extract_feed_fields": feed.extract_feed_fields,
        "quarantined_feed_records": feed.quarantined_feed_records,
        "feed_long_form_lines": feed.feed_long_form_lines,
        "feed_health_report": feed.feed_health_report,
        "long_form_posts": posts.long_form_posts,
        "post_text_with_fallback": posts.post_text_with_fallback,
        "frame_posts_as_lines": posts.frame_posts_as_lines,
        "keyword_match_posts": posts.keyword_match_posts,
        "store_sentiment_scores": posts.store_sentiment_scores,
        "keyword_sentiment_summary": posts.keyword_sentiment_summary,
        "approx_top_terms": posts.approx_top_terms,
        "lexicon_word_scores": lexicon.lexicon_word_scores,
        "lexicon_label_agreement": lexicon.lexicon_label_agreement,
        "hourly_keyword_sentiment": trends.hourly_keyword_sentiment,
        "author_sentiment": trends.author_sentiment,
        "delivery_lag_profile": trends.delivery_lag_profile,
        "vocabulary_drift": trends.vocabulary_drift,
        "rank_mentioned_authors": authors.rank_mentioned_authors,
        "train_sentiment_model": sentiment.train_sentiment_model,
        "evaluate_holdout": sentiment.evaluate_holdout,
        "per_class_metrics": sentiment.per_class_metrics,
        "confusion_counts": sentiment.confusion_counts,
        "score_unlabelled_posts": sentiment.score_unlabelled_posts,
        "scored_posts_to_csv": sentiment.scored_posts_to_csv,
        "predicted_label_counts": sentiment.predicted_label_counts,
        "posts_to_label": sentiment.posts_to_label,
        "tune_sentiment_model": tuning.tune_sentiment_model,
        "train_rated_model": rated.train_rated_model,
        "backtest_rated_model": rated.backtest_rated_model,
        "repost_cascades": cascades.repost_cascades,
        "seeded_shuffle_contacts": contacts.seeded_shuffle_contacts,
        "split_and_export_contacts": contacts.split_and_export_contacts,
        "approx_train_test_split": contacts.approx_train_test_split,
        "split_sizes": contacts.split_sizes,
        "train_boosted_trees": contacts.train_boosted_trees,
        "score_boosted_trees": contacts.score_boosted_trees,
        "boosted_trees_validation_curve": contacts.boosted_trees_validation_curve,
        "boosted_trees_report": contacts.boosted_trees_report,
        "stream_clean_to_csv": streams.stream_clean_to_csv,
        "replay_cleaned_csv": streams.replay_cleaned_csv,
        "preview_captured_posts": streams.preview_captured_posts,
        "score_captured_stream": streams.score_captured_stream,
        "stream_score_fan_out": streams.stream_score_fan_out,
        "score_live_feed": streams.score_live_feed,
        "stream_trending_tags": streams.stream_trending_tags,
        "stream_lexicon_scores": streams.stream_lexicon_scores,
        "relay_feed_to_lines": streams.relay_feed_to_lines,
        "stream_keyword_relay": streams.stream_keyword_relay,
    }


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="tidings", description="Run a tidings job over a folder of tables.")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job")
    run.add_argument("--data", required=True, help="folder holding <table>.parquet")
    run.add_argument("--out", help="write the result here as Parquet")
    run.add_argument("--show", type=int, default=0, help="print this many rows of the result")
    stream = sub.add_parser("stream", help="start or resume a streaming job")
    stream.add_argument("job")
    stream.add_argument("--data", required=True, help="folder holding <table>.parquet")
    stream.add_argument("--state", required=True, help="folder for the job's outputs and checkpoints")
    stream.add_argument("--seconds", type=float, help="stop after this time; by default when the available input is used up")
    for command in (run, stream):
        command.add_argument("--models", help="folder where models are saved and looked up")
    args = parser.parse_args(argv)

    if args.command == "list":
        print("\n".join(sorted(jobs())))
        return 0
    if args.command == "stream":
        from tidings.streaming.launch import LAUNCHERS, run_stream

        registry = LAUNCHERS
    else:
        registry = jobs()
    if args.job not in registry:
        parser.error(f"unknown job {args.job!r}; there are {', '.join(sorted(registry))}")
    spark = SparkSession.builder.appName(f"tidings-{args.job}").getOrCreate()
    if args.models:
        spark.conf.set("spark.tidings.models", args.models)
    if args.command == "stream":
        run_stream(spark, registry[args.job], args.data, args.state.rstrip("/"), args.seconds)
        return 0
    result = registry[args.job](spark, args.data)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    if args.show:
        result.show(args.show, truncate=False)
    if not args.out and not args.show:
        result.write.format("noop").mode("overwrite").save()
    return 0


if __name__ == "__main__":
    sys.exit(main())
