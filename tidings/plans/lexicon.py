"""Jobs that judge and apply the sentiment lexicon on their own."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidings.operators import lexicon as lex
from tidings.plans.corpus import complete_corpus
from tidings.plans.posts import lexicon_scores_sql
from tidings.sources.tables import read_table


def lexicon_word_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """One polarity and subjectivity per lexicon word: the means over its senses."""
    return lex.word_scores(read_table(spark, data_dir, "lexicon"))


def lexicon_label_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per human label of the labelled corpus: rows, mean lexicon polarity and the
    shares of rows the lexicon calls positive and negative."""
    rows = complete_corpus(read_table(spark, data_dir, "training_posts")).select("str_target", "text")
    scored = lex.add_lexicon_scores(rows, "text", read_table(spark, data_dir, "lexicon"))
    return scored.groupBy(F.col("str_target").alias("label")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg("polarity").alias("mean_polarity"),
        (F.count_if(F.col("polarity") > 0) / F.count(F.lit(1))).alias("positive_share"),
        (F.count_if(F.col("polarity") < 0) / F.count(F.lit(1))).alias("negative_share"),
    )


LEXICON_WORD_SCORES_SQL = """
SELECT word, CAST(count(*) AS BIGINT) AS senses, avg(polarity) AS polarity, avg(subjectivity) AS subjectivity
FROM lexicon GROUP BY word
"""

LEXICON_LABEL_AGREEMENT_SQL = f"""
WITH rows AS (SELECT row_number() OVER () AS rid, str_target, text FROM training_posts
              WHERE id IS NOT NULL AND dontknow IS NOT NULL AND str_target IS NOT NULL AND text IS NOT NULL),
     scored AS ({lexicon_scores_sql("SELECT rid, text FROM rows")})
SELECT rows.str_target AS label, CAST(count(*) AS BIGINT) AS rows, avg(polarity) AS mean_polarity,
       count(*) FILTER (WHERE polarity > 0) / count(*) AS positive_share,
       count(*) FILTER (WHERE polarity < 0) / count(*) AS negative_share
FROM rows JOIN scored USING (rid) GROUP BY rows.str_target
"""
