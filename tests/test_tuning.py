import datetime as dt
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidings import store
from tidings.operators.metrics import grouped_auc
from tidings.plans import rated, sentiment, tuning
from tidings.plans.corpus import complete_corpus
from tidings.sources.tables import read_table


def test_variants_of_a_post_share_a_fold(spark, sf001):
    corpus = complete_corpus(read_table(spark, sf001, "training_posts"))
    folds, rows = defaultdict(set), 0
    for r in tuning.with_folds(corpus).select("id", "fold").collect():
        folds[r.id].add(r.fold)
        rows += 1
    assert rows == corpus.count() and all(len(f) == 1 for f in folds.values())
    sizes = np.bincount([min(f) for f in folds.values()])
    assert len(sizes) == 3 and sizes.max() - sizes.min() <= 1


def test_best_penalty_is_refitted_and_saved_apart(spark, sf0001):
    report = tuning.tune_sentiment_model(spark, sf0001).collect()
    rows = complete_corpus(read_table(spark, sf0001, "training_posts")).count()
    assert [r.penalty for r in report] == [0.0, 0.01, 0.1, 1.0] and {r.rows_tested for r in report} == {rows}
    chosen = [r for r in report if r.chosen]
    assert len(chosen) == 1 and (chosen[0].accuracy, chosen[0].penalty) == max((r.accuracy, r.penalty) for r in report)
    model = store.saved_model(spark, tuning.MODEL_NAME, sf0001)
    assert model.stages[-2].getRegParam() == chosen[0].penalty
    assert tuning.MODEL_NAME != sentiment.MODEL_NAME


@pytest.mark.parametrize("partitions", [1, 7])
def test_auc_equals_brute_force_with_ties(spark, partitions):
    rng = np.random.default_rng(1)
    rows = [(int(g), float(s), bool(p)) for g, s, p in zip(rng.integers(0, 3, 900), rng.integers(0, 25, 900) / 8, rng.random(900) < 0.3, strict=True)]
    rows += [(7, 0.5, True), (8, 0.5, False), (9, 0.5, True), (9, 0.5, False)]
    df = spark.createDataFrame(rows, "g long, s double, p boolean").repartition(partitions)
    found = {r.g: r.auc for r in grouped_auc(df, "g", "s", F.col("p")).collect()}
    for g in {r[0] for r in rows}:
        pos, neg = ([s for h, s, p in rows if h == g and p == side] for side in (True, False))
        won = [(a > b) + (a == b) / 2 for a in pos for b in neg]
        assert found[g] == (pytest.approx(np.mean(won), abs=1e-12) if won else None)


def test_backtest_trains_on_earlier_days_only(spark, sf001):
    table = read_table(spark, sf001, "rated_posts")
    report = rated.backtest(table).collect()
    days = sorted(r.date for r in table.select(rated.parse_pdt_date("date").alias("date")).dropna().distinct().collect())
    first = days[int(0.7 * len(days))]
    later = table.where(rated.parse_pdt_date("date") >= F.lit(first)).count()
    assert sum(r.rows for r in report) == later
    assert min(r.week_start for r in report) == first - dt.timedelta(days=first.weekday())
    assert all(0 <= r.accuracy <= 1 and 0 <= r.auc <= 1 for r in report)
    # Labels of later days change no prediction: with all of them turned round, what was right is wrong.
    late = rated.parse_pdt_date("date") >= F.lit(first)
    turned = rated.backtest(table.withColumn("target", F.when(late, 4 - F.col("target")).otherwise(F.col("target"))))
    wrong = {r.week_start: r.accuracy for r in turned.collect()}
    assert all(wrong[r.week_start] == pytest.approx(1 - r.accuracy, abs=0.05) for r in report)
