"""Invariants of the scores on the stored tables."""

import pytest
from pyspark.sql import functions as F

from segwise.operators.metrics import customer_metrics
from segwise.operators.scoring import fit_edges, score_customers
from segwise.plans import jobs
from segwise.plans.common import orders_for_scoring
from tests.conftest import data_root


@pytest.fixture(scope="module")
def scores(spark):
    return jobs.segment_customers(spark, f"{data_root()}/sf0.01").cache()


def test_frequency_at_most_times(scores):
    assert scores.where(F.col("frequency") > F.col("times")).count() == 0


def test_source_counts_sum_to_times(spark, scores):
    counts = jobs.participation_counts(spark, f"{data_root()}/sf0.01").groupBy("email").agg(
        F.sum("orders").alias("s"), F.count(F.lit(1)).alias("k"))
    joined = scores.join(counts, "email")
    assert joined.count() == scores.count()
    assert joined.where((F.col("s") != F.col("times")) | (F.col("k") != F.col("frequency"))).count() == 0


@pytest.mark.parametrize("measure,score", [("monetary", "m_score"), ("times", "t_score"), ("average", "a_score")])
def test_scores_monotone_and_equal_for_equal_values(scores, measure, score):
    rows = sorted((r[measure], r[score]) for r in scores.select(measure, score).collect())
    for (v1, s1), (v2, s2) in zip(rows, rows[1:]):
        assert s1 <= s2
        if v1 == v2:
            assert s1 == s2


def test_scores_do_not_depend_on_partitioning(spark, scores):
    orders = orders_for_scoring(spark, f"{data_root()}/sf0.01")
    import datetime as dt

    shuffled = orders.repartition(13, F.rand(seed=5)).sortWithinPartitions(F.rand(seed=9))
    metrics = customer_metrics(shuffled, dt.date(2026, 7, 1)).cache()
    again = score_customers(metrics, fit_edges(metrics))
    a = {tuple(r) for r in scores.collect()}
    b = {tuple(r) for r in again.collect()}
    assert a == b


def test_stored_run_report_matches_quality_report(spark):
    d = f"{data_root()}/sf0.001"
    scores = jobs.segment_customers(spark, d)
    scores_dir = scores.inputFiles()[0].rsplit("/", 1)[0]
    report = spark.read.parquet(scores_dir.rsplit("/", 1)[0] + "/report").collect()
    assert [tuple(r) for r in report] == [tuple(r) for r in jobs.quality_report(spark, d).collect()]
