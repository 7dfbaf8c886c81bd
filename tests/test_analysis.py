"""Analyses without reference SQL, checked against brute force or their stated tolerances."""

import datetime as dt
import random

import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from segwise.operators.analysis import order_gaps, shared_phone_groups
from segwise.plans import jobs
from tests.conftest import data_root


def made_up_orders(spark, n_hot=400, n_other=300, seed=3):
    """Made-up dated orders: one key holds most rows, ties and exact repeats included."""
    rnd = random.Random(seed)
    rows = []
    base = dt.datetime(2024, 1, 1)
    for i in range(n_hot):
        t = base + dt.timedelta(hours=rnd.randint(0, 2000))
        rows.append(("desk@x.test", f"s{rnd.randint(1, 3)}", i, t))
        if i % 50 == 0:
            rows.append(("desk@x.test", rows[-1][1], rows[-1][2], t))
    for i in range(n_other):
        t = base + dt.timedelta(hours=rnd.randint(0, 2000))
        rows.append((f"c{rnd.randint(1, 60)}@x.test", f"s{rnd.randint(1, 3)}", 10_000 + i, t))
    return spark.createDataFrame(rows, "email string, source string, source_row long, order_time timestamp_ntz")


def brute_force_gaps(rows):
    out = []
    by_email = {}
    for r in rows:
        by_email.setdefault(r.email, []).append(r)
    for email, rs in by_email.items():
        rs.sort(key=lambda r: (r.order_time, r.source, r.source_row))
        prev = None
        for r in rs:
            gap = None if prev is None else int((r.order_time - prev).total_seconds())
            out.append((email, r.source, r.source_row, r.order_time, prev, gap))
            prev = r.order_time
    return sorted(out, key=repr)


@pytest.mark.parametrize("partitions", [1, 7, 16])
def test_order_gaps_with_a_hot_key_split_across_tasks(spark, partitions):
    df = made_up_orders(spark)
    got = order_gaps(df, partitions=partitions).collect()
    got = sorted((tuple(r) for r in got), key=repr)
    assert got == brute_force_gaps(df.collect())


def test_shared_phone_groups_match_union_find(spark):
    # Made-up phones in three layouts; a chain links e1-e2-e3 transitively.
    rows = [
        ("e1@x", "0900-000-001"), ("e2@x", "0900000001"), ("e2@x", "+886 900 000 002"),
        ("e3@x", "0900000002"), ("e4@x", "0900000009"), ("e5@x", "12345"), ("e6@x", "12345"),
        ("e7@x", None), ("e8@x", "0900000009"), ("e8@x", "0900000009"),
    ]
    df = spark.createDataFrame(rows, "email string, phone string")
    got = {r.email: (r.group_id, r.group_size) for r in shared_phone_groups(df).collect()}
    assert got == {
        "e1@x": ("e1@x", 3), "e2@x": ("e1@x", 3), "e3@x": ("e1@x", 3),
        "e4@x": ("e4@x", 2), "e8@x": ("e4@x", 2),
    }


def test_shared_phone_groups_on_tables_are_components(spark):
    d = f"{data_root()}/sf0.001"
    groups = shared_phone_groups_rows = jobs.shared_phone_groups(spark, d).collect()
    by_group = {}
    for r in shared_phone_groups_rows:
        by_group.setdefault(r.group_id, []).append(r)
    for gid, members in by_group.items():
        assert min(m.email for m in members) == gid
        assert all(m.group_size == len(members) > 1 for m in members)
    assert len(groups) == sum(len(m) for m in by_group.values())


def test_approx_distinct_within_tolerance(spark):
    d = f"{data_root()}/sf0.01"
    est = {r.source: r.customers_estimate for r in jobs.approx_distinct_customers_by_source(spark, d).collect()}
    exact = {r.source: r.n for r in jobs.load_orders(spark, d).groupBy("source").agg(F.count_distinct("email").alias("n")).collect()}
    assert est.keys() == exact.keys()
    for s, n in exact.items():
        if n < 100:
            assert abs(est[s] - n) <= 1
        else:
            assert abs(est[s] - n) <= 0.05 * n


def test_approx_quantile_edges_within_rank_tolerance(spark):
    d = f"{data_root()}/sf0.01"
    metrics = jobs.customer_metrics(spark, d)
    got = jobs.approx_quantile_edges(spark, d).collect()
    for r in got:
        vals = sorted(x[0] for x in metrics.select(F.col(r.measure).cast("double")).where(F.col(r.measure).isNotNull()).collect())
        n = len(vals)
        target = r.p * (n - 1)
        positions = [i for i, v in enumerate(vals) if v == r.value]
        assert positions, (r.measure, r.p)
        assert min(abs(i - target) for i in positions) <= 0.01 * n
        if r.p in (0.0, 1.0):
            assert r.value == (vals[0] if r.p == 0 else vals[-1])


def test_repurchase_model_auc(spark):
    d = f"{data_root()}/sf0.01"
    pred = jobs.repurchase_model(spark, d)
    assert pred.where((F.col("probability") < 0) | (F.col("probability") > 1)).count() == 0
    auc = BinaryClassificationEvaluator(rawPredictionCol="probability", labelCol="label").evaluate(
        pred.withColumn("label", F.col("label").cast("double"))
    )
    assert auc >= 0.70


def test_kmeans_assigns_every_customer(spark):
    d = f"{data_root()}/sf0.001"
    clusters = jobs.kmeans_customer_clusters(spark, d)
    assert clusters.count() == jobs.customer_metrics(spark, d).count()
    assert clusters.where(F.col("cluster").isNull()).count() == 0


def test_recommendations_are_new_works(spark):
    d = f"{data_root()}/sf0.001"
    recs = jobs.next_source_recommendation(spark, d)
    joined = jobs.participation_pairs(spark, d).select("email", "source")
    assert recs.join(joined, ["email", "source"]).count() == 0
    assert recs.groupBy("email").count().where(F.col("count") > 3).count() == 0
