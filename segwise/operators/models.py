"""Learned views of customers: repurchase propensity, clusters, next works.

Features are built with DataFrame aggregations; models are Spark ML
estimators, fitted and applied on the executors.
"""

from __future__ import annotations

import calendar
import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FEATURES = ("f_recency", "f_tenure", "f_times", "f_frequency", "f_monetary", "f_recent", "f_recent_sources")


def signed_log(c: Column) -> Column:
    return F.signum(c) * F.log1p(F.abs(c))


def history_features(dated: DataFrame, cutoff: dt.date) -> DataFrame:
    """Per customer with an order before ``cutoff``: features of that history only."""
    before = dated.where(F.col("order_time") < F.lit(cutoff))
    recent = F.col("order_time") >= F.lit(cutoff - dt.timedelta(days=365))
    per = before.groupBy("email").agg(
        F.max("order_time").alias("last"),
        F.min("order_time").alias("first"),
        F.count(F.lit(1)).alias("times"),
        F.size(F.collect_set("source")).alias("frequency"),
        F.sum("amount").cast("double").alias("monetary"),
        F.count_if(recent).alias("recent"),
        F.size(F.collect_set(F.when(recent, F.col("source")))).alias("recent_sources"),
    )
    return per.select(
        "email",
        F.log1p(F.datediff(F.lit(cutoff), F.to_date("last")).cast("double")).alias("f_recency"),
        F.log1p(F.datediff(F.lit(cutoff), F.to_date("first")).cast("double")).alias("f_tenure"),
        F.log1p(F.col("times").cast("double")).alias("f_times"),
        F.log1p(F.col("frequency").cast("double")).alias("f_frequency"),
        signed_log(F.col("monetary")).alias("f_monetary"),
        F.log1p(F.col("recent").cast("double")).alias("f_recent"),
        F.log1p(F.col("recent_sources").cast("double")).alias("f_recent_sources"),
    )


def ordered_within(dated: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Customers with an order in [start, end)."""
    window = (F.col("order_time") >= F.lit(start)) & (F.col("order_time") < F.lit(end))
    return dated.where(window).select("email").distinct().withColumn("label", F.lit(1))


def add_months(d: dt.date, months: int) -> dt.date:
    """The same day ``months`` later, or the last day of a month that is shorter."""
    y, m = divmod(d.month - 1 + months, 12)
    return dt.date(d.year + y, m + 1, min(d.day, calendar.monthrange(d.year + y, m + 1)[1]))


def repurchase_model(dated: DataFrame, cutoff: dt.date, horizon_months: int = 12) -> DataFrame:
    """Probability that a customer orders within ``horizon_months`` after ``cutoff``.

    The model is fitted one horizon earlier: features up to
    ``cutoff - horizon`` and labels from the horizon that ends at
    ``cutoff``, so no order at or after ``cutoff`` is seen while fitting.
    ``label`` is the outcome observed after ``cutoff``.
    """
    train_cut = add_months(cutoff, -horizon_months)
    train = history_features(dated, train_cut).join(ordered_within(dated, train_cut, cutoff), "email", "left")
    train = train.withColumn("label", F.coalesce("label", F.lit(0)).cast("double"))
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=list(FEATURES), outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=100, regParam=0.001),
    ])
    model = pipeline.fit(train)
    score = history_features(dated, cutoff).join(
        ordered_within(dated, cutoff, add_months(cutoff, horizon_months)), "email", "left"
    )
    scored = model.transform(score.withColumn("label", F.coalesce("label", F.lit(0)).cast("double")))
    return scored.select(
        "email",
        F.col("label").cast("int").alias("label"),
        vector_to_array("probability").getItem(1).alias("probability"),
    )


def kmeans_clusters(scores: DataFrame, k: int = 5, seed: int = 7) -> DataFrame:
    """Cluster customers on their five measures (log-scaled, standardized)."""
    feats = scores.select(
        "email", "segment_code", "recency", "frequency", "monetary", "times", "average",
        F.log1p(F.coalesce(F.col("recency"), F.lit(0)).cast("double")).alias("k_recency"),
        F.col("recency").isNull().cast("double").alias("k_undated"),
        F.log1p(F.col("frequency").cast("double")).alias("k_frequency"),
        signed_log(F.col("monetary")).alias("k_monetary"),
        F.log1p(F.col("times").cast("double")).alias("k_times"),
        signed_log(F.col("average")).alias("k_average"),
    )
    cols = ["k_recency", "k_undated", "k_frequency", "k_monetary", "k_times", "k_average"]
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=cols, outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
        KMeans(featuresCol="features", predictionCol="cluster", k=k, seed=seed, maxIter=50),
    ])
    model = pipeline.fit(feats)
    return model.transform(feats).select(
        "email", F.col("cluster").cast("int").alias("cluster"), "segment_code",
        "recency", "frequency", "monetary", "times", "average",
    )


def next_source_recommendation(pairs: DataFrame, overlap: DataFrame, catalog: DataFrame, n: int = 3) -> DataFrame:
    """Up to ``n`` works per customer that they have not joined, by co-participation.

    A candidate's score sums, over the customer's works, the share of that
    work's customers who also joined the candidate. These shares are per pair
    of works, so the catalog squared bounds them: they travel to the customers
    as one row, and each customer's candidates are scored and ranked in place.
    """
    sizes = pairs.groupBy("source").agg(F.count(F.lit(1)).alias("customers"))
    both = overlap.select(F.col("source_a").alias("a"), F.col("source_b").alias("b"), "shared_customers").unionByName(
        overlap.select(F.col("source_b").alias("a"), F.col("source_a").alias("b"), "shared_customers")
    )
    lift = both.join(sizes.withColumnRenamed("source", "a"), "a").groupBy("a").agg(
        F.map_from_entries(F.collect_list(F.struct("b", F.col("shared_customers") / F.col("customers")))).alias("to")
    )
    rows = lift.agg(F.array_sort(F.collect_set("a")).alias("works"), F.collect_list(F.struct("a", "to")).alias("rows"))
    # Each work's shares in the order of ``works``; 0 where no customer joined both.
    shares = F.transform("rows", lambda r: F.struct(
        r["a"], F.transform("works", lambda b: F.coalesce(F.element_at(r["to"], b), F.lit(0.0)))
    ))
    table = rows.select("works", F.map_from_entries(shares).alias("shares"))

    known = F.filter("joined", lambda a: F.array_contains("works", a))
    scores = F.aggregate(
        known, F.transform("works", lambda _: F.lit(0.0)),
        lambda total, a: F.zip_with(total, F.element_at("shares", a), lambda x, y: x + y),
    )
    fresh = F.filter(
        F.zip_with("works", scores, lambda b, score: F.struct((-score).alias("cost"), b.alias("b"))),
        lambda c: (c["cost"] < 0) & ~F.array_contains("joined", c["b"]),
    )
    sets = pairs.groupBy("email").agg(F.sort_array(F.collect_set("source")).alias("joined"))
    top = sets.crossJoin(F.broadcast(table)).select(
        "email", F.posexplode(F.slice(F.array_sort(fresh), 1, n)).alias("place", "best")
    )
    titles = catalog.select(F.col("source").alias("b"), "work_id", "title")
    return top.select("email", (F.col("place") + 1).alias("rank"), "best.b", (-F.col("best.cost")).alias("score")).join(
        F.broadcast(titles), "b", "left"
    ).select("email", "rank", F.col("b").alias("source"), "work_id", "title", "score")
