"""Reports over valid orders and customer scores.

Global reports are single aggregations combined map-side; per-group
rankings use ``row_number`` filters, which Spark turns into a partial
top-k before the shuffle, so a large group never sends all its rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from segwise.config import DEFAULT_RULES, MEASURE_COLUMNS, SheetRules
from segwise.operators.scoring import FittedEdges


def dataset_overview(orders: DataFrame) -> DataFrame:
    """Orders, customers and sources, before and after dropping unparsed amounts."""
    scored = F.col("amount").isNotNull()
    pairs = orders.groupBy("email", "source").agg(F.count(F.lit(1)).alias("n"), F.count_if(scored).alias("n_scored"))
    zero = F.lit(0).cast("bigint")
    # The sets of sources are bounded by the catalog.
    return pairs.agg(
        F.coalesce(F.sum("n"), zero).alias("orders"),
        F.count_distinct("email").alias("customers"),
        F.size(F.collect_set("source")).cast("bigint").alias("sources"),
        F.coalesce(F.sum("n_scored"), zero).alias("scored_orders"),
        F.count_distinct(F.when(F.col("n_scored") > 0, F.col("email"))).alias("scored_customers"),
        F.size(F.collect_set(F.when(F.col("n_scored") > 0, F.col("source")))).cast("bigint").alias("scored_sources"),
    )


def source_counts(orders: DataFrame) -> DataFrame:
    """Orders per source, largest first, ties by label; positions from 1.

    The window runs over one row per source (a bounded catalog).
    """
    counts = orders.groupBy("source").agg(F.count(F.lit(1)).alias("orders"))
    w = Window.orderBy(F.col("orders").desc(), F.col("source").asc())
    return counts.select("source", "orders", F.row_number().over(w).cast("int").alias("position"))


def list_sources(scored: DataFrame) -> DataFrame:
    """Sources with at least one scored order in code-point order, numbered from 1."""
    distinct = scored.select("source").distinct()
    w = Window.orderBy(F.col("source").asc())
    return distinct.select(F.row_number().over(w).cast("int").alias("position"), "source")


def participation_pairs(scored: DataFrame) -> DataFrame:
    """Distinct (customer, source) pairs, flagged 1."""
    return scored.select("email", "source").distinct().withColumn("participated", F.lit(1))


def participation_counts(scored: DataFrame) -> DataFrame:
    """Orders per (customer, source); absent pairs stand for 0."""
    return scored.groupBy("email", "source").agg(F.count(F.lit(1)).alias("orders"))


def participation_matrix(scored: DataFrame, sources: list[str]) -> DataFrame:
    """One row per customer and one order-count column per source (0 when absent).

    The source list is passed in, so the pivot is one aggregation with a
    conditional count per column and needs no extra pass to find values.
    """
    return scored.groupBy("email").agg(
        *[F.count_if(F.col("source") == F.lit(s)).alias(s) for s in sources]
    )


QUALITY_COLUMNS = ("bad_amounts", "undated_orders", "r_missing", "customers", "with_phone")


def quality_report(orders: DataFrame, scores: DataFrame) -> DataFrame:
    """Bad amounts, undated scored orders, customers without R, customers, phone coverage."""
    return quality_summary(orders.agg(
        F.count_if(F.col("amount").isNull()).alias("bad_amounts"),
        F.count_if(F.col("amount").isNotNull() & F.col("order_time").isNull()).alias("undated_orders"),
    ), scores)


def quality_summary(order_counts: DataFrame, scores: DataFrame) -> DataFrame:
    """The quality row from a one-row (bad_amounts, undated_orders) table and the scores.

    The order-side and customer-side counts are two one-row aggregates,
    stacked and folded into one row.
    """
    null = F.lit(None).cast("bigint")
    order_side = order_counts.select("bad_amounts", "undated_orders", *[null.alias(c) for c in QUALITY_COLUMNS[2:]])
    score_side = scores.agg(
        F.count_if(F.col("r_score") == -1).alias("r_missing"),
        F.count(F.lit(1)).alias("customers"),
        F.count_if(F.col("phone") != "").alias("with_phone"),
    ).select(*[null.alias(c) for c in QUALITY_COLUMNS[:2]], "*")
    stacked = order_side.select(*QUALITY_COLUMNS).unionByName(score_side.select(*QUALITY_COLUMNS))
    return stacked.agg(*[F.max(c).cast("bigint").alias(c) for c in QUALITY_COLUMNS])


def deidentified_scores(scores: DataFrame) -> DataFrame:
    """Measures, scores and code only: no email, name or phone."""
    return scores.select(*MEASURE_COLUMNS)


def score_preview(scores: DataFrame, n: int = 5) -> DataFrame:
    """Segment codes of the first ``n`` customers in email order (top-k, not a full sort)."""
    first = scores.select("email", "segment_code").orderBy("email").limit(n)
    w = Window.orderBy("email")
    return first.select(F.row_number().over(w).cast("int").alias("position"), "segment_code")


def score_distribution(scores: DataFrame, edges: FittedEdges) -> DataFrame:
    """Customers per (measure, score). M, T and A list every fitted score, 0 when empty."""
    spark = scores.sparkSession
    long = scores.select(
        F.explode(F.array(*[
            F.struct(F.lit(m).alias("measure"), F.col(f"{m.lower()}_score").alias("score")) for m in "RFMTA"
        ])).alias("s")
    ).select("s.*")
    counts = long.groupBy("measure", "score").agg(F.count(F.lit(1)).alias("customers"))
    domain = spark.createDataFrame(
        [(m, i) for m in "MTA" for i in range(1, edges.bins(m) + 1)], "measure string, score int"
    )
    full = counts.join(domain, ["measure", "score"], "full_outer")
    return full.select("measure", F.col("score").cast("int"), F.coalesce("customers", F.lit(0)).cast("bigint").alias("customers"))


def segment_sizes(scores: DataFrame) -> DataFrame:
    """Customers, total spend and share per segment code (spend summed exactly)."""
    per_code = scores.groupBy("segment_code").agg(
        F.count(F.lit(1)).alias("customers"),
        F.sum(F.col("monetary").cast("decimal(28,2)")).alias("monetary_exact"),
    )
    # Codes are few (at most 6 x 4 x 4 x 4 x 4), so the share's total is a
    # window over the per-code rows.
    total = F.sum("customers").over(Window.partitionBy(F.lit(1)))
    return per_code.select(
        "segment_code",
        F.col("customers").cast("bigint"),
        F.col("monetary_exact").cast("double").alias("monetary"),
        (F.col("customers") / total).alias("share"),
    )


def top_customers_by_monetary(scores: DataFrame, n: int = 100) -> DataFrame:
    """The ``n`` highest spenders, ties by email; rank from 1."""
    top = scores.select("email", "monetary", "times", "frequency", "segment_code").orderBy(
        F.col("monetary").desc(), F.col("email").asc()
    ).limit(n)
    w = Window.orderBy(F.col("monetary").desc(), F.col("email").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "email", "monetary", "times", "frequency", "segment_code")


def win_back_candidates(scores: DataFrame, edges: FittedEdges) -> DataFrame:
    """Customers in the oldest recency bin and the top spend bin."""
    return scores.where((F.col("r_score") == 1) & (F.col("m_score") == edges.bins("M"))).select(
        "email", "name", "phone", "recency", "monetary", "segment_code"
    )


def source_summary(scored: DataFrame, rules: SheetRules = DEFAULT_RULES) -> DataFrame:
    """Per source: orders, customers, exact revenue, average order value, order-time span."""
    agg = scored.groupBy("source").agg(
        F.count(F.lit(1)).alias("orders"),
        F.count_distinct("email").alias("customers"),
        F.sum("amount").cast(rules.total_type).alias("amount"),
        F.min("order_time").alias("first_order_time"),
        F.max("order_time").alias("last_order_time"),
    )
    return agg.select(
        "source", F.col("orders").cast("bigint"), F.col("customers").cast("bigint"), "amount",
        (F.col("amount").cast("double") / F.col("orders")).alias("average_amount"),
        "first_order_time", "last_order_time",
    )


def monthly_source_revenue(scored: DataFrame, rules: SheetRules = DEFAULT_RULES) -> DataFrame:
    """Per source and calendar month: orders, distinct customers, exact revenue."""
    dated = scored.where(F.col("order_time").isNotNull())
    return dated.groupBy("source", F.date_format("order_time", "yyyy-MM").alias("month")).agg(
        F.count(F.lit(1)).cast("bigint").alias("orders"),
        F.count_distinct("email").cast("bigint").alias("customers"),
        F.sum("amount").cast(rules.total_type).alias("amount"),
    )


def heavy_customer_keys(orders: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Customer keys holding more than ``min_share`` of all orders."""
    total = orders.count()
    per_key = orders.groupBy("email").agg(F.count(F.lit(1)).alias("orders"))
    return per_key.where(F.col("orders") > F.lit(total * min_share)).select(
        "email", F.col("orders").cast("bigint"), (F.col("orders") / F.lit(total)).alias("share")
    )


def duplicate_order_groups(orders: DataFrame) -> DataFrame:
    """Groups of orders equal in source, email, time, amount and method (nulls equal), size > 1."""
    keys = ["source", "email", "order_time", "amount", "pay_method"]
    # Identical repeats of one sheet row collapse to (row, count) first, so
    # a group's list is built from its distinct rows and expanded at the end.
    per_row = orders.groupBy(*keys, "source_row").agg(F.count(F.lit(1)).alias("n"))
    grouped = per_row.groupBy(*keys).agg(
        F.sum("n").alias("rows"),
        F.array_sort(F.collect_list(F.struct("source_row", "n"))).alias("runs"),
    ).where(F.col("rows") > 1)
    rows_list = F.flatten(F.transform("runs", lambda x: F.array_repeat(x.source_row, x.n.cast("int"))))
    return grouped.select(*keys, F.col("rows").cast("bigint"), rows_list.alias("source_rows"))


def email_case_variants(valid_raw: DataFrame) -> DataFrame:
    """Keys typed in more than one raw spelling that lower-casing merges.

    Spellings are made distinct first, so only the (small) set of spellings
    per key is gathered, never the key's rows.
    """
    spelled = valid_raw.groupBy(F.lower("email").alias("key"), F.col("email").alias("spelling")).agg(
        F.count(F.lit(1)).alias("n")
    )
    return (
        spelled.groupBy("key")
        .agg(
            F.array_sort(F.collect_list("spelling")).alias("spellings"),
            F.sum("n").cast("bigint").alias("orders"),
            F.count(F.lit(1)).alias("variants"),
        )
        .where(F.col("variants") > 1)
        .select("key", "spellings", "orders")
    )


def approx_distinct_customers_by_source(orders: DataFrame, sketch_bits: int = 14) -> DataFrame:
    """HyperLogLog estimate of distinct customers per source; sketches of 2**14 registers are near exact for small ones."""
    return orders.groupBy("source").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("email", sketch_bits)).cast("double").alias("customers_estimate")
    )


def top_customers_per_source(scored: DataFrame, n: int = 10, rules: SheetRules = DEFAULT_RULES) -> DataFrame:
    """The ``n`` biggest spenders of each source; rank from 1.

    The ``row_number() <= n`` filter lets Spark keep a partial top-n per
    source on the map side, so a large source never ships all its customers.
    """
    per = scored.groupBy("source", "email").agg(
        F.sum("amount").cast(rules.total_type).alias("amount"),
        F.count(F.lit(1)).cast("bigint").alias("orders"),
    )
    w = Window.partitionBy("source").orderBy(F.col("amount").desc(), F.col("email").asc())
    return (
        per.withColumn("rank", F.row_number().over(w).cast("int"))
        .where(F.col("rank") <= n)
        .select("source", "rank", "email", "amount", "orders")
    )


def segment_outcomes(scores: DataFrame, later: DataFrame) -> DataFrame:
    """Per score of each measure and per segment code: customers, how many returned, and their revenue.

    ``scores`` come from orders before a date, ``later`` are scored orders
    since. Both are one row per customer when they are joined; each customer
    then counts once under every measure, summed before the shuffle.
    """
    outcome = later.groupBy("email").agg(F.sum("amount").alias("revenue"))
    held = [
        F.struct(F.lit(measure).alias("measure"), F.col(column).cast("string").alias("score"))
        for measure, column in [(m, f"{m.lower()}_score") for m in "RFMTA"] + [("code", "segment_code")]
    ]
    customers = scores.join(outcome, "email", "left").select(F.explode(F.array(*held)).alias("held"), "revenue")
    returned = F.count("revenue")
    return customers.groupBy("held.measure", "held.score").agg(
        F.count(F.lit(1)).alias("customers"),
        returned.alias("returned"),
        (returned / F.count(F.lit(1))).alias("return_rate"),
        F.coalesce(F.sum("revenue"), F.lit(0)).cast(DEFAULT_RULES.total_type).alias("revenue"),
    )
