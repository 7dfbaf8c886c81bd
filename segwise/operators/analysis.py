"""Customer-behaviour analyses over scored orders.

Designed for skewed keys: one customer key (a group-booking desk) may hold a
large share of all orders. Per-customer work is therefore done with
aggregations that combine map-side, with arrays bounded by the catalog or
the calendar (sources per customer, months per customer), or, for ordered
per-customer sequences, with range partitioning that splits a large
customer across tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from segwise.functions.cleaning import normalize_phone
from segwise.operators.components import connected_components
from segwise.session import checkpointed


def source_overlap(pairs: DataFrame) -> DataFrame:
    """Customers shared by every pair of sources (source_a < source_b).

    Each customer's set of sources, bounded by the number of works, is
    expanded into its pairs, which are counted before they are shuffled: what
    moves is a count per pair, not the sets.
    """
    sets = pairs.groupBy("email").agg(F.array_sort(F.collect_set("source")).alias("s"))
    pair_list = F.expr(
        "flatten(transform(sequence(0, size(s) - 2), i -> "
        "transform(slice(s, i + 2, size(s)), b -> named_struct('a', s[i], 'b', b))))"
    )
    expanded = sets.where(F.size("s") >= 2).select(F.explode(pair_list).alias("p"))
    return expanded.groupBy(F.col("p.a").alias("source_a"), F.col("p.b").alias("source_b")).agg(
        F.count(F.lit(1)).alias("shared_customers")
    )


def month_index(ts: str = "order_time"):
    return F.year(ts) * 12 + F.month(ts) - 1


def month_label(idx):
    return F.date_format(F.make_date(F.floor(idx / 12).cast("int"), (idx % 12 + 1).cast("int"), F.lit(1)), "yyyy-MM")


def cohort_retention(dated: DataFrame) -> DataFrame:
    """Active customers per (first-order month, months since), with cohort sizes.

    Each customer's active months are gathered as a set (bounded by the
    calendar span), so a customer with many orders contributes one row per
    month after a map-side combine.
    """
    months = dated.groupBy("email").agg(F.array_sort(F.collect_set(month_index())).alias("m"))
    with_cohort = months.select(F.element_at("m", 1).alias("cohort_idx"), "m")
    active = (
        with_cohort.select("cohort_idx", F.explode("m").alias("idx"))
        .groupBy("cohort_idx", (F.col("idx") - F.col("cohort_idx")).cast("int").alias("months_since"))
        .agg(F.count(F.lit(1)).cast("bigint").alias("active"))
    )
    sizes = with_cohort.groupBy("cohort_idx").agg(F.count(F.lit(1)).cast("bigint").alias("cohort_size"))
    return active.join(sizes, "cohort_idx").select(
        month_label(F.col("cohort_idx")).alias("cohort"), "months_since", "active", "cohort_size"
    )


def repeat_rate_by_first_source(dated: DataFrame) -> DataFrame:
    """Per source of customers' first orders: customers, those who later bought another work, rate.

    Orders are first reduced per (customer, source) to the earliest order
    and the latest time; the per-customer list of sources is bounded by
    the number of works.
    """
    per_source = dated.groupBy("email", "source").agg(
        F.min(F.struct("order_time", "source_row")).alias("first"),
        F.max("order_time").alias("last_time"),
    )
    per_customer = per_source.groupBy("email").agg(
        F.min(F.struct(F.col("first.order_time").alias("t"), F.col("source").alias("s"), F.col("first.source_row").alias("r"))).alias("first"),
        F.collect_list(F.struct(F.col("source").alias("s"), F.col("last_time").alias("t"))).alias("sources"),
    )
    flagged = per_customer.select(
        F.col("first.s").alias("first_source"),
        F.exists("sources", lambda x: (x.s != F.col("first.s")) & (x.t > F.col("first.t"))).alias("returning"),
    )
    out = flagged.groupBy("first_source").agg(
        F.count(F.lit(1)).cast("bigint").alias("customers"),
        F.count_if("returning").cast("bigint").alias("returning"),
    )
    return out.withColumn("rate", F.col("returning") / F.col("customers"))


def order_gaps(dated: DataFrame, partitions: int | None = None) -> DataFrame:
    """Each order with the time of the customer's previous order and the gap in seconds.

    Orders are range-partitioned on the whole sort key (email, time,
    source, row), so one customer's orders may span several tasks and no
    task holds more than its share. The previous order is found inside
    each task; the first order of a customer in a task whose previous
    order sits in an earlier task is fixed from a table with one row per
    task (its first and last order), which is broadcast.
    """
    spark = dated.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    key = ["email", "order_time", "source", "source_row"]
    ranged = (
        dated.select(*key)
        .repartitionByRange(n, *key)
        .withColumn("pid", F.spark_partition_id())
    )
    ranged = checkpointed(ranged)
    w = Window.partitionBy("pid", "email").orderBy("order_time", "source", "source_row")
    local = ranged.withColumn("prev", F.lag("order_time").over(w))
    # One row per task: its first and last order in sort order.
    bounds = ranged.groupBy("pid").agg(
        F.min(F.struct(*key)).alias("first"), F.max(F.struct(*key)).alias("last")
    )
    wp = Window.orderBy("pid")
    carried = bounds.select(
        "pid",
        F.col("first.email").alias("first_email"),
        F.lag("last").over(wp).alias("prev_last"),
    ).where(F.col("prev_last").isNotNull() & (F.col("prev_last.email") == F.col("first_email")))
    fix = carried.select(
        "pid", F.col("first_email").alias("email"), F.col("prev_last.order_time").alias("carried_time")
    )
    joined = local.join(F.broadcast(fix), ["pid", "email"], "left")
    prev = F.when(F.col("prev").isNull(), F.col("carried_time")).otherwise(F.col("prev"))
    return joined.select(
        "email", "source", "source_row", "order_time",
        prev.alias("previous_order_time"),
        F.timestamp_diff("SECOND", prev, F.col("order_time")).cast("bigint").alias("gap_seconds"),
    )


def linked_by_phone(orders: DataFrame) -> DataFrame:
    """(node, component): every email that has a phone, and the least email it is linked to.

    Every email is linked to the least email of each of its phones, which
    keeps one link per (email, phone); the connected components of these
    links are the groups.
    """
    pairs = (
        orders.select("email", normalize_phone("phone").alias("phone"))
        .where(F.col("phone").isNotNull())
        .distinct()
    )
    least = pairs.groupBy("phone").agg(F.min("email").alias("least_email"))
    return connected_components(pairs.join(least, "phone"), "email", "least_email")


def shared_phone_groups(orders: DataFrame) -> DataFrame:
    """Customer keys linked through shared phone numbers (transitively); a group's id is its least email."""
    groups = linked_by_phone(orders)
    sizes = groups.groupBy("component").agg(F.count(F.lit(1)).alias("group_size"))
    return groups.join(sizes, "component").select(
        F.col("node").alias("email"),
        F.col("component").alias("group_id"),
        F.col("group_size").cast("bigint"),
    )


def late_row_report(raw_times: DataFrame, late_after_seconds: int) -> DataFrame:
    """Per source: rows with a parsed order time, rows synced late, greatest lag in days."""
    lag_us = F.timestamp_diff("MICROSECOND", F.col("order_time"), F.col("synced_at"))
    return raw_times.groupBy("source").agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        F.count_if(lag_us > F.lit(late_after_seconds * 1_000_000)).cast("bigint").alias("late_rows"),
        F.floor(F.max(lag_us) / F.lit(86_400_000_000)).cast("bigint").alias("max_lag_days"),
    )
