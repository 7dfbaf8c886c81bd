"""Checks and reports over the sheet catalog (``works``).

The catalog holds one row per sheet and does not grow with the orders, so
it is the one side that may be broadcast into joins with order data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from segwise.config import REQUIRED_HEADERS, SCORE_COLUMNS
from segwise.functions.cleaning import clean_source_label


def clean_source_labels(works: DataFrame) -> DataFrame:
    return works.select("work_id", "sheet", clean_source_label("sheet").alias("source"))


def validate_sheet_headers(works: DataFrame, required: tuple[str, ...] = REQUIRED_HEADERS) -> DataFrame:
    """Per sheet: needed headers missing, headers repeated (once each, by first occurrence)."""
    needed = F.array(*[F.lit(h) for h in required])
    headers = F.col("headers")
    missing = F.filter(needed, lambda h: ~F.array_contains(headers, h))
    repeated = F.array_distinct(F.filter(headers, lambda h: F.size(F.filter(headers, lambda g: g == h)) > 1))
    return works.select(
        "work_id",
        clean_source_label("sheet").alias("source"),
        missing.alias("missing"),
        repeated.alias("repeated"),
    ).withColumn("valid", (F.size("missing") == 0) & (F.size("repeated") == 0))


def source_label_collisions(works: DataFrame) -> DataFrame:
    """Per work: other works' labels equal ignoring case, fixed export columns it equals,
    and "" for an empty label. Empty for a usable catalog."""
    spark = works.sparkSession
    labels = clean_source_labels(works).select("work_id", "source", F.lower("source").alias("low"))
    other = labels.select(
        F.col("work_id").alias("other_id"), F.col("source").alias("clash"), F.col("low").alias("other_low")
    )
    with_works = labels.join(other, (labels.low == other.other_low) & (labels.work_id != other.other_id)).select(
        "work_id", "source", "clash"
    )
    fixed = spark.createDataFrame([(c, c.lower()) for c in SCORE_COLUMNS], "clash string, fixed_low string")
    with_fixed = labels.join(F.broadcast(fixed), labels.low == fixed.fixed_low).select("work_id", "source", "clash")
    empty = labels.where(F.col("source") == "").select("work_id", "source", F.lit("").alias("clash"))
    return with_works.unionByName(with_fixed).unionByName(empty).distinct()


def works_by_source(works: DataFrame) -> DataFrame:
    """Catalog keyed by cleaned label."""
    return works.select(
        clean_source_label("sheet").alias("source"),
        "work_id", "kind", "layout", "title",
    )


def load_report(works: DataFrame, raw_counts: DataFrame) -> DataFrame:
    """Per catalog sheet: raw rows of its layout's table and valid orders kept.

    ``raw_counts`` has (sheet, layout, raw_rows, valid_orders), already
    aggregated per sheet, so this join is between two catalog-sized tables.
    """
    joined = works.join(raw_counts, ["sheet", "layout"], "left")
    raw_rows = F.coalesce("raw_rows", F.lit(0)).cast("bigint")
    return joined.select(
        "work_id",
        clean_source_label("sheet").alias("source"),
        "layout",
        raw_rows.alias("raw_rows"),
        F.coalesce("valid_orders", F.lit(0)).cast("bigint").alias("valid_orders"),
        F.when(raw_rows == 0, F.lit("empty")).otherwise(F.lit("loaded")).alias("status"),
    )


def sheet_sync_status(works: DataFrame, row_stats: DataFrame, edit_stats: DataFrame) -> DataFrame:
    """Per catalog sheet: rows, edits and the last sync time over all three row tables.

    ``row_stats`` (sheet, rows, last_row_sync) and ``edit_stats`` (sheet,
    edits, last_edit_sync) are aggregated per sheet before the join.
    """
    joined = works.join(row_stats, "sheet", "left").join(edit_stats, "sheet", "left")
    return joined.select(
        "work_id",
        F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"),
        F.coalesce("edits", F.lit(0)).cast("bigint").alias("edits"),
        F.greatest("last_row_sync", "last_edit_sync").alias("last_synced_at"),
    )


def work_kind_summary(works: DataFrame, scored: DataFrame, total_type: str = "decimal(28,2)") -> DataFrame:
    """Per kind of work: catalog rows, works with orders, customers, orders, exact revenue."""
    catalog = works_by_source(works)
    tagged = scored.join(catalog.select("source", "kind", "work_id"), "source")
    per_kind = tagged.groupBy("kind").agg(
        F.size(F.collect_set("work_id")).alias("works_with_orders"),  # bounded by the catalog
        F.count_distinct("email").alias("customers"),
        F.count(F.lit(1)).alias("orders"),
        F.sum("amount").alias("amount"),
    )
    kinds = works.groupBy("kind").agg(F.count(F.lit(1)).alias("works"))
    out = kinds.join(per_kind, "kind", "left")
    return out.select(
        "kind",
        F.col("works").cast("bigint"),
        F.coalesce("works_with_orders", F.lit(0)).cast("bigint").alias("works_with_orders"),
        F.coalesce("customers", F.lit(0)).cast("bigint").alias("customers"),
        F.coalesce("orders", F.lit(0)).cast("bigint").alias("orders"),
        F.coalesce(F.col("amount").cast(total_type), F.lit(0).cast(total_type)).alias("amount"),
    )


def onsite_to_online_conversion(works: DataFrame, dated: DataFrame) -> DataFrame:
    """Customers whose first order was on site, and how many later ordered online.

    One aggregation per customer: the first order (least by time, source,
    row) with its layout, and the latest online order time.
    """
    catalog = works_by_source(works).select("source", "layout")
    tagged = dated.join(catalog, "source")
    first = F.min(F.struct("order_time", "source", "source_row", "layout"))
    per_customer = tagged.groupBy("email").agg(
        first.alias("first"),
        F.max(F.when(F.col("layout") == "online", F.col("order_time"))).alias("last_online"),
    )
    flagged = per_customer.select(
        (F.col("first.layout") == "onsite").alias("onsite_first"),
        ((F.col("first.layout") == "onsite") & (F.col("last_online") > F.col("first.order_time"))).alias("converted"),
    )
    out = flagged.agg(
        F.count_if("onsite_first").cast("bigint").alias("onsite_first"),
        F.count_if(F.coalesce("converted", F.lit(False))).cast("bigint").alias("converted"),
    )
    return out.withColumn(
        "rate", F.when(F.col("onsite_first") > 0, F.col("converted") / F.col("onsite_first"))
    )
