"""Sheet edits: later syncs of online sheet rows.

Each image of a sheet row is a full copy of the row at a sync time. The
current content of a row is its image with the greatest ``synced_at``.
Selecting it is an aggregation keyed by (sheet, row_num) with ``max_by``,
combined map-side, so a row's images are never gathered in one place and
applying the same edits again, or in another order, gives the same table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from segwise.config import DEFAULT_RULES, SheetRules
from segwise.functions.cleaning import clean_source_label

ROW_KEY = ("sheet", "row_num")


def _image(columns: Sequence[str]) -> Column:
    return F.struct(*[F.col(c) for c in columns])


def _order(columns: Sequence[str]) -> Column:
    """Sync time first; the image itself settles ties between different images."""
    return F.struct(F.col("synced_at").alias("t"), _image(columns).alias("img"))


def newest_images(images: DataFrame, first: Sequence[Column] = ()) -> DataFrame:
    """One row per (sheet, row_num): the image with the greatest synced_at.

    The ``row_number() == 1`` filter is planned with a map-side group limit:
    every task keeps only its newest image per key before the shuffle, so
    a row with many identical copies never gathers them in one place.
    Identical repeats collapse because either copy may be taken. Of images
    with equal sync times the one that ``first`` orders first is taken.
    """
    tie = [F.col(c).desc_nulls_last() for c in ("pay_status", "amount", "email", "name") if c in images.columns]
    w = Window.partitionBy(*ROW_KEY).orderBy(F.col("synced_at").desc_nulls_last(), *first, *tie)
    return images.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1).drop("_rank")


def merge_sheet_edits(current: DataFrame | None, edits: DataFrame, batch: str | None = None) -> DataFrame:
    """Upsert later images into the current rows, if any; rows only in ``edits`` are added.

    An edit whose sync time equals that of the current row leaves it unchanged.
    ``batch`` names a column that numbers batches of edits from 0; the result
    is that of merging one batch after the other.
    """
    number = F.lit(0) if batch is None else F.col(batch)
    images = edits.withColumn("_edit", number).drop(*[batch] if batch else [])
    if current is not None:
        images = current.withColumn("_edit", F.lit(-1)).unionByName(images.select(*current.columns, "_edit"))
    return newest_images(images, first=[F.col("_edit")]).drop("_edit")


def first_and_current(images: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Per sheet row: its first image (least synced_at) and current image (greatest)."""
    cols = list(columns)
    return images.groupBy(*ROW_KEY).agg(
        F.min_by(_image(cols), _order(cols)).alias("first"),
        F.max_by(_image(cols), _order(cols)).alias("current"),
    )


def status_changes(images: DataFrame) -> DataFrame:
    """Rows whose payment status differs between first and current image, per pair."""
    fc = first_and_current(images, ["pay_status", "synced_at"])
    changed = fc.where(F.col("first.pay_status") != F.col("current.pay_status"))
    return changed.groupBy(
        F.col("first.pay_status").alias("from_status"), F.col("current.pay_status").alias("to_status")
    ).agg(F.count(F.lit(1)).cast("bigint").alias("rows"))


def refund_summary(images: DataFrame, rules: SheetRules = DEFAULT_RULES) -> DataFrame:
    """Per source: sheet rows, rows paid now, and paid rows later refunded or cancelled."""
    fc = first_and_current(images, ["pay_status", "synced_at"])
    first, now = F.col("first.pay_status"), F.col("current.pay_status")
    was_paid = first == rules.paid_status
    return fc.groupBy(clean_source_label("sheet").alias("source")).agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        F.count_if(now == rules.paid_status).cast("bigint").alias("paid_now"),
        F.count_if(was_paid & (now == rules.refunded_status)).cast("bigint").alias("refunded_after_paid"),
        F.count_if(was_paid & (now == rules.cancelled_status)).cast("bigint").alias("cancelled_after_paid"),
    )
