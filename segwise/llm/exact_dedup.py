"""Exact duplicates: texts grouped by a 128-bit digest, their bytes compared in the group."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from segwise.session import run_folder, write_table


def exact_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    keep: str = "smallest",
    normalise: Callable[[Column], Column] = lambda text: text,
    digest: Callable[[Column], Column] = F.md5,
) -> DataFrame:
    """One row per document: id, keep_id, group_size, kept, text_sha256.

    Documents whose normalised texts have the same bytes form a group, of
    which the one with the ``keep`` ("smallest" or "largest") id stays. The
    text follows the digest as a grouping key, so rows of one digest are told
    apart by their bytes, and equal rows are combined before the shuffle: a
    group of any size leaves each task as one row. The second pass places
    documents by digests only, and no text is moved again.

    A null text counts as empty, and empty texts are one group. Rows that
    repeat an id with the same text are all kept or all dropped. A null id is
    kept only where its whole group has no id. An empty table gives no rows.
    """
    pick = {"smallest": F.min, "largest": F.max}[keep]
    rows = docs.select(
        F.col(id_col).alias("id"), normalise(F.coalesce(F.col(text_col), F.lit(""))).alias("body")
    ).withColumn("digest", digest(F.col("body")))
    groups = rows.groupBy("digest", "body").agg(
        pick("id").alias("keep_id"), F.count(F.lit(1)).alias("group_size")
    )
    named = groups.select("digest", F.sha2("body", 256).alias("text_sha256"), "keep_id", "group_size")
    named = write_table(named, run_folder(docs.sparkSession, "exact_duplicates"))
    placed = rows.select("id", "digest", F.sha2("body", 256).alias("text_sha256"))
    return placed.join(named, ["digest", "text_sha256"]).select(
        F.col("id").alias(id_col),
        "keep_id",
        "group_size",
        F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"),
        "text_sha256",
    )
