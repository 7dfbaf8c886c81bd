"""Cross-site boilerplate: lines that many sites share, found by distinct-count sketches."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from segwise.session import run_folder, write_table

#: Sketch size as a power of two, and its relative standard error.
SKETCH_BITS = 10
SKETCH_ERROR = 1.04 / 2 ** (SKETCH_BITS / 2)


def _key(line: Column) -> Column:
    """128 bits of a line, blank space at its ends aside."""
    return F.unhex(F.md5(F.trim(line)))


def _lines(docs: DataFrame, *columns: Column, text_col: str) -> DataFrame:
    """Every line that isn't blank, by its key."""
    lines = docs.select(*columns, F.explode(F.split(F.col(text_col), "\n")).alias("line"))
    return lines.where(F.trim("line") != "").select(*(c for c in lines.columns if c != "line"), _key(F.col("line")).alias("key"))


def shared_lines(docs: DataFrame, min_sites: int, site_col: str = "source", text_col: str = "text") -> DataFrame:
    """(key, sites): the lines that stand on at least ``min_sites`` distinct sites.

    Each line has one sketch of its sites, built in every task and merged by
    the aggregation. Where the estimate is within four standard errors of
    ``min_sites``, the line's sites are counted exactly. A null site is one site.
    """
    folder = run_folder(docs.sparkSession, "shared_lines")
    site = F.coalesce(F.col(site_col).cast("string"), F.lit("")).alias("site")
    lines = _lines(docs, site, text_col=text_col)
    spread = lines.groupBy("key").agg(F.hll_sketch_estimate(F.hll_sketch_agg("site", SKETCH_BITS)).alias("sites"))
    margin = max(1.0, 4 * SKETCH_ERROR * min_sites)
    spread = write_table(spread.where(F.col("sites") >= min_sites - margin), f"{folder}/spread")
    near = spread.where(F.col("sites") <= min_sites + margin).select("key")
    exact = lines.join(near, "key", "left_semi").distinct().groupBy("key").agg(F.count(F.lit(1)).alias("sites"))
    sure = spread.where(F.col("sites") > min_sites + margin)
    return write_table(sure.unionByName(exact.where(F.col("sites") >= min_sites)), f"{folder}/shared")


def remove_shared_lines(
    docs: DataFrame,
    min_sites: int = 10,
    id_col: str = "doc_id",
    site_col: str = "source",
    text_col: str = "text",
) -> DataFrame:
    """``docs`` with all its columns and rows, less the lines that ``min_sites`` sites share.

    The lines to drop are first gathered by document, as keys, so that texts
    are moved once and never taken apart. Blank lines stay, and so does the
    order of all others; a text may become empty. Null texts stay null. Of
    rows that repeat an id, each loses its own shared lines.
    """
    shared = shared_lines(docs, min_sites, site_col, text_col)
    found = _lines(docs, F.col(id_col).alias("_id"), text_col=text_col).join(shared.select("key"), "key")
    drop = found.groupBy("_id").agg(F.collect_set("key").alias("_drop"))
    joined = docs.join(drop, docs[id_col].eqNullSafe(drop["_id"]), "left")
    left = F.filter(F.split(docs[text_col], "\n"), lambda line: ~F.array_contains("_drop", _key(line)))
    cleaned = F.when(F.col("_drop").isNull(), docs[text_col]).otherwise(F.array_join(left, "\n"))
    return joined.select(*(cleaned.alias(c) if c == text_col else docs[c] for c in docs.columns))
