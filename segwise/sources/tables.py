"""Readers for the stored sheet tables."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Columns of the raw online and on-site rows after a by-name union, in output order.
RAW_COLUMNS: tuple[str, ...] = (
    "sheet", "row_num", "email", "name", "phone", "order_time", "amount",
    "pay_status", "pay_method", "ticket", "note", "seat", "synced_at",
)

# Columns of the online sheet rows (signup_rows and row_edits).
ONLINE_COLUMNS: tuple[str, ...] = (
    "sheet", "row_num", "email", "name", "phone", "order_time", "amount",
    "pay_status", "pay_method", "ticket", "note", "synced_at",
)

# Columns loading needs from every raw row table; a table may lack the optional ones.
LOAD_COLUMNS: tuple[str, ...] = (
    "sheet", "row_num", "email", "name", "order_time", "amount", "pay_status", "pay_method",
)
OPTIONAL_LOAD_COLUMNS: tuple[str, ...] = ("phone",)


class MissingColumnsError(ValueError):
    """A source lacks columns a job needs; raised before any row is read."""


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One stored table, read lazily; Catalyst prunes columns and pushes filters."""
    return spark.read.parquet(table_path(tables_dir, name))


def require_columns(df: DataFrame, needed: Iterable[str], what: str) -> None:
    """Fail fast, from the schema alone, when needed columns are absent."""
    present = set(df.columns)
    missing = [c for c in needed if c not in present]
    if missing:
        raise MissingColumnsError(f"{what} lacks needed columns: {', '.join(missing)}")


def select_load_columns(df: DataFrame, what: str, extra: Iterable[str] = ()) -> DataFrame:
    """Project a raw row table onto the columns loading reads.

    The optional phone column becomes null where a table lacks it, so wide
    free-text columns (notes) are never read by the scan.
    """
    require_columns(df, LOAD_COLUMNS, what)
    cols = [F.col(c) for c in LOAD_COLUMNS]
    for c in (*OPTIONAL_LOAD_COLUMNS, *extra):
        cols.append(F.col(c) if c in df.columns else F.lit(None).cast("string").alias(c))
    return df.select(*cols)


def raw_sheet_rows(spark: SparkSession, tables_dir: str, extra: Iterable[str] = ()) -> DataFrame:
    """Online and on-site sheet rows as one bag, holding only the columns loading reads."""
    extra = tuple(extra)
    online = select_load_columns(read_table(spark, tables_dir, "signup_rows"), "signup_rows", extra)
    onsite = select_load_columns(read_table(spark, tables_dir, "walkin_rows"), "walkin_rows", extra)
    return online.unionByName(onsite)


def union_sources(frames: Iterable[DataFrame], columns: Iterable[str] | None = None) -> DataFrame:
    """Bag union by column name; a column a frame lacks is null in its rows.

    Repeated rows stay. With ``columns`` the result is projected onto them in
    that order (missing ones as null strings).
    """
    frames = list(frames)
    if not frames:
        raise ValueError("union_sources needs at least one frame")
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    if columns is not None:
        out = out.select(*[
            F.col(c) if c in out.columns else F.lit(None).cast("string").alias(c) for c in columns
        ])
    return out


def online_rows(spark: SparkSession, tables_dir: str, name: str = "signup_rows") -> DataFrame:
    """Online sheet rows (first sync or later edits) with all their columns."""
    df = read_table(spark, tables_dir, name)
    require_columns(df, ONLINE_COLUMNS, name)
    return df.select(*ONLINE_COLUMNS)
