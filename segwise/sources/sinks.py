"""Writing the dashboard export.

``publish_overwrite`` replaces the content of a dashboard, a view or a table
in the catalog, under its own name: the rows are written to a new folder, then
the view or table is pointed at it. Readers see the old rows or the new ones,
never a part, and the old files stay until the storage's retention removes
them. ``publish_snapshot`` writes a new all-text output whose name carries the
time and fails if it exists.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from segwise.operators.export import quoted
from segwise.session import run_folder, write_table

# Time zone of the refresh stamp (UTC+8).
STAMP_ZONE = dt.timezone(dt.timedelta(hours=8))


class TargetMissingError(LookupError):
    """The target to overwrite does not exist; nothing was written."""


def refresh_stamp(now: dt.datetime | None = None) -> str:
    """Refresh time as 'yyyy-MM-dd HH:mm:ss' in UTC+8."""
    now = now or dt.datetime.now(dt.timezone.utc)
    return now.astimezone(STAMP_ZONE).strftime("%Y-%m-%d %H:%M:%S")


class TargetLayoutError(ValueError):
    """The target table can't take the rows; nothing was changed."""


def publish_overwrite(df: DataFrame, target: str, folder: str | None = None, updated_at: str | None = None) -> DataFrame:
    """Replace the rows of the existing view or table ``target`` with ``df`` plus an ``updated_at`` column.

    The rows go to ``folder``, a new one under the checkpoint folder when not
    given. A view takes the columns of ``df``. A table gets those it lacks and
    keeps the others it has, which are then null. Fails, changing nothing, when
    the target does not exist, or is a table that is partitioned or has a
    column of another type.
    """
    spark = df.sparkSession
    if not spark.catalog.tableExists(target):
        raise TargetMissingError(f"publish target {target} does not exist")
    rows = df.withColumn("updated_at", F.lit(updated_at or refresh_stamp()))
    folder = folder or run_folder(spark, "published")
    kind = spark.catalog.getTable(target)
    if kind.isTemporary:
        write_table(rows, folder).createOrReplaceTempView(target)
    elif kind.tableType == "VIEW":
        write_table(rows, folder)
        spark.sql(f"CREATE OR REPLACE VIEW {target} AS SELECT * FROM parquet.`{folder}`")
    else:
        _point_table_at(rows, target, folder)
    return spark.table(target)


def _point_table_at(rows: DataFrame, target: str, folder: str) -> None:
    spark = rows.sparkSession
    if any(c.isPartition for c in spark.catalog.listColumns(target)):
        raise TargetLayoutError(f"{target} is partitioned")
    known = {f.name.lower(): f.dataType for f in spark.table(target).schema}
    other = [f.name for f in rows.schema if known.get(f.name.lower(), f.dataType) != f.dataType]
    if other:
        raise TargetLayoutError(f"{target} has other types for {', '.join(other)}")
    details = {r.col_name: r.data_type for r in spark.sql(f"DESCRIBE TABLE EXTENDED {target}").collect()}
    rows.write.format(details["Provider"]).mode("errorifexists").save(folder)
    added = [f"{quoted(f.name)} {f.dataType.simpleString()}" for f in rows.schema if f.name.lower() not in known]
    if added:  # readers see these as null until the next statement
        spark.sql(f"ALTER TABLE {target} ADD COLUMNS ({', '.join(added)})")
    spark.sql(f"ALTER TABLE {target} SET LOCATION '{folder}'")


def snapshot_name(title: str, at: dt.datetime | None = None) -> str:
    at = at or dt.datetime.now()
    return f"{title}_{at.strftime('%Y%m%d_%H%M%S')}"


def publish_snapshot(text_df: DataFrame, base: str, title: str, at: dt.datetime | None = None) -> DataFrame:
    """Write an all-text export to ``{base}/{title}_{yyyyMMdd_HHmmss}``; fails if it exists."""
    path = f"{base.rstrip('/')}/{snapshot_name(title, at)}"
    text_df.write.mode("errorifexists").parquet(path)
    return text_df.sparkSession.read.parquet(path)
