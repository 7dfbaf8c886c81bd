"""The scheduled dashboard refresh: takes in what was synced since the last run and publishes anew.

A sync service lands sheet rows as Parquet files in two folders, ``online``
and ``onsite``. A stream over each remembers which files it has read, so a run
takes in new ones only. Current rows are kept in two stored tables:
``online_rows`` has the newest image of every online row, and ``onsite_rows``
all on-site rows, repeats included.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from segwise.config import DEFAULT_AS_OF
from segwise.operators.edits import ROW_KEY
from segwise.operators.export import spreadsheet_values
from segwise.operators.orders import prepare_orders, scored_orders
from segwise.plans.jobs import export_of
from segwise.sources.sinks import TargetMissingError, publish_overwrite
from segwise.sources.edited_table import EditedTable
from segwise.sources.stored_table import StoredTable
from segwise.sources.tables import ONLINE_COLUMNS, select_load_columns
from segwise.streaming.jobs import for_each_batch, landing_stream


def take_in_new_rows(spark: SparkSession, landing_dir: str, store_dir: str) -> DataFrame:
    """Brings the stored rows up to date with the landing folder; returns all current rows.

    A run that stopped half-way is repeated by the next one: an image that is
    applied twice changes nothing, and a batch of on-site rows replaces itself.
    """
    online = EditedTable(f"{store_dir}/online_rows")
    onsite = StoredTable(f"{store_dir}/onsite_rows", ROW_KEY)
    images = landing_stream(spark, f"{landing_dir}/online").select(*ONLINE_COLUMNS)
    for_each_batch(images, online.add, f"{store_dir}/online_progress")
    for_each_batch(landing_stream(spark, f"{landing_dir}/onsite"), onsite.put, f"{store_dir}/onsite_progress")
    current = [select_load_columns(rows, "stored rows") for rows in (online.fold(spark), onsite.read(spark)) if rows is not None]
    return current[0].unionByName(current[1]) if len(current) == 2 else current[0]


def refresh_dashboard(spark: SparkSession, landing_dir: str, store_dir: str, target: str,
                      as_of: dt.date = DEFAULT_AS_OF, updated_at: str | None = None) -> DataFrame:
    """Takes in new syncs, scores every customer from the stored rows and replaces ``target``.

    ``target`` is an existing view or table; without it the run fails before
    reading anything. Each row carries the time of the refresh.
    """
    if not spark.catalog.tableExists(target):
        raise TargetMissingError(f"publish target {target} does not exist")
    orders = scored_orders(prepare_orders(take_in_new_rows(spark, landing_dir, store_dir)))
    return publish_overwrite(spreadsheet_values(export_of(orders, as_of)), target, updated_at=updated_at)
