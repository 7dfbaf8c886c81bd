"""Streaming jobs: customer measures, daily revenue, first orders, sheet edits.

Each job takes the landing folder its rows arrive in, a store folder for
its output table and a checkpoint folder; it processes everything available
(``Trigger.AvailableNow``), merges each micro-batch into the stored table and
returns that. Run again later, it continues where it stopped. Merging a
micro-batch twice changes nothing, so a replay after a failure is harmless.
A merge rewrites the parts of the table that the micro-batch touches; sheet
edits are stored beside the rows and rewrite them once a run.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from segwise.config import DEFAULT_RULES, SheetRules
from segwise.operators.orders import prepare_orders, scored_orders
from segwise.sources.edited_table import EditedTable
from segwise.sources.stored_table import StoredTable, upsert
from segwise.sources.tables import LOAD_COLUMNS, ONLINE_COLUMNS

MEASURES_SCHEMA = ("email string, times bigint, frequency bigint, monetary double, first_order_time timestamp_ntz, "
                   "last_order_time timestamp_ntz, last_synced_at timestamp_ntz")
DAILY_SCHEMA = "source string, order_date date, orders bigint, amount decimal(28,2), late_orders bigint"
FIRST_SCHEMA = "email string, source string, source_row bigint, order_time timestamp_ntz, synced_at timestamp_ntz"


def landing_stream(spark: SparkSession, landing_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """Raw sheet rows from a landing folder, oldest files first.

    The schema is taken from the files already landed, so the stream
    starts without inference. Without ``files_per_batch`` a micro-batch
    takes all files there are.
    """
    schema = spark.read.parquet(landing_dir).schema
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(landing_dir)


def valid_stream(raw: DataFrame, rules: SheetRules = DEFAULT_RULES) -> DataFrame:
    """Valid orders of a raw row stream, keeping the sync time."""
    cols = [F.col(c) if c in raw.columns else F.lit(None).cast("string").alias(c) for c in (*LOAD_COLUMNS, "phone")]
    typed = raw.select(*cols, F.col("synced_at").cast("timestamp_ntz").alias("synced_at"))
    return prepare_orders(typed, rules, keep=("synced_at",))


def for_each_batch(stream: DataFrame, store: Callable[[DataFrame, int], None], checkpoint_dir: str, mode: str = "append") -> None:
    """Hands all that is new in ``stream`` to ``store``, batch by batch, and returns when it is done."""
    writer = stream.writeStream.outputMode(mode).foreachBatch(store)
    writer.option("checkpointLocation", checkpoint_dir).trigger(availableNow=True).start().awaitTermination()


def _merge_all(stream: DataFrame, merge: Callable[[DataFrame | None, DataFrame], DataFrame], table: StoredTable,
               checkpoint_dir: str, schema: str | StructType, mode: str = "append") -> DataFrame:
    """Merges every micro-batch of ``stream`` into the stored table; returns the table."""
    for_each_batch(stream, lambda batch, _: table.merge(batch, merge), checkpoint_dir, mode)
    stored = table.read(stream.sparkSession)
    return stream.sparkSession.createDataFrame([], schema) if stored is None else stored


def stream_customer_measures(spark: SparkSession, landing_dir: str, store_dir: str, checkpoint_dir: str,
                             rules: SheetRules = DEFAULT_RULES, files_per_batch: int | None = None) -> DataFrame:
    """Per-customer measures kept current as rows arrive.

    The state store keeps exact running totals and the set of sources, which
    the catalog bounds, of each customer; the totals of the customers in a
    micro-batch replace their rows in the stored table.
    """
    orders = scored_orders(valid_stream(landing_stream(spark, landing_dir, files_per_batch), rules))
    measures = orders.groupBy("email").agg(
        F.count(F.lit(1)).alias("times"),
        F.size(F.collect_set("source")).cast("bigint").alias("frequency"),
        F.sum("amount").cast("double").alias("monetary"),
        F.min("order_time").alias("first_order_time"),
        F.max("order_time").alias("last_order_time"),
        F.max("synced_at").alias("last_synced_at"),
    )
    return _merge_all(measures, lambda stored, batch: upsert(stored, batch, ["email"]),
                      StoredTable(f"{store_dir}/customer_measures", ("email",)), checkpoint_dir, MEASURES_SCHEMA, "update")


def stream_daily_source_revenue(spark: SparkSession, landing_dir: str, store_dir: str, checkpoint_dir: str,
                                rules: SheetRules = DEFAULT_RULES, files_per_batch: int | None = None) -> DataFrame:
    """Daily paid revenue per source; rows synced long after their order counted apart as late.

    Late rows are not dropped (no watermark discards them): they are
    counted in ``late_orders`` and kept out of ``orders`` and ``amount``.
    """
    orders = scored_orders(valid_stream(landing_stream(spark, landing_dir, files_per_batch), rules))
    dated = orders.where(F.col("order_time").isNotNull())
    late = F.timestamp_diff("MICROSECOND", F.col("order_time"), F.col("synced_at")) > F.lit(rules.late_after_seconds * 1_000_000)
    none = F.lit(0).cast(rules.total_type)
    daily = dated.groupBy("source", F.to_date("order_time").alias("order_date")).agg(
        F.count_if(~late).alias("orders"),
        F.coalesce(F.sum(F.when(~late, F.col("amount"))).cast(rules.total_type), none).alias("amount"),
        F.count_if(late).alias("late_orders"),
    )
    return _merge_all(daily, lambda stored, batch: upsert(stored, batch, ["source", "order_date"]),
                      StoredTable(f"{store_dir}/daily_revenue", ("source", "order_date"), parts=8), checkpoint_dir, DAILY_SCHEMA, "update")


def stream_first_orders(spark: SparkSession, landing_dir: str, store_dir: str, checkpoint_dir: str,
                        rules: SheetRules = DEFAULT_RULES, files_per_batch: int | None = None) -> DataFrame:
    """Each customer's first arriving valid order, stored once.

    Of a customer's orders in one micro-batch the earliest synced counts; a
    customer already stored keeps their row.
    """
    orders = valid_stream(landing_stream(spark, landing_dir, files_per_batch), rules)

    def merge(stored: DataFrame | None, batch: DataFrame) -> DataFrame:
        first = F.min(F.struct("synced_at", "source", "source_row", "order_time")).alias("f")
        new = batch.groupBy("email").agg(first).select("email", "f.source", "f.source_row", "f.order_time", "f.synced_at")
        return new if stored is None else upsert(new, stored, ["email"])

    return _merge_all(orders, merge, StoredTable(f"{store_dir}/first_orders", ("email",)), checkpoint_dir, FIRST_SCHEMA)


def stream_apply_edits(spark: SparkSession, base: DataFrame, landing_dir: str, store_dir: str, checkpoint_dir: str,
                       files_per_batch: int | None = None) -> DataFrame:
    """Apply a stream of sheet-row images as upserts to the stored online rows.

    The table starts as ``base``, identical repeats collapsed. An image
    replaces a row only when its sync time is greater, so applying a batch
    again leaves the same table. Readers see each micro-batch as soon as it is
    stored; the rows themselves are rewritten once, at the end.
    """
    table = EditedTable(f"{store_dir}/online_rows")
    if table.read(spark) is None:
        table.add(base.select(*ONLINE_COLUMNS), 0)
    edits = landing_stream(spark, landing_dir, files_per_batch).select(*ONLINE_COLUMNS)
    for_each_batch(edits, lambda batch, number: table.add(batch, number + 1), checkpoint_dir)
    stored = table.fold(spark)
    return spark.createDataFrame([], edits.schema) if stored is None else stored
