"""Tables that runs and streams keep up to date between them.

A stored table is a folder with its rows dealt to parts by a hash of their
key. Each write adds the parts it touches in a new subfolder, and readers take
the newest finished copy of every part. So a change costs as much as the parts
it touches, a failed write leaves the table as it was, and nothing is deleted.
Drop old copies by the storage's own retention rules. One run may write a
table at a time.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from segwise.session import matching_paths, run_folder, write_table

PART = "_part"


@dataclass(frozen=True)
class StoredTable:
    """The table in folder ``path``, keyed by ``keys``.

    ``parts`` counts for the first write; later ones keep the number they find.
    """

    path: str
    keys: tuple[str, ...]
    parts: int = 64

    def read(self, spark: SparkSession, chosen: Callable[[int], bool] = lambda part: True) -> DataFrame | None:
        """All rows of the chosen parts as last written, or None while there are none."""
        return _read(spark, [copy for part, copy in self._copies(spark)[1].items() if chosen(part)])

    def replace(self, rows: DataFrame) -> None:
        """Makes ``rows``, which may be made from the table itself, its whole content."""
        count = self._copies(rows.sparkSession)[0]
        self._write(self._dealt(rows, count), count, "all")

    def merge(self, batch: DataFrame, combine: Callable[[DataFrame | None, DataFrame], DataFrame]) -> None:
        """Replaces the parts that ``batch`` touches by ``combine(their rows, batch)``.

        The result may hold no keys but those of the two. Where applying a
        batch again changes nothing, repeating a run that failed is harmless.
        """
        spark = batch.sparkSession
        count, copies = self._copies(spark)
        batch = write_table(batch, run_folder(spark, "merged_batch"))  # read twice, computed once
        touched = [r[0] for r in batch.select(self._part(count)).distinct().collect()]  # no more than there are parts
        if touched:
            old = _read(spark, [copies[part] for part in touched if part in copies])
            self._write(self._dealt(combine(old, batch), count), count, "some")

    def put(self, rows: DataFrame, part: int, alone: bool = False) -> None:
        """Makes ``rows`` the content of one part, for tables whose parts are numbered batches.

        The rows are written where they are, without a shuffle. ``alone`` drops all other parts.
        """
        self._write(rows.withColumn(PART, F.lit(part)), self.parts, "all" if alone else "some")

    def _dealt(self, rows: DataFrame, count: int) -> DataFrame:
        return rows.withColumn(PART, self._part(count)).hint("rebalance", PART)

    def _part(self, count: int):
        return F.pmod(F.xxhash64(*self.keys), F.lit(count)).cast("int")

    def _copies(self, spark: SparkSession) -> tuple[int, dict[int, str]]:
        """(number of parts, newest copy of each)."""
        count, copies = self.parts, {}
        finished = [p.rsplit("/", 1)[0] for p in matching_paths(spark, f"{self.path}/*/_SUCCESS")]
        written = matching_paths(spark, f"{self.path}/*/{PART}=*")
        for copy in sorted(finished):
            _, count_text, kind, _ = copy.rsplit("/", 1)[1].split("-")
            count = int(count_text)
            if kind == "all":
                copies = {}
            copies |= {int(p.rsplit("=", 1)[1]): p for p in written if p.startswith(f"{copy}/")}
        return count, copies

    def _write(self, rows: DataFrame, count: int, kind: str) -> None:
        copy = f"{self.path}/{time.time_ns():020d}-{count}-{kind}-{uuid.uuid4().hex[:8]}"
        rows.write.partitionBy(PART).parquet(copy)


def _read(spark: SparkSession, folders: list[str]) -> DataFrame | None:
    return spark.read.parquet(*folders) if folders else None


def upsert(stored: DataFrame | None, batch: DataFrame, keys: list[str]) -> DataFrame:
    """``stored`` with the rows of ``batch``, which take the place of rows with the same keys."""
    if stored is None:
        return batch
    values = F.struct(*[c for c in batch.columns if c not in keys])
    both = stored.withColumn("_new", F.lit(0)).unionByName(batch.withColumn("_new", F.lit(1)))
    return both.groupBy(*keys).agg(F.max_by(values, "_new").alias("v")).select(*keys, "v.*").select(batch.columns)
