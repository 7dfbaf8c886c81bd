"""Sheet rows kept up to date by storing their later images beside them.

A batch of images is written as it arrives, so it costs no more than its own
rows, and readers see it at once. ``fold`` then applies all batches together,
in one pass over the rows, however many there were.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from segwise.operators.edits import ROW_KEY, merge_sheet_edits
from segwise.sources.stored_table import StoredTable

BATCH = "_batch"


@dataclass(frozen=True)
class EditedTable:
    """The newest image of every sheet row, in folder ``path``.

    Batches have numbers below zero as their parts; all other parts hold rows.
    """

    path: str

    @property
    def _table(self) -> StoredTable:
        return StoredTable(self.path, ROW_KEY)

    def add(self, images: DataFrame, number: int) -> None:
        """Stores a batch of images, numbered from 0. The same number again replaces it, or after ``fold`` changes nothing."""
        self._table.put(images.withColumn(BATCH, F.lit(number)), -1 - number)

    def read(self, spark: SparkSession) -> DataFrame | None:
        """All current rows, or None while there are none."""
        rows = self._table.read(spark, lambda part: part >= 0)
        batches = self._table.read(spark, lambda part: part < 0)
        return rows if batches is None else merge_sheet_edits(rows, batches, BATCH)

    def fold(self, spark: SparkSession) -> DataFrame | None:
        """Makes the current rows the table's only content, if batches wait, and returns them."""
        if self._table.read(spark, lambda part: part < 0) is not None:
            self._table.put(self.read(spark), 0, alone=True)
        return self.read(spark)
