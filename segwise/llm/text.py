"""Helpers that the text operators share."""

from __future__ import annotations

import string
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F


def ascii_lower(text: Column) -> Column:
    """``text`` with only A-Z lower-cased; all other characters stay as they are."""
    plain = F.octet_length(text) == F.char_length(text)
    return F.when(plain, F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    )


def bounded(batches: Iterator[pa.RecordBatch], max_bytes: int = 16 << 20) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most ``max_bytes``; a larger row comes alone."""
    for batch in batches:
        parts = [batch]
        while parts:
            part = parts.pop()
            if part.num_rows > 1 and part.nbytes > max_bytes:
                half = part.num_rows // 2
                parts += [part.slice(half), part.slice(0, half)]
            elif part.num_rows:
                yield part
