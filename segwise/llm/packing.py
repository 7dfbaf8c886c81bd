"""Best-fit packing of documents into training sequences of one size."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Documents packed together; bins are never shared between such groups.
GROUP = 1 << 14
#: Bins looked at in one step of the search for a compatible one.
STEP = 256


def _bits(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Word and mask of each value's bit in a bitmap; values that occur once can't conflict and have none."""
    _, number, counts = np.unique(values, return_inverse=True, return_counts=True)
    rank = np.cumsum(counts > 1) - 1
    word = np.where(counts > 1, rank >> 6, 0)
    mask = np.where(counts > 1, np.uint64(1) << (rank & 63).astype(np.uint64), np.uint64(0))
    return word[number], mask[number]


def best_fit(sizes: np.ndarray, capacity: int, *conflicts: np.ndarray) -> np.ndarray:
    """Bin of each item, longest items first; no bin holds two items that are equal in a conflict array.

    Open bins are ordered by the room they have left. An item goes to the
    first bin from its own size upwards whose bitmaps don't hold its bits,
    which is the tightest that is compatible; if there is none, to a new bin.
    """
    keys = [_bits(c) for c in conflicts]
    maps = [np.zeros((int(word.max(initial=0)) + 1, len(sizes)), np.uint64) for word, _ in keys]
    room = np.empty(0, np.int64)  # ascending; order holds the bins beside it
    order = np.empty(0, np.int64)
    out, opened = np.empty(len(sizes), np.int64), 0
    least = int(sizes.min(initial=0))
    for item in np.argsort(-sizes, kind="stable").tolist():
        size, found = int(sizes[item]), -1
        for start in range(int(np.searchsorted(room, size)), len(order), STEP):
            bins = order[start : start + STEP]
            taken = np.zeros(len(bins), np.uint64)
            for (word, mask), bitmap in zip(keys, maps):
                taken |= bitmap[word[item], bins] & mask[item]
            free = np.flatnonzero(taken == 0)
            if len(free):
                found = start + int(free[0])
                break
        if found < 0:
            target, left = opened, capacity - size
            opened += 1
        else:
            target, left = int(order[found]), int(room[found]) - size
            room, order = np.delete(room, found), np.delete(order, found)
        for (word, mask), bitmap in zip(keys, maps):
            bitmap[word[item], target] |= mask[item]
        if left >= least:  # a bin with less room can't take any item
            at = int(np.searchsorted(room, left))
            room, order = np.insert(room, at, left), np.insert(order, at, target)
        out[item] = target
    return out


def pack_documents(items: DataFrame, capacity: int) -> DataFrame:
    """One row per piece of a document: id, pack_id, pack_start, doc_start, size.

    ``items`` has the columns id, size, source and cluster. A pack holds at
    most ``capacity``, at most one piece of each source and at most one of
    each cluster of duplicates. A document longer than a pack fills packs of
    its own, and its rest is packed with the others. Documents are dealt to
    tasks by a hash of their id, so that every group sees all sizes and no
    source or cluster, however large, meets in one task.

    A null size counts as 0, and an empty document takes a place of size 0.
    Null sources are one source, null clusters conflict with nothing.
    """

    def pack(rows: pa.Table) -> tuple[list[np.ndarray], int]:
        sizes = rows["size"].to_numpy()
        whole = sizes // capacity - ((sizes > 0) & (sizes % capacity == 0))
        rest = sizes - whole * capacity
        clusters = rows["cluster"].to_pandas()
        alone = np.char.add("row ", np.arange(len(sizes)).astype(str))
        clusters = np.where(clusters.isna(), alone, "key " + clusters.fillna("").astype(str)).astype(str)
        sources = rows["source"].to_pandas().map(lambda x: "key " + x, na_action="ignore").fillna("").to_numpy(str)
        bins = best_fit(rest, capacity, sources, clusters)
        order = np.lexsort((np.arange(len(bins)), bins))
        before = np.cumsum(rest[order]) - rest[order]
        new = np.append(True, np.diff(bins[order]) > 0)
        start = np.empty_like(rest)
        start[order] = before - np.maximum.accumulate(np.where(new, before, 0))
        count = int(bins.max(initial=-1)) + 1
        full = np.repeat(np.arange(len(sizes)), whole)
        nth = np.arange(len(full)) - np.repeat(np.cumsum(whole) - whole, whole)
        columns = [
            np.append(np.arange(len(sizes)), full),
            np.append(bins, count + np.arange(len(full))),
            np.append(start, np.zeros_like(full)),
            np.append(whole * capacity, nth * capacity),
            np.append(rest, np.full_like(full, capacity)),
        ]
        return columns, count + len(full)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = TaskContext.get().partitionId() << 40
        for rows in _groups(batches):
            (row, pack_id, *rest), used = pack(rows)
            ids = rows["id"].take(pa.array(row)).combine_chunks()
            yield pa.record_batch([ids, *map(pa.array, (pack_id + first, *rest))], names)
            first += used

    names = ["id", "pack_id", "pack_start", "doc_start", "size"]
    kind = items.schema["id"].dataType.simpleString()
    dealt = items.select(
        "id",
        F.coalesce(F.col("size").cast("long"), F.lit(0)).alias("size"),
        F.col("source").cast("string").alias("source"),
        F.col("cluster").cast("string").alias("cluster"),
    )
    dealt = dealt.withColumn("dealt_by", F.xxhash64("id", "size", "cluster")).repartition("dealt_by")
    dealt = dealt.sortWithinPartitions("dealt_by", "id").drop("dealt_by")
    return dealt.mapInArrow(run, f"id {kind}, pack_id long, pack_start long, doc_start long, size long")


def _groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    held, rows = [], 0
    for batch in batches:
        for at in range(0, batch.num_rows, GROUP):
            part = batch.slice(at, GROUP)
            if rows + part.num_rows > GROUP:
                yield pa.Table.from_batches(held)
                held, rows = [], 0
            held.append(part)
            rows += part.num_rows
    if rows:
        yield pa.Table.from_batches(held)
