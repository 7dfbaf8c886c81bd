"""Token files: a corpus as Huffman-coded token ids in independent blocks.

A folder holds two Parquet tables. ``codes`` has the code length of each
token id, from which all codes follow. ``blocks`` has rows of whole documents
in ascending id order, with the packed bits, the bit offset of every 128th
token and each document's size, so any block can be read without the others.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from segwise.llm.huffman import Codec, code_lengths
from segwise.llm.text import bounded
from segwise.llm.tokens import IDS, FragmentEncoder, WordEncoder
from segwise.session import run_folder, write_table

#: Tokens after which a block is closed; a document isn't split, so a longer one makes a longer block.
BLOCK_TOKENS = 1 << 17


def encode_words(
    docs: DataFrame, tokenizer_json: str, end_id: int, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """(id, ids): token ids of every text and ``end_id``, two or four bytes each.

    For tokenizers that drop white space and encode words on their own. A
    null text counts as empty and has the end id only.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer_json)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = WordEncoder(shared.value)
        width = id_type(encoder.whole.get_vocab_size())
        for batch in bounded(batches):
            ids = [np.frombuffer(x, IDS) for x in encoder.encode(batch.column(1))]
            packed = [np.append(x, np.uint32(end_id)).astype(width).tobytes() for x in ids]
            yield pa.record_batch([batch.column(0), pa.array(packed, pa.binary())], ["id", "ids"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(run, f"id {kind}, ids binary")


def id_type(vocabulary: int) -> np.dtype:
    return np.dtype("<u2") if vocabulary <= 1 << 16 else IDS


def write_token_file(
    docs: DataFrame, path: str, tokenizer_json: str, end_id: int, id_col: str = "doc_id", text_col: str = "text"
) -> None:
    """Writes the corpus to the new folder ``path``.

    Texts are encoded once, into a table that both the counts and the blocks
    are made from. Ids are counted in each task and then summed, and the code
    lengths, one small number for each token id, go to every task. Documents
    are dealt to tasks by ranges of their id, so the blocks of a task follow
    those of the one before. Rows that repeat an id stand side by side; rows
    without an id come first.
    """
    spark = docs.sparkSession
    vocabulary = FragmentEncoder(tokenizer_json).tokenizer.get_vocab_size()
    width = id_type(vocabulary)
    tokens = encode_words(docs, tokenizer_json, end_id, id_col, text_col)
    tokens = write_table(tokens, run_folder(spark, "token_ids"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(vocabulary, np.int64)
        for batch in bounded(batches):
            total += np.bincount(np.frombuffer(b"".join(batch.column(0).to_pylist()), width), minlength=vocabulary)
        used = np.flatnonzero(total)
        yield pa.record_batch([pa.array(used), pa.array(total[used])], ["token_id", "n"])

    counted = tokens.select("ids").mapInArrow(count, "token_id long, n long").groupBy("token_id").agg(F.sum("n"))
    counts = np.zeros(vocabulary, np.int64)
    for token_id, n in counted.collect():  # one row for each token id of the vocabulary at most
        counts[token_id] = n
    lengths = code_lengths(counts)
    codes = [(int(i), int(lengths[i])) for i in np.flatnonzero(lengths)]
    spark.createDataFrame(codes, "token_id long, bits int").coalesce(1).write.parquet(f"{path}/codes")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec, part, start = Codec(lengths), TaskContext.get().partitionId(), 0
        for doc_ids, ids in _blocks(bounded(batches, 4 << 20), width):
            sizes = [len(x) // width.itemsize for x in ids]
            packed, checkpoints = codec.pack(np.frombuffer(b"".join(ids), width))
            row = {"part": part, "start": start, "doc_ids": doc_ids, "sizes": sizes, "bits": packed, "checkpoints": checkpoints.tolist()}
            start += sum(sizes)
            yield pa.RecordBatch.from_pylist([row], schema)

    kind = tokens.schema["id"].dataType.simpleString()
    schema = pa.schema(
        {
            "part": pa.int32(), "start": pa.int64(), "doc_ids": pa.list_(_arrow_type(kind)),
            "sizes": pa.list_(pa.int64()), "bits": pa.binary(), "checkpoints": pa.list_(pa.int64()),
        }
    )
    ranged = tokens.repartitionByRange("id").sortWithinPartitions("id")
    blocks = ranged.mapInArrow(
        pack, f"part int, start long, doc_ids array<{kind}>, sizes array<long>, bits binary, checkpoints array<long>"
    )
    blocks.write.parquet(f"{path}/blocks")


def _arrow_type(kind: str) -> pa.DataType:
    return {"bigint": pa.int64(), "int": pa.int32(), "string": pa.string()}[kind]


def _blocks(batches: Iterator[pa.RecordBatch], width: np.dtype) -> Iterator[tuple[list, list[bytes]]]:
    doc_ids, ids, tokens = [], [], 0
    for batch in batches:
        for doc_id, packed in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            doc_ids.append(doc_id)
            ids.append(packed)
            tokens += len(packed) // width.itemsize
            if tokens >= BLOCK_TOKENS:
                yield doc_ids, ids
                doc_ids, ids, tokens = [], [], 0
    if ids:
        yield doc_ids, ids


def read_token_file(spark: SparkSession, path: str, id_col: str = "doc_id") -> DataFrame:
    """One row per document: id, start, ids.

    ``ids`` holds the document's token ids with its end id as little-endian
    unsigned 32-bit integers, ``start`` counts the ids of all documents before.
    """
    codes = spark.read.parquet(f"{path}/codes").collect()  # one row for each token id
    lengths = np.zeros(max((c.token_id for c in codes), default=0) + 1, np.uint8)
    for c in codes:
        lengths[c.token_id] = c.bits
    blocks = spark.read.parquet(f"{path}/blocks")
    kind = blocks.schema["doc_ids"].dataType.elementType.simpleString()

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = Codec(lengths)
        for batch in bounded(batches, 1 << 20):
            for row in batch.to_pylist():
                ends = np.cumsum(row["sizes"])
                ids = codec.unpack(row["bits"], np.array(row["checkpoints"]), int(ends[-1])).astype(IDS).tobytes()
                starts = ends - row["sizes"]
                own = [ids[4 * i : 4 * j] for i, j in zip(starts.tolist(), ends.tolist())]
                yield pa.record_batch(
                    [
                        pa.array([row["part"]] * len(own), pa.int32()), pa.array(row["doc_ids"], _arrow_type(kind)),
                        pa.array(starts + row["start"]), pa.array(own, pa.binary()),
                    ],
                    ["part", "id", "start", "ids"],
                )

    # One row for each task that wrote blocks.
    parts = blocks.groupBy("part").agg(F.sum(F.aggregate("sizes", F.lit(0).cast("long"), lambda a, b: a + b)).alias("n"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = parts.select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset"))
    docs = blocks.mapInArrow(unpack, f"part int, id {kind}, start long, ids binary")
    return docs.join(F.broadcast(offsets), "part").select(
        F.col("id").alias(id_col), (F.col("start") + F.col("offset")).alias("start"), "ids"
    )
