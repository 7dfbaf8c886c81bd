"""Cleans the stored documents and packs them into training sequences, stage by stage.

Every stage reads all that the one before kept, and all but the last return
the columns of ``documents``. Rows that repeat an id or have none are documents
of their own; null texts count as empty, and an empty table gives no rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from segwise.llm import line_dedup, near_dedup, packing, secrets, toxicity
from segwise.llm.jobs import PACK_CHARS
from segwise.session import run_folder, write_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that are likelier not toxic, learned from all labels."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    return toxicity.without_toxic(docs, labels)


def drop_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, less the lines that at least ten sources share."""
    return _measured(line_dedup.remove_shared_lines(docs, min_sites=10))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group that shares at least 80 % of its five-word shingles."""
    numbered = _numbered(docs)
    copies = near_dedup.near_duplicates(numbered, id_col="_row").where("NOT kept").select("_row")
    return numbered.join(copies.hint("merge"), "_row", "left_anti").select(docs.columns)


def hide_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with their secrets replaced by a mark."""
    return _measured(secrets.redact_secrets(docs))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The parts of all documents in training sequences, with their place and text."""
    docs = _numbered(docs.select("doc_id", "text", "source"))
    items = docs.select(
        F.col("_row").alias("id"), F.char_length("text").alias("size"), "source", F.md5("text").alias("cluster")
    )
    places = packing.pack_documents(items, PACK_CHARS).withColumnRenamed("id", "_row")
    part = F.substring("text", (F.col("doc_start") + 1).cast("int"), F.col("size").cast("int"))
    joined = places.join(docs.select("_row", "doc_id", "text").hint("merge"), "_row")
    return joined.select("pack_id", "pack_start", "doc_id", "doc_start", "size", part.alias("text"))


def _numbered(docs: DataFrame) -> DataFrame:
    """``docs`` stored with a number for each row, since ids can be missing or repeated."""
    return write_table(docs.withColumn("_row", F.monotonically_increasing_id()), run_folder(docs.sparkSession, "numbered_documents"))


def _measured(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", F.char_length("text").cast("long"))


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_boilerplate),
    ("near duplicates", drop_near_duplicates),
    ("secret scan", hide_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the stored documents; each result is written and read again."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    folder = run_folder(spark, "corpus_pipeline")
    for number, (_, stage) in enumerate(STAGES):
        docs = write_table(stage(spark, docs, sf_dir), f"{folder}/{number}")
    return docs
