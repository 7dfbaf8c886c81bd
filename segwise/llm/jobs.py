"""The corpus jobs: each applies one operator to a whole stored table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from segwise.llm import (
    bpe,
    exact_dedup,
    filter_audit,
    fingerprints,
    line_dedup,
    near_dedup,
    packing,
    prefix_counts,
    secrets,
    token_files,
    toxicity,
    url_filter,
    whitening,
)
from segwise.llm.text import ascii_lower
from segwise.llm.tokens import tokenizer_json
from segwise.session import run_folder, write_table


def documents(spark: SparkSession, tables: str) -> DataFrame:
    return spark.read.parquet(f"{tables}/documents.parquet")


def tokenizer(name: str) -> str:
    """Definition of a tokenizer in the folder that TOKENIZER_DIR names."""
    return tokenizer_json(os.path.join(os.environ["TOKENIZER_DIR"], name))


def exact_duplicates(spark: SparkSession, tables: str) -> DataFrame:
    """Which documents repeat a text, but for the case of A-Z; of equal ones the newest stays."""
    return exact_dedup.exact_duplicates(documents(spark, tables), keep="largest", normalise=ascii_lower)


def token_file_index(spark: SparkSession, tables: str) -> DataFrame:
    """Writes all documents to a token file; returns place, size and checksum of each as read back."""
    path = run_folder(spark, "token_file")
    token_files.write_token_file(documents(spark, tables), path, tokenizer("word_bpe_49k.json"), end_id=1)
    docs = token_files.read_token_file(spark, path)
    size = (F.octet_length("ids") / 4).cast("long")
    return docs.select("doc_id", "start", size.alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def bpe_round_trip(spark: SparkSession, tables: str) -> DataFrame:
    """Encodes all documents to byte-level BPE and decodes them; returns sizes and digests of both."""
    definition = tokenizer("byte_bpe_50k.json")
    both = bpe.decode_ids(bpe.encode_texts(documents(spark, tables), definition), definition)
    return both.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


#: Sites that are blocked or allowed; the longest rule that fits a URL decides.
URL_RULES = [("block", "net/"), ("allow", "example.net/en/"), ("block", "example.com/de/"), ("allow", "org/fr/")]


def judged_urls(spark: SparkSession, tables: str) -> DataFrame:
    """Whether each page may be used, by the site rules."""
    return url_filter.judge_urls(spark.read.parquet(f"{tables}/pages.parquet"), URL_RULES)


#: Characters of one training sequence, about 2,000 tokens.
PACK_CHARS = 8192


def packed_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Which training sequence each part of each document goes to."""
    docs = documents(spark, tables)
    items = docs.select(
        F.col("doc_id").alias("id"), F.char_length("text").alias("size"), "source", F.md5(ascii_lower(F.col("text"))).alias("cluster")
    )
    return packing.pack_documents(items, PACK_CHARS).withColumnRenamed("id", "doc_id")


def toxicity_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Toxicity of all documents, learned from four fifths of the labels; the others are held out."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    labels = spark.read.parquet(f"{tables}/labels.parquet").where(~held_out)
    scored = toxicity.score_toxicity(documents(spark, tables), labels)
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "neighbours"
    )


def near_duplicates(spark: SparkSession, tables: str) -> DataFrame:
    """Groups of documents that share at least 85 % of their three-word shingles."""
    return near_dedup.near_duplicates(documents(spark, tables), size=3, percent=85)


def documents_without_boilerplate(spark: SparkSession, tables: str) -> DataFrame:
    """All documents, less the lines that at least ten sources share."""
    return line_dedup.remove_shared_lines(documents(spark, tables), min_sites=10)


def found_secrets(spark: SparkSession, tables: str) -> DataFrame:
    """Every long string in the documents that may be a secret, and how likely it is one."""
    return secrets.scan_secrets(documents(spark, tables))


def fingerprint_comparison(spark: SparkSession, tables: str) -> DataFrame:
    """Fingerprints of all documents, compared with those of an edited text and of another document."""
    return fingerprints.compare_with_edited(documents(spark, tables))


def whitened_embeddings(spark: SparkSession, tables: str) -> DataFrame:
    """The sixteen largest uncorrelated components of every embedding, and how well they are fitted."""
    vectors = spark.read.parquet(f"{tables}/embeddings.parquet")
    model = whitening.fit_whitening(vectors, "embedding", components=16)
    explained = F.array(*[F.lit(x) for x in model.explained]).cast("array<double>")
    rows = whitening.whiten(vectors, model, "vec_id", "embedding")
    return rows.select("vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened")).select(
        "vec_id", (F.col("place") + 1).alias("component"), F.lit(model.n).cast("long").alias("n"), "deviation", "whitened",
        F.get(explained, F.col("place")).alias("explained"), F.lit(model.identity_error).alias("identity_error"),
    )


#: Tokens that one training sequence can hold.
MAX_TOKENS = 2048


def token_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Bytes and tokens of all documents, and which are too long for one sequence."""
    counted = prefix_counts.count_prefixes(documents(spark, tables), tokenizer("word_bpe_49k.json"))
    tokens = prefix_counts.tokens_within("prefix_tokens")
    return counted.select("doc_id", "n_bytes", tokens.alias("n_tokens"), (tokens > MAX_TOKENS).alias("over_limit"))


def filter_interactions(spark: SparkSession, tables: str) -> DataFrame:
    """What five text filters remove in each language, in every order they can run in.

    The texts are judged once, into a narrow table that all counts are made from.
    """
    text = F.coalesce("text", F.lit(""))
    failures = [fails.alias(name) for name, fails in filter_audit.text_failures(text).items()]
    judged = documents(spark, tables).select(
        "doc_id", F.coalesce("lang", F.lit("")).alias("lang"), F.unhex(F.sha2(text, 256)).alias("digest"), *failures
    )
    judged = write_table(judged, run_folder(spark, "judged_documents"))
    judged = filter_audit.repeats_earlier(judged, "doc_id", "digest", "E")
    labels = spark.read.parquet(f"{tables}/labels.parquet").groupBy("doc_id").agg(
        F.bool_or(F.col("quality") == 1).alias("good"), F.bool_or(F.col("toxic") == 1).alias("toxic")
    )
    marks = {"good_lost": "good", "toxic_lost": "toxic"}
    return filter_audit.audit_filters(judged.join(labels, "doc_id", "left"), "lang", list("ABCDE"), marks)
