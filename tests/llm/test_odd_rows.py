"""Every operator over nulls, empty and long texts, ties, repeated rows, empty tables and clashing columns."""

import pytest
from pyspark.sql import functions as F

from segwise.llm import exact_dedup, fingerprints, line_dedup, near_dedup, packing, secrets, toxicity, url_filter

LONG = "some quite long text of many words " * 3000
ROWS = [
    (1, "one two three four five six seven", "a"),
    (1, "one two three four five six seven", "a"),
    (2, "one two three four five six seven", None),
    (3, None, "b"),
    (4, "", "b"),
    (5, LONG, "c"),
    (None, "no id here", "c"),
    (6, " \n\n ", "c"),
]
#: Names that the operators use for columns of their own.
CLASHING = ["id", "body", "digest", "keep_id", "size", "component", "score", "found", "label", "key", "site"]


@pytest.fixture(scope="module")
def odd_docs(spark):
    docs = spark.createDataFrame(ROWS, "doc_id long, text string, source string")
    return docs.select("*", *(F.lit("x").alias(name) for name in CLASHING))


def labels(spark):
    return spark.createDataFrame([(1, 1), (1, 0), (2, None), (5, 0), (None, 1), (99, 1)], "doc_id long, toxic int")


def items(docs):
    return docs.select(F.col("doc_id").alias("id"), F.char_length("text").alias("size"), "source", F.col("text").alias("cluster"))


OPERATORS = {
    "exact": lambda s, d: exact_dedup.exact_duplicates(d),
    "near": lambda s, d: near_dedup.near_duplicates(d),
    "toxicity": lambda s, d: toxicity.score_toxicity(d, labels(s)),
    "lines": lambda s, d: line_dedup.remove_shared_lines(d, min_sites=2),
    "redact": lambda s, d: secrets.redact_secrets(d),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_every_row_has_a_result(spark, odd_docs, name):
    assert OPERATORS[name](spark, odd_docs).count() == len(ROWS)
    assert OPERATORS[name](spark, odd_docs.limit(0)).count() == 0


def test_exact_groups(spark, odd_docs):
    got = {(r.doc_id, r.keep_id, r.group_size, r.kept) for r in exact_dedup.exact_duplicates(odd_docs).collect()}
    assert {(1, 1, 3, True), (2, 1, 3, False), (3, 3, 2, True), (4, 3, 2, False), (None, None, 1, True)} <= got


def test_near_groups(spark, odd_docs):
    got = {(r.doc_id, r.n_shingles, r.component_id, r.kept) for r in near_dedup.near_duplicates(odd_docs).collect()}
    assert {(1, 3, 1, True), (2, 3, 1, False), (3, 0, 3, True), (4, 0, 4, True), (6, 0, 6, True)} <= got


def test_packing_places_everything_once(spark, odd_docs):
    got = packing.pack_documents(items(odd_docs), 1000).toPandas()
    assert got["size"].sum() == sum(len(text or "") for _, text, _ in ROWS)
    assert got.groupby("pack_id")["size"].sum().max() <= 1000
    assert packing.pack_documents(items(odd_docs.limit(0)), 1000).count() == 0


def test_fingerprints_count_a_repeated_id_once(spark, odd_docs):
    got = {r.doc_id: r for r in fingerprints.compare_with_edited(odd_docs).collect()}
    assert sorted(got) == [1, 2, 3, 4, 5, 6]
    assert got[1].fingerprint == got[2].fingerprint and got[4].near_next == got[4].near_edited == 1
    assert fingerprints.compare_with_edited(odd_docs.limit(0)).count() == 0


def test_urls(spark):
    urls = [None, "", "no scheme", "http://", "HTTP://A.B.Net/x", "https://net?/", "x://knet/", "x://sub.example.NET/en/a#/", "x://net/\x00"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id int, url string").withColumn("rule", F.lit(1))
    rules = [("block", "net/"), ("allow", "example.net/en/")]
    got = [(r.rule, r.verdict) for r in url_filter.judge_urls(pages, rules).orderBy("page_id").collect()]
    none = (None, "allow")
    assert got == [none, none, none, none, ("net/", "block"), none, none, ("example.net/en/", "allow"), ("net/", "block")]
    assert url_filter.judge_urls(pages, []).where("verdict = 'allow'").count() == len(urls)
