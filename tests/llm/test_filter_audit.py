"""The audit of filters against running them one after the other, in every order."""

import random
from itertools import permutations

from pyspark.sql import functions as F

from segwise.llm.filter_audit import audit_filters, repeats_earlier, text_failures


def test_against_running_every_order(spark):
    rng = random.Random(5)
    rows = [(rng.choice(["x", "y", "z"]), *[rng.choice([True, False, None]) for _ in "ABCD"], rng.choice([True, False, None])) for _ in range(400)]
    rows += [("clean", False, False, False, False, True)]
    docs = spark.createDataFrame(rows, "site string, A boolean, B boolean, C boolean, D boolean, good boolean")
    docs = docs.withColumn("fails", F.lit("clash")).withColumn("all", F.lit("clash"))
    got = {tuple(r)[:3]: tuple(r)[3:] for r in audit_filters(docs, "site", list("ABCD"), {"good_lost": "good"}).collect()}

    want, shares = {}, {}
    for part in {r[0] for r in rows}:
        for order in permutations("ABCD"):
            left = [r for r in rows if r[0] == part]
            everyone = left
            for step, name in enumerate(order, 1):
                i = "ABCD".index(name) + 1
                removed = [r for r in left if r[i]]
                left = [r for r in left if not r[i]]
                failing = [r for r in everyone if r[i]]
                only = [r for r in failing if sum(map(bool, r[1:5])) == 1]
                want[part, "".join(order), step] = [len(left), len(removed), len(failing) - len(removed), len(only), sum(bool(r[5]) for r in removed)]
                shares[part, name] = shares.get((part, name), 0) + len(removed)
    assert got == {key: (*row, shares[key[0], key[1][key[2] - 1]]) for key, row in want.items()}


def test_text_failures(spark):
    texts = ["", " \n", "a b " * 60, " ".join(map(str, range(100))), "AB cdefghijklmnopqrst", "Abcdefghij", "x | y", "a\x0bb c"]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, text string")
    rows = docs.select("i", *[c.alias(n) for n, c in text_failures(F.col("text")).items()]).orderBy("i").collect()
    assert ["".join(n for n in "ABCD" if r[n]) for r in rows] == ["A", "A", "B", "", "A", "A", "AD", "A"]


def test_repeats_of_smaller_ids(spark):
    rows = [(3, "a"), (1, "a"), (2, "b"), (2, "b"), (5, "b"), (None, "a"), (None, "c"), (4, None)]
    docs = spark.createDataFrame(rows, "doc_id long, digest string")
    got = [(r.doc_id, r.digest, r.again) for r in repeats_earlier(docs, "doc_id", "digest", "again").collect()]
    want = [(i, d, i is not None and d is not None and any(j is not None and j < i and d == e for j, e in rows)) for i, d in rows]
    assert sorted(got, key=str) == sorted(want, key=str)


def test_empty_table(spark):
    docs = spark.createDataFrame([], "part string, A boolean, B boolean")
    assert audit_filters(docs, "part", ["A", "B"], {}).collect() == []
