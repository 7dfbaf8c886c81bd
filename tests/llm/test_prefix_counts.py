"""Token counts of every prefix against the tokenizers library."""

import os
import random

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from segwise.llm.jobs import tokenizer
from segwise.llm.prefix_counts import PrefixCounter, characters_within, count_prefixes, tokens_within

#: Made up to meet the tokenizer's rules: contractions, added tokens, other scripts, white space of all kinds, long pieces.
TEXTS = [
    "", " ", "Hello world, don't we'll 'r '' --'s it's1234 ..!?!! a", "'re're' 'REx Don'T n't'd '", "x" * 200, "ab" * 150 + "é" * 90,
    "<|endoftext|>abc##<|endoftext|><|startoftext|>x <|end", "Žluťoučký ΣΑΣ ΟΔΟΣ İstanbul Straße ς", "漢字かな交じり文 สวัสดี 😀👩‍👩‍👧 hi",
    "  　 x\x1c\x1dy\x85z​﻿hey\x00a \x0b b\r\n", "#$%&" * 40 + "1" * 70,
]


@pytest.fixture(scope="module")
def library():
    known = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return lambda text: len(known.encode(text, add_special_tokens=False).ids)


def test_every_prefix(library):
    counter = PrefixCounter(tokenizer("word_bpe_49k.json"))
    rng = random.Random(3)
    mixed = ["".join(rng.choice("abehnrt'sdlEé1 .<|>σΣ漢\n") for _ in range(rng.randrange(60))) for _ in range(150)]
    texts = TEXTS + mixed
    for text, counts in zip(texts, counter.counts(texts), strict=True):
        assert counts.tolist() == [library(text[: i + 1]) for i in range(len(text))], text


def test_composed_characters_are_not_cut(library):
    text = "école café"
    counts = PrefixCounter(tokenizer("word_bpe_49k.json")).counts([text])[0].tolist()
    ends = [i for i in range(len(text)) if text[i + 1 : i + 2] != "́"]
    assert [counts[i] for i in ends] == [library(text[: i + 1]) for i in ends]
    assert counts[0] == counts[1]


def test_results_do_not_depend_on_memory():
    small, large = (PrefixCounter(tokenizer("word_bpe_49k.json"), memory) for memory in (1, 10**6))
    for text in TEXTS:
        assert small.counts([text])[0].tolist() == large.counts([text])[0].tolist()


def test_budgets(spark, library):
    rows = [(1, "the quick brown fox jumps"), (1, "the quick brown fox jumps"), (None, "unbelievable"), (2, None), (3, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("prefix_tokens", F.lit("clash"))
    counted = count_prefixes(docs, tokenizer("word_bpe_49k.json"))
    got = counted.select("doc_id", "n_bytes", tokens_within("prefix_tokens"), tokens_within("prefix_tokens", 9), characters_within("prefix_tokens", 2))
    want = []
    for doc_id, text in rows:
        text = text or ""
        fits = max(i for i in range(len(text) + 1) if library(text[:i]) <= 2)
        want.append((doc_id, len(text), library(text), library(text[:9]), fits))
    assert [tuple(r) for r in got.collect()] == want
    assert count_prefixes(docs.limit(0), tokenizer("word_bpe_49k.json")).collect() == []
