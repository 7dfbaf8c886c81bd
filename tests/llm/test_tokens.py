import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from segwise.llm import bpe, token_files
from segwise.llm.huffman import Codec, code_lengths
from segwise.llm.tokens import IDS, tokenizer_json
from segwise.session import run_folder

PARTS = [
    "don't", "'s", "'sound", "!'s", " ", "  ", "\n", "\u00a0", "\u3000", "\u00e9", "\u65e5\u672c", "12", "3a", "<|endoftext|>",
    "<|end", "\u0301", "\U0001f600", "\t", "...", "'", "\x1c", " a", "q", "\x00",
]


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(5)
    mixed = ["".join(rng.choice(PARTS) for _ in range(rng.randrange(1, 14))) for _ in range(3000)]
    return [None, "", "x" * 200_000, *mixed]


def definition(name):
    return tokenizer_json(os.path.join(os.environ["TOKENIZER_DIR"], name))


def library_ids(name, texts):
    tokenizer = Tokenizer.from_str(definition(name))
    return [tokenizer.encode(x or "", add_special_tokens=False).ids for x in texts]


def test_split_encoding_equals_whole_encoding(spark, texts):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    both = bpe.decode_ids(bpe.encode_texts(docs, definition("byte_bpe_50k.json")), definition("byte_bpe_50k.json"))
    got = both.orderBy("doc_id").collect()
    assert [np.frombuffer(r.ids, IDS).tolist() for r in got] == library_ids("byte_bpe_50k.json", texts)
    assert [r.decoded for r in got] == [x or "" for x in texts]


def test_token_file_round_trip(spark, texts):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string").repartition(5)
    path = run_folder(spark, "test_tokens")
    token_files.write_token_file(docs, path, definition("word_bpe_49k.json"), end_id=1)
    got = token_files.read_token_file(spark, path).orderBy("doc_id").collect()
    expected = [ids + [1] for ids in library_ids("word_bpe_49k.json", texts)]
    assert [np.frombuffer(r.ids, IDS).tolist() for r in got] == expected
    assert [r.start for r in got] == [0, *np.cumsum([len(x) for x in expected])[:-1].tolist()]


def test_empty_token_file(spark):
    path = run_folder(spark, "test_tokens")
    docs = spark.createDataFrame([], "doc_id int, text string")
    token_files.write_token_file(docs, path, definition("word_bpe_49k.json"), end_id=1)
    assert token_files.read_token_file(spark, path).count() == 0


@pytest.mark.parametrize("counts", [[0, 5], [1, 1], [3, 0, 9, 1, 1], [2**k for k in range(40)], list(range(5000))])
def test_codes_are_complete_and_read_back(counts):
    counts = np.array(counts)
    lengths = code_lengths(counts)
    used = lengths[counts > 0].astype(float)
    assert lengths.max() <= 20 and (lengths[counts == 0] == 0).all()
    assert (2.0 ** -used).sum() == (1 if len(used) > 1 else 0.5)
    symbols = np.random.default_rng(1).choice(np.flatnonzero(counts), 1001)
    assert (Codec(lengths).unpack(*Codec(lengths).pack(symbols), len(symbols)) == symbols).all()
