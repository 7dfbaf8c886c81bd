"""Byte-level BPE encoding and decoding of whole texts, split at certain boundaries.

Two neighbouring bytes that stand inside no token of the vocabulary can
never be merged, so a text may be cut between them: its parts are encoded on
their own and their ids put one after the other. Most words end at such a
cut, and as parts repeat, each is encoded once per task.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from segwise.llm.text import bounded
from segwise.llm.tokens import IDS, FragmentEncoder

#: White space outside ASCII, in UTF-8.
WIDE_SPACE = re.compile(rb"\xc2[\x85\xa0]|\xe1\x9a\x80|\xe2\x80[\x80-\x8a\xa8\xa9\xaf]|\xe2\x81\x9f|\xe3\x80\x80")
#: Texts or ids that a task cuts up at a time, as each becomes many small objects.
BATCH_BYTES = 1 << 20
SPACE = b"\t\n\x0b\x0c\r "


def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in a byte-level vocabulary.

    Visible Latin-1 characters stand for themselves, the other bytes in
    ascending order for the characters from 256 on.
    """
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = sorted(set(range(256)) - set(visible))
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}


def token_bytes(spec: dict) -> tuple[dict[int, bytes], dict[int, bytes]]:
    """(vocabulary, added tokens) of a byte-level tokenizer's definition: the bytes of each id."""
    letters = byte_letters()
    tokens = {i: bytes(letters[c] for c in token) for token, i in spec["model"]["vocab"].items()}
    return tokens, {t["id"]: t["content"].encode() for t in spec["added_tokens"]}


def decode(ids: bytes, bytes_of: dict[int, bytes]) -> str:
    """The text of the ids; bytes that are no UTF-8 become replacement characters."""
    return b"".join(map(bytes_of.__getitem__, np.frombuffer(ids, IDS).tolist())).decode(errors="replace")


class ByteBpe:
    """Encodes with a byte-level tokenizer that has no normaliser or prefix space."""

    def __init__(self, tokenizer_json: str) -> None:
        spec = json.loads(tokenizer_json)
        split = spec["pre_tokenizer"] or {}
        if spec["normalizer"] or split.get("type") != "ByteLevel" or split["add_prefix_space"]:
            raise ValueError("the tokenizer isn't plain byte-level BPE")
        if any(t["lstrip"] or t["rstrip"] or t["single_word"] for t in spec["added_tokens"]):
            raise ValueError("an added token takes in the text around it")
        tokens, added = token_bytes(spec)
        self.cuts = self._certain_cuts([t for i, t in tokens.items() if i not in added])
        self.added = re.compile(b"|".join(map(re.escape, sorted(added.values(), key=len, reverse=True))) or rb"(?!)")
        self.encoder = FragmentEncoder(tokenizer_json)

    @staticmethod
    def _certain_cuts(tokens: list[bytes]) -> np.ndarray:
        """cuts[a, b]: between bytes a and b a text may be cut.

        No token holds the pair. The cut is also one that splitting into
        words can't see: it isn't inside a character, after a space (how
        spaces are dealt out depends on what follows) or before an
        apostrophe (which could then begin a contraction).
        """
        cuts = np.ones((256, 256), bool)
        for token in tokens:
            codes = np.frombuffer(token, np.uint8)
            cuts[codes[:-1], codes[1:]] = False
        cuts[list(SPACE)] = False
        cuts[:, ord("'")] = False
        cuts[:, 0x80:0xC0] = False
        return cuts

    def fragments(self, text: bytes) -> list[bytes]:
        codes = np.frombuffer(text, np.uint8)
        cut = self.cuts[codes[:-1], codes[1:]]  # cut[i]: between i and i + 1
        if not text.isascii():
            for m in WIDE_SPACE.finditer(text):
                cut[m.end() - 1 : m.end()] = False
        for m in self.added.finditer(text):
            cut[m.start() : m.end() - 1] = False
            cut[m.end() - 1 : m.end()] = True
            if m.start():
                cut[m.start() - 1] = True
        at = [0, *(np.flatnonzero(cut) + 1).tolist(), len(text)]
        return [text[i:j] for i, j in zip(at, at[1:])]

    def encode(self, text: bytes) -> bytes:
        """Ids as little-endian unsigned 32-bit integers."""
        return self.encoder.encode(self.fragments(text)) if text else b""


def encode_texts(docs: DataFrame, tokenizer_json: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: id, ids (little-endian unsigned 32-bit integers in one binary).

    A null or empty text has no ids. Rows that repeat an id are each encoded.
    The tokenizer's definition, of a few MB, goes to every task.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer_json)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = ByteBpe(shared.value)
        for batch in bounded(batches, BATCH_BYTES):
            texts = batch.column(1).cast(pa.binary()).to_pylist()
            pieces = [bpe.fragments(x) if x else [] for x in texts]
            bpe.encoder.learn({f for x in pieces for f in x})
            ids = [bpe.encoder.encode(x) for x in pieces]
            yield pa.record_batch([batch.column(0), pa.array(ids, pa.binary())], [id_col, "ids"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(run, f"`{id_col}` {kind}, ids binary")


def decode_ids(encoded: DataFrame, tokenizer_json: str, id_col: str = "doc_id") -> DataFrame:
    """``encoded`` (id, ids) with the column decoded, the text of the ids."""
    shared = encoded.sparkSession.sparkContext.broadcast(tokenizer_json)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens, added = token_bytes(json.loads(shared.value))
        bytes_of = tokens | added
        for batch in bounded(batches, BATCH_BYTES):
            texts = [decode(x or b"", bytes_of) for x in batch.column(1).to_pylist()]
            yield pa.record_batch([*batch.columns, pa.array(texts, pa.string())], [id_col, "ids", "decoded"])

    kind = encoded.schema[id_col].dataType.simpleString()
    return encoded.select(id_col, "ids").mapInArrow(run, f"`{id_col}` {kind}, ids binary, decoded string")
