"""Token ids of text fragments, encoded once and then remembered."""

from __future__ import annotations

import json
import os
import struct
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from tokenizers import Tokenizer

IDS = np.dtype("<u4")


class FragmentEncoder:
    """Encodes texts that are given as fragments whose ids don't depend on each other.

    The ids of a fragment are kept as little-endian unsigned 32-bit integers.
    At most ``memory`` fragments are remembered; beyond that they are forgotten
    and encoded again, so the result never depends on it.
    """

    def __init__(self, tokenizer_json: str, memory: int = 500_000) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.memory = memory
        self.known: dict = {}

    def learn(self, fragments: Iterable) -> None:
        new = [x for x in set(fragments) if x not in self.known]
        if len(self.known) + len(new) > self.memory:
            self.known.clear()
            new = list(set(fragments))
        for at in range(0, len(new), 10_000):
            part = new[at : at + 10_000]
            texts = [x.decode() if isinstance(x, bytes) else x for x in part]
            for fragment, got in zip(part, self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)):
                self.known[fragment] = struct.pack(f"<{len(got.ids)}I", *got.ids)

    def encode(self, fragments: list) -> bytes:
        """The ids of all fragments, one after the other."""
        try:
            return b"".join(map(self.known.__getitem__, fragments))
        except KeyError:
            self.learn(fragments)
            return b"".join(map(self.known.__getitem__, fragments))


class WordEncoder:
    """Encodes texts with a tokenizer that drops white space and marks the end of each word.

    Each different word of a batch is taken once. Words of Latin letters and
    ASCII signs are lower-cased and cut into pieces as the tokenizer does it.
    Pieces are encoded many at a time, as the end marks tell their ids apart,
    and at most ``memory`` are remembered. Other words go through the whole
    tokenizer one by one.
    """

    #: Words that normalising only lower-cases.
    LATIN = "^[!-~\u00a1-\u024f]+$"

    def __init__(self, tokenizer_json: str, memory: int = 500_000) -> None:
        spec = json.loads(tokenizer_json)
        split, to_bytes = spec["pre_tokenizer"]["pretokenizers"]
        suffix = spec["model"]["end_of_word_suffix"]
        if [x["type"] for x in spec["normalizer"]["normalizers"]] != ["NFC", "Replace", "Lowercase"] or not suffix:
            raise ValueError("the tokenizer doesn't encode words on their own")
        self.whole = FragmentEncoder(tokenizer_json).tokenizer
        self.added = "|".join(regex.escape(t["content"]) for t in spec["added_tokens"])
        self.pieces = regex.compile(split["pattern"]["Regex"] + "| ")
        at_spaces = {"type": "WhitespaceSplit"}
        spec |= {"normalizer": None, "added_tokens": [], "pre_tokenizer": at_spaces}
        self.ascii = Tokenizer.from_str(json.dumps(spec))  # visible ASCII signs stand for their own bytes
        spec["pre_tokenizer"] = {"type": "Sequence", "pretokenizers": [at_spaces, to_bytes]}
        self.plain = Tokenizer.from_str(json.dumps(spec))
        self.ends = np.zeros(max(spec["model"]["vocab"].values()) + 1, bool)
        self.ends[[i for token, i in spec["model"]["vocab"].items() if token.endswith(suffix)]] = True
        self.memory = memory
        self.known: dict[str, bytes] = {}

    def encode(self, texts: pa.Array) -> list[bytes]:
        """Ids of each text as little-endian unsigned 32-bit integers; a null text has none."""
        spaced = pc.replace_substring_regex(texts.fill_null(""), "[\t-\r]", " ")
        split = pc.split_pattern(spaced, " ")
        words = split.flatten().dictionary_encode()
        latin = pc.match_substring_regex(words.dictionary, self.LATIN)
        if self.added:
            latin = pc.and_not(latin, pc.match_substring_regex(words.dictionary, self.added))
        latin = latin.to_numpy(zero_copy_only=False)
        ids = pa.concat_arrays([self._latin_ids(words.dictionary.filter(latin)), self._other_ids(words.dictionary.filter(~latin))])
        place = np.where(latin, np.cumsum(latin) - 1, latin.sum() + np.cumsum(~latin) - 1)
        offsets, joined = _parts(ids.take(pa.array(place[words.indices.to_numpy()])))
        at = offsets[split.offsets.to_numpy()].tolist()
        return [joined[i:j] for i, j in zip(at, at[1:])]

    def _latin_ids(self, words: pa.Array) -> pa.Array:
        pieces = self.pieces.findall(" ".join([*words.to_pylist(), ""]).lower())
        self._learn(set(pieces))
        ids = [self.known[x] for x in pieces]
        ends = np.cumsum(np.fromiter(map(len, ids), np.int64, len(ids)))
        spaces = np.fromiter(map(" ".__eq__, pieces), bool, len(pieces))
        offsets = np.append(0, ends[spaces]) if len(words) else np.zeros(1, np.int64)
        return pa.Array.from_buffers(pa.large_binary(), len(words), [None, pa.py_buffer(offsets), pa.py_buffer(b"".join(ids))])

    def _other_ids(self, words: pa.Array) -> pa.Array:
        got = self.whole.encode_batch_fast(words.to_pylist(), add_special_tokens=False)
        return pa.array([struct.pack(f"<{len(x.ids)}I", *x.ids) for x in got], pa.large_binary())

    def _learn(self, pieces: set[str]) -> None:
        if len(self.known) + len(pieces) > self.memory:
            self.known.clear()
        self.known[" "] = b""
        for part, ids, ends in self._encoded({x for x in pieces if x not in self.known}):
            packed, ends = ids.tobytes(), (4 * ends).tolist()
            self.known.update(zip(part, (packed[i:j] for i, j in zip([0, *ends], ends)), strict=True))

    def piece_sizes(self, pieces: set[str]) -> Iterator[tuple[str, int]]:
        """Each piece, in lower case as splitting leaves it, and how many tokens it has."""
        for part, _, ends in self._encoded(pieces):
            yield from zip(part, np.diff(ends, prepend=0).tolist(), strict=True)

    def _encoded(self, pieces: set[str]) -> Iterator[tuple[list[str], np.ndarray, np.ndarray]]:
        """Some of the pieces at a time, their ids and where those of each end."""
        visible = {x for x in pieces if x.isascii() and x.isprintable()}
        for tokenizer, group in ((self.ascii, visible), (self.plain, pieces - visible)):
            ordered = sorted(group)  # similar pieces take the same merges, which are then at hand
            for start in range(0, len(ordered), 5000):
                part = ordered[start : start + 5000]
                ids = np.array(tokenizer.encode_batch_fast([" ".join(part)], add_special_tokens=False)[0].ids, IDS)
                yield part, ids, np.flatnonzero(self.ends[ids]) + 1


def _parts(values: pa.Array) -> tuple[np.ndarray, bytes]:
    """Where each of the values, and the end, lies in all of them joined."""
    if not len(values):
        return np.zeros(1, np.int64), b""
    _, offsets, joined = values.buffers()
    return np.frombuffer(offsets, np.int64, len(values) + 1), joined.to_pybytes() if joined else b""


def tokenizer_json(path: str) -> str:
    with open(path, encoding="utf-8") as file:
        return file.read()
