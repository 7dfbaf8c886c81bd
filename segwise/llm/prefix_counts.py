"""Exact token counts of every prefix of every text.

How many tokens a text has when it is cut anywhere, or where to cut it to stay
within a budget, can then be read off without encoding anything again. For
tokenizers that encode words on their own and mark each word's end.
"""

from __future__ import annotations

import json
import re
import unicodedata
from array import array
from collections.abc import Iterator
from functools import cached_property
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from segwise.llm.bpe import byte_letters
from segwise.llm.text import bounded
from segwise.llm.tokens import WordEncoder

#: What tokenizers take for white space.
SPACE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
WORDS = re.compile(f"[^{SPACE}]+[{SPACE}]*|[{SPACE}]+")
SOLID = re.compile(f"[^{SPACE}]*")
GAP = re.compile(f"[{SPACE}]+")


class PieceCounts:
    """Counts for a piece of a word, which merges never leave, in the letters that stand for bytes.

    The last token of a prefix is the one token that could follow the last
    token of what stands before it: encoding the two together must leave both
    as they are. So each prefix takes its count from a shorter one, and the
    work grows with the piece's length alone.
    """

    def __init__(self, merges: list, vocabulary: dict[str, int], word_end: str) -> None:
        self.ranks = {tuple(m.split(" ") if isinstance(m, str) else m): i for i, m in enumerate(merges)}
        self.made = {a + b: (rank, a, b) for (a, b), rank in self.ranks.items()}
        whole = {t for t in vocabulary if self._is_whole(t)}
        self.inner = {t for t in whole if not t.endswith(word_end)}
        self.final = {t[: -len(word_end)]: t for t in whole if t.endswith(word_end)}
        self.longest = max(map(len, self.inner | self.final.keys()))

    def _is_whole(self, token: str) -> bool:
        """Whether encoding the token's letters gives the token."""
        if token not in self.made:
            return True
        rank, a, b = self.made[token]
        return all(self.made.get(x, (-1,))[0] < rank and self._is_whole(x) for x in (a, b)) and self._apart(a, b, rank)

    def _apart(self, left: str, right: str, until: float = float("inf")) -> bool:
        """Whether two tokens side by side aren't merged across their border before merge ``until``.

        Goes back in time: at each step the younger of the two tokens at the
        border is taken apart. What stood there could only have merged across
        before that token was made; of equal merges the left one comes first.
        """
        while left:
            if self.ranks.get((left, right), until) < until:
                return False
            young, _, inner = self.made.get(left, (-1, "", ""))
            other, outer, _ = self.made.get(right, (-1, "", ""))
            if young > other:
                until, left = young, inner
            elif other >= 0:
                until, right = other + 1, outer
            else:
                break
        return True

    def of(self, piece: str) -> list[int]:
        """Tokens of each prefix of the piece, as words of their own."""
        last, inner, final = [""], [0], [0]  # last token, tokens while the word goes on, tokens when it ends
        for stop in range(1, len(piece) + 1):
            starts = range(max(0, stop - self.longest), stop)
            k = next(k for k in starts if piece[k:stop] in self.inner and self._apart(last[k], piece[k:stop]))
            end = next(k for k in starts if piece[k:stop] in self.final and self._apart(last[k], self.final[piece[k:stop]]))
            last.append(piece[k:stop])
            inner.append(inner[k] + 1)
            final.append(inner[end] + 1)
        return final[1:]


class PrefixCounter:
    """Counts the tokens of every prefix of texts.

    The count at a character is the one before its piece of a word and that of
    the piece's part up to there, which is looked up. Each different part is
    encoded once; about ``memory`` pieces and parts are remembered.
    """

    #: Longer pieces are counted by ``PieceCounts``: encoding all their parts would take quadratic time.
    LONG = 64

    def __init__(self, tokenizer_json: str, memory: int = 1_000_000) -> None:
        self.spec = json.loads(tokenizer_json)
        added = self.spec["added_tokens"]
        if any(t["lstrip"] or t["rstrip"] or t["single_word"] for t in added):
            raise ValueError("an added token takes in the text around it")
        self.encoder = WordEncoder(tokenizer_json)
        self.normalise = self.encoder.whole.normalizer.normalize_str
        pieces = self.spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        self.pieces = regex.compile(pieces)
        self.pieces_and_gaps = regex.compile(f"{pieces}|[{SPACE}]+")
        self.added = re.compile("|".join(re.escape(t["content"]) for t in added) or "(?!)")
        self.letters = {b: c for c, b in byte_letters().items()}
        self.memory = memory
        self.known: dict[str, bytes] = {}
        self.parts: dict[str, int] = {}

    @cached_property
    def long_pieces(self) -> PieceCounts:
        model = self.spec["model"]
        return PieceCounts(model["merges"], model["vocab"], model["end_of_word_suffix"])

    def counts(self, texts: list[str]) -> list[np.ndarray]:
        """For each text the tokens of its first character, its first two, and so on.

        A cut inside a character that several code points make up counts as
        one after it.
        """
        if len(self.known) + len(self.parts) > self.memory:
            self.known.clear()
            self.parts.clear()
        split, new = [], set()
        for text in texts:
            if self._keeps_places(text) and not self.added.search(text):
                split.append(self.pieces_and_gaps.findall(text.lower()))
                new.update(split[-1])
            else:
                split.append(WORDS.findall(text))
                self.known.update({w: array("i", self._word(w)).tobytes() for w in split[-1] if w not in self.known})
        self._learn([p for p in new if p not in self.known])
        return [self._joined(x) for x in split]

    def _joined(self, pieces: list[str]) -> np.ndarray:
        if not pieces:
            return np.zeros(0, np.int32)
        own = [self.known[p] for p in pieces]
        inside = np.frombuffer(b"".join(own), np.int32)
        sizes = np.fromiter(map(len, own), np.int64, len(own)) // 4
        totals = np.cumsum(inside[np.cumsum(sizes) - 1], dtype=np.int32)
        return inside + np.repeat(totals - inside[np.cumsum(sizes) - 1], sizes)

    @staticmethod
    def _keeps_places(text: str) -> bool:
        """Whether normalising only puts single letters in lower case."""
        return text.isascii() or (
            "Σ" not in text and len(text.lower()) == len(text) and unicodedata.is_normalized("NFC", text)
        )

    def _learn(self, pieces: list[str]) -> None:
        self._encode([p for p in pieces if len(p) <= self.LONG and not p.isspace()])
        for piece in pieces:
            counts = [0] * len(piece) if GAP.match(piece) else self._normal(piece)
            self.known[piece] = array("i", counts).tobytes()

    def _encode(self, pieces: list[str]) -> None:
        """Remembers how many tokens each part of the pieces has."""
        parts = {piece[:end] for piece in pieces if piece not in self.parts for end in range(1, len(piece) + 1)}
        self.parts.update(self.encoder.piece_sizes({part for part in parts if part not in self.parts}))

    def _word(self, word: str) -> list[int]:
        """Counts for any word and the white space after it."""
        solid = SOLID.match(word)[0]
        counts, start, before = [], 0, 0
        for token in self.added.finditer(solid):
            # Until an added token is complete, it is text like that before it.
            inside = self._plain(solid[start : token.end()])
            counts += [before + n for n in inside[:-1]]
            before += (inside[token.start() - start - 1] if token.start() > start else 0) + 1
            counts.append(before)
            start = token.end()
        counts += [before + n for n in self._plain(solid[start:])]
        return counts + [counts[-1] if counts else 0] * (len(word) - len(solid))

    def _plain(self, word: str) -> list[int]:
        """Counts for a word without added tokens."""
        if self._keeps_places(word):
            return self._normal(word.lower())
        characters = regex.findall(r"\X", word)
        normal = [self.normalise(c) for c in characters]
        if "".join(normal) != self.normalise(word):
            characters, normal = [word], [self.normalise(word)]
        counts = self._normal("".join(normal))
        return [counts[end - 1] for end, c in zip(accumulate(map(len, normal)), characters) for _ in c]

    def _normal(self, word: str) -> list[int]:
        """Counts for a word as the tokenizer normalises it."""
        if word in self.parts and word[0] != "'":
            return self._piece(word)
        counts, before = [], 0
        for piece in self.pieces.findall(word):
            inside = self._piece(piece)
            if piece[0] == "'" and len(piece) > 1 and piece[1].isalpha():  # a contraction is one piece when complete only
                cuts = [piece[:end] for end in range(1, len(piece))]
                inside = [sum(self._piece(p)[-1] for p in self.pieces.findall(cut)) for cut in cuts] + inside[-1:]
            counts += [before + n for n in inside]
            before = counts[-1]
        return counts

    def _piece(self, piece: str) -> list[int]:
        if len(piece) > self.LONG:
            counts = self.long_pieces.of("".join(map(self.letters.__getitem__, piece.encode())))
            return [counts[end - 1] for end in accumulate(len(c.encode()) for c in piece)]
        if piece not in self.parts:
            self._encode([piece])
        return [self.parts[piece[:end]] for end in range(1, len(piece) + 1)]


def count_prefixes(docs: DataFrame, tokenizer_json: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, n_bytes, prefix_tokens): the i-th entry holds the tokens of the text's first i characters.

    ``n_bytes`` is the text's size in UTF-8. A null or empty text has no
    entries. Rows that repeat an id are each counted. The tokenizer's
    definition, of a few MB, goes to every task.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer_json)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = PrefixCounter(shared.value)
        for batch in bounded(batches, 2 << 20):
            texts = batch.column(1).fill_null("")
            counts = counter.counts(texts.to_pylist())
            ends = np.cumsum([0, *map(len, counts)]).astype(np.int32)
            lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(counts)))
            sizes = pc.binary_length(texts).cast(pa.int64())
            yield pa.record_batch([batch.column(0), sizes, lists], [id_col, "n_bytes", "prefix_tokens"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(run, f"`{id_col}` {kind}, n_bytes long, prefix_tokens array<int>")


def tokens_within(prefix_tokens: str, characters: int | Column | None = None) -> Column:
    """Tokens of a text's first ``characters`` characters, or of all."""
    counts = F.col(prefix_tokens)
    size = F.size(counts)
    at = size if characters is None else F.least(size, F.lit(characters))
    return F.coalesce(F.get(counts, at - 1), F.lit(0)).cast("long")


def characters_within(prefix_tokens: str, budget: int) -> Column:
    """Length of the longest prefix that has at most ``budget`` tokens."""
    ends = F.transform(prefix_tokens, lambda n, i: F.when(n <= budget, i + 1))
    return F.coalesce(F.array_max(ends), F.lit(0))
