"""Canonical Huffman codes of limited length, packed and read with numpy."""

from __future__ import annotations

import numpy as np

#: Longest code in bits. Codes of up to 25 bits can be read from one 32-bit word.
LIMIT = 20
#: Every so many symbols the packed bits get a checkpoint, from which they can be read.
STRIDE = 128


def code_lengths(counts: np.ndarray, limit: int = LIMIT) -> np.ndarray:
    """Code length of each symbol, 0 where its count is 0; the least total size within ``limit``.

    Package-merge: in each of ``limit`` rounds the sorted counts are merged
    with the pairs of the round before. Of the last round's list the first
    2n - 2 items are taken, and each item taken adds a bit to its symbol, or
    takes two items of the round before if it is a pair.
    """
    lengths = np.zeros(len(counts), np.uint8)
    used = np.flatnonzero(counts)
    n = len(used)
    if n > 1 << limit:
        raise ValueError(f"{n} symbols don't fit codes of {limit} bits")
    if n < 2:
        lengths[used] = 1
        return lengths
    used = used[np.argsort(counts[used], kind="stable")]
    single = counts[used].astype(np.int64)
    merged, rounds = single, [np.ones(n, bool)]
    for _ in range(limit - 1):
        pairs = merged[: len(merged) // 2 * 2].reshape(-1, 2).sum(axis=1)
        both = np.concatenate([single, pairs])
        order = np.argsort(both, kind="stable")
        merged = both[order]
        rounds.append(order < n)
    take, bits = 2 * n - 2, np.zeros(n, np.uint8)
    for is_single in reversed(rounds):
        chosen = int(is_single[:take].sum())
        bits[:chosen] += 1
        take = 2 * (take - chosen)
    lengths[used] = bits
    return lengths


class Codec:
    """Packs and reads symbols by the code lengths alone: codes ascend by length, then symbol."""

    def __init__(self, lengths: np.ndarray, limit: int = LIMIT) -> None:
        self.lengths = lengths.astype(np.int64)
        self.limit = limit
        order = np.lexsort((np.arange(len(lengths)), lengths))
        order = order[lengths[order] > 0]
        spans = 1 << (limit - self.lengths[order])  # of the table's entries that a code fills
        starts = np.cumsum(spans) - spans
        self.codes = np.zeros(len(lengths), np.uint32)  # their first bit on the left
        self.codes[order] = starts << (32 - limit)
        self.table = np.repeat(order, spans)
        self.steps = np.repeat(self.lengths[order], spans)

    def pack(self, symbols: np.ndarray) -> tuple[bytes, np.ndarray]:
        """The packed bits, and the bit at which every ``STRIDE``-th symbol begins."""
        sizes = self.lengths[symbols]
        bits = np.unpackbits(self.codes[symbols].astype(">u4").view(np.uint8)).reshape(-1, 32)
        used = bits[:, : self.limit][np.arange(self.limit) < sizes[:, None]]
        return np.packbits(used).tobytes(), (np.cumsum(sizes) - sizes)[::STRIDE]

    def unpack(self, packed: bytes, checkpoints: np.ndarray, count: int) -> np.ndarray:
        """``count`` symbols, read from all checkpoints side by side, one table look-up a step."""
        raw = np.frombuffer(packed + bytes(8 + STRIDE * self.limit // 8), np.uint8).astype(np.uint32)
        words = raw[:-3] << 24 | raw[1:-2] << 16 | raw[2:-1] << 8 | raw[3:]
        at = np.array(checkpoints, np.int64)
        out = np.empty((len(at), STRIDE), np.int64)
        for k in range(STRIDE):
            seen = words[at >> 3] << (at & 7).astype(np.uint32) >> np.uint32(32 - self.limit)
            seen = np.minimum(seen, len(self.table) - 1)  # the last lane reads on past its end
            out[:, k] = self.table[seen]
            at += self.steps[seen]
        return out.ravel()[:count]
