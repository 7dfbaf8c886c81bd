"""URL filter: rules in a sorted array of digests that tasks map into memory and search."""

from __future__ import annotations

import io
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession

from segwise.session import run_folder


def split_url(url: str | None) -> tuple[str, str]:
    """Host (A-Z lower-cased) and path; both empty for a null or for text without ``://``."""
    _, found, rest = (url or "").partition("://")
    if not found:
        return "", ""
    rest = rest.partition("#")[0].partition("?")[0]
    at = rest.find("/")
    host, path = (rest, "") if at < 0 else (rest[:at], rest[at:])
    return host.encode().lower().decode(), path


def rule_array(rules: Iterable[tuple[str, str]]) -> np.ndarray:
    """(digest, rule, verdict) rows sorted by digest, from (verdict, rule) pairs such as ("block", "net/")."""
    texts = {rule.encode(): verdict.encode() for verdict, rule in rules}
    width = max(map(len, texts), default=1)
    rows = [(xxhash.xxh64_intdigest(rule), rule, verdict) for rule, verdict in texts.items()]
    array = np.array(rows, [("digest", "<u8"), ("rule", f"S{width}"), ("verdict", "S5")])
    return np.sort(array, order=["digest", "rule"])


def share_rules(spark: SparkSession, rules: Iterable[tuple[str, str]]) -> str:
    """Gives every executor a copy of the rules' array; returns the file's name there."""
    buffer = io.BytesIO()
    np.save(buffer, rule_array(rules))
    folder = run_folder(spark, "url_rules")
    name = f"url-rules-{folder.rsplit('/', 1)[1]}.npy"
    path = spark._jvm.org.apache.hadoop.fs.Path(f"{folder}/{name}")
    out = path.getFileSystem(spark._jsc.hadoopConfiguration()).create(path)
    out.write(bytearray(buffer.getvalue()))
    out.close()
    spark.sparkContext.addFile(f"{folder}/{name}")
    return name


class RuleFinder:
    """Finds the longest rule that fits a URL.

    A rule ``host/path`` fits the host and all its subdomains where the path
    starts with the rule's. Only host endings and path beginnings as long as
    those of some rule are looked up, whatever the length of the URL.
    """

    def __init__(self, array: np.ndarray) -> None:
        self.array = array
        cut = np.char.find(array["rule"], b"/")
        self.host_sizes = set(cut.tolist())
        self.path_sizes = sorted(set((np.char.str_len(array["rule"]) - cut).tolist()))
        self.most_equal = np.unique(array["digest"], return_counts=True)[1].max(initial=0)

    def candidates(self, host: str, path: str) -> Iterator[bytes]:
        name, start = host.encode(), path.encode()
        for size in self.host_sizes:
            whole = size == len(name)
            if size and (whole or size < len(name) and name[-size - 1 : -size] == b"."):
                for length in self.path_sizes:
                    if length <= len(start):
                        yield name[-size:] + start[:length]

    def find(self, urls: list[tuple[str, str]]) -> list[tuple[str, str] | None]:
        """(rule, verdict) for each (host, path)."""
        probes = [(i, c) for i, url in enumerate(urls) for c in self.candidates(*url)]
        best: list = [None] * len(urls)
        keys = np.array([xxhash.xxh64_intdigest(c) for _, c in probes], np.uint64)
        at = np.searchsorted(self.array["digest"], keys)
        for _ in range(self.most_equal):  # rules of one digest stand side by side
            near = np.minimum(at, len(self.array) - 1)
            for k in np.flatnonzero((at < len(self.array)) & (self.array["digest"][near] == keys)).tolist():
                i, probe = probes[k]
                row = self.array[at[k]]
                if row["rule"] == probe and (best[i] is None or len(probe) > len(best[i][0])):
                    best[i] = (probe, bytes(row["verdict"]))
            at += 1
        return [b and (b[0].decode(), b[1].decode()) for b in best]


def judge_urls(
    pages: DataFrame,
    rules: Iterable[tuple[str, str]],
    otherwise: str = "allow",
    id_col: str = "page_id",
    url_col: str = "url",
) -> DataFrame:
    """One row per page: id, host, path, rule, verdict.

    The longest rule that fits decides; where none does, ``rule`` is null and
    the verdict is ``otherwise``. Repeated rows are each judged.
    """
    name = share_rules(pages.sparkSession, rules)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        finder = RuleFinder(np.load(SparkFiles.get(name), mmap_mode="r"))
        for batch in batches:
            urls = [split_url(x) for x in batch.column(1).to_pylist()]
            found = finder.find(urls)
            yield pa.record_batch(
                [
                    batch.column(0),
                    pa.array([u[0] for u in urls], pa.string()),
                    pa.array([u[1] for u in urls], pa.string()),
                    pa.array([f and f[0] for f in found], pa.string()),
                    pa.array([f[1] if f else otherwise for f in found], pa.string()),
                ],
                [id_col, "host", "path", "rule", "verdict"],
            )

    kind = pages.schema[id_col].dataType.simpleString()
    return pages.select(id_col, url_col).mapInArrow(
        run, f"`{id_col}` {kind}, host string, path string, rule string, verdict string"
    )
