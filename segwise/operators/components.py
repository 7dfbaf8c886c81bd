"""Connected components of large undirected graphs.

Alternates two edge rewrites until nothing changes: the large star links
every greater neighbour of a node to the node's least neighbour, the small
star links all lesser neighbours of a node to the least of them. Both keep
the components and shorten every path, so the number of rounds grows with
the logarithm of the longest chain, not with its length.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from segwise.session import run_folder, write_table


def connected_components(links: DataFrame, a: str, b: str) -> DataFrame:
    """(node, component): for every node of a link, the least node it can reach.

    ``a`` and ``b`` name the two end columns, of any type that sorts. Links
    with a null end or with equal ends are ignored, repeated ones count once.
    Every round is written as a table in the shared checkpoint folder, so a
    lost executor costs at most one round.
    """
    folder = run_folder(links.sparkSession, "components")
    whole = links.where(F.col(a).isNotNull() & F.col(b).isNotNull())
    ends = whole.select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low"))
    edges = write_table(ends.where("high <> low").distinct(), f"{folder}/0")
    done, seen = 0, None
    while (now := _checksum(edges)) != seen:
        done, seen = done + 1, now
        edges = write_table(_small_star(_large_star(edges)), f"{folder}/{done}")
    roots = edges.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct()
    return edges.select(F.col("high").alias("node"), F.col("low").alias("component")).unionByName(roots)


def _least_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy(F.col("high").alias("node")).agg(F.min("low").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Every (high, low) becomes (high, least neighbour of low, or low itself)."""
    joined = edges.join(_least_neighbours(edges), F.col("low") == F.col("node"), "left")
    return joined.select("high", F.coalesce("least", "low").alias("low")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Every node and its lesser neighbours are linked to the least of these."""
    joined = edges.join(_least_neighbours(edges), F.col("high") == F.col("node"))
    ends = joined.select(F.explode(F.array("high", "low")).alias("high"), F.col("least").alias("low"))
    return ends.where("high <> low").distinct()


def _checksum(edges: DataFrame) -> Row:
    return edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("high", "low"))).first()
