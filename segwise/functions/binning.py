"""Bin assignment against a sorted list of edges."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def edges_literal(edges: Sequence[float]) -> Column:
    """A sorted edge list as an ``array<double>`` literal."""
    return F.array(*[F.lit(float(e)) for e in edges]).cast("array<double>")


def bucketize(value: Column, edges: Sequence[float] | Column) -> Column:
    """1-based bin number of ``value``; bins are (lo, hi] and the first also holds lo.

    Null for a null value, a value outside [first edge, last edge], or fewer
    than two edges (no bin exists).
    """
    arr = edges if isinstance(edges, Column) else edges_literal(edges)
    x = value.cast("double")
    n_edges = F.size(arr)
    below = F.size(F.filter(arr, lambda e: e < x))
    in_range = (n_edges >= 2) & (x >= F.element_at(arr, 1)) & (x <= F.element_at(arr, -1))
    return F.when(x.isNotNull() & in_range, F.greatest(F.lit(1), below))
