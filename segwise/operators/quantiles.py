"""Exact percentiles that scale with the number of values.

``percentile`` keeps a value -> count map of the whole column in one task,
which breaks down for measures with about one distinct value per customer.
Here the order statistics a percentile needs are found exactly in two
aggregations:

1. counts, extremes and a mergeable sketch (``percentile_approx``);
2. for each measure, the values inside a few narrow intervals that the
   sketch says must hold the needed ranks, plus how many values lie below
   each interval. A running count over the (small) interval contents pins
   the exact value at every rank.

If an interval misses a rank it is widened and the rank resolved again, so
the answer is always exact.

Interpolation follows the linear rule ``a + (b - a) * t`` (``b - (b - a) *
(1 - t)`` for ``t >= 0.5``), which returns ``a`` exactly when ``a == b``;
values lying on an edge therefore fall in the same bin on every run.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

QUARTILES: tuple[float, ...] = (0.0, 0.25, 0.5, 0.75, 1.0)

# Relative rank error of the locating sketch.
DEFAULT_ACCURACY = 10_000


@dataclass(frozen=True)
class ColumnQuantiles:
    """Exact percentiles of one column's non-null values.

    ``values[i]`` is the interpolated percentile at ``probs[i]``;
    ``lower[i]`` is the order statistic at rank floor((n - 1) * probs[i]),
    the greatest value not above ``values[i]``.
    """

    n: int
    minimum: float | None
    maximum: float | None
    probs: tuple[float, ...]
    values: tuple[float | None, ...]
    lower: tuple[float | None, ...] = ()


def lerp(a: float, b: float, t: float) -> float:
    """Linear interpolation that is exact at both ends and when ``a == b``."""
    d = b - a
    if t >= 0.5:
        return b - d * (1 - t)
    return a + d * t


def _ranks(n: int, probs: Sequence[float]) -> list[tuple[int, int, float]]:
    out = []
    for p in probs:
        h = (n - 1) * p
        lo = math.floor(h)
        out.append((lo, min(lo + 1, n - 1), h - lo))
    return out


def _merge(intervals: list[tuple[float, float, int]]) -> list[tuple[float, float, list[int]]]:
    """Merge overlapping (lo, hi, rank) intervals of one column."""
    merged: list[tuple[float, float, list[int]]] = []
    for lo, hi, r in sorted(intervals):
        if merged and lo <= merged[-1][1]:
            plo, phi, rs = merged[-1]
            merged[-1] = (plo, max(phi, hi), rs + [r])
        else:
            merged.append((lo, hi, [r]))
    return merged


def _resolve(df: DataFrame, plan: dict[tuple, list[tuple[float, float, list[int]]]],
             group: str | None) -> dict[tuple, float]:
    """Exact value at each wanted rank, given intervals that should hold them.

    ``plan`` maps (group value, column) to merged intervals. Each value is
    paired with the (few) intervals of its group and column through a
    broadcast join with the interval table; it emits its value when inside
    an interval and a "below" marker when under it. Markers and repeated
    values are combined map-side, and a running count ordered by value
    within each interval gives global ranks, matched against the wanted ones.
    """
    rows, wanted = [], []
    for (g, c), intervals in plan.items():
        for j, (lo, hi, ranks) in enumerate(intervals):
            rows.append((g, c, j, float(lo), float(hi)))
            wanted += [(g, c, j, r) for r in ranks]
    if not rows:
        return {}
    spark = df.sparkSession
    gtype = "string" if group is None else df.schema[group].dataType.simpleString()
    columns = sorted({c for _, c in plan})
    gcol = F.lit(None).cast("string") if group is None else F.col(group)
    long = df.select(
        gcol.alias("g"),
        F.explode(F.array(*[F.struct(F.lit(c).alias("c"), F.col(c).cast("double").alias("x")) for c in columns])).alias("v"),
    ).select("g", "v.c", "v.x").where(F.col("x").isNotNull())
    intervals = spark.createDataFrame(rows, f"g {gtype}, c string, j int, lo double, hi double")
    joined = long.join(F.broadcast(intervals), (long.g.eqNullSafe(intervals.g)) & (long.c == intervals.c)).select(
        intervals.g, intervals.c, "j", (F.col("x") < F.col("lo")).alias("below"),
        F.when(F.col("x") >= F.col("lo"), F.col("x")).alias("x"), F.col("x").alias("raw"), "hi",
    ).where(F.col("below") | (F.col("raw") <= F.col("hi")))
    counted = joined.groupBy("g", "c", "j", "below", "x").agg(F.count(F.lit(1)).alias("cnt"))
    w = Window.partitionBy("g", "c", "j").orderBy(F.col("below").desc(), F.col("x").asc())
    ranked = counted.withColumn(
        "before", F.coalesce(F.sum("cnt").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    ).where(~F.col("below"))
    ranks = spark.createDataFrame(wanted, f"g {gtype}, c string, j int, r long")
    hits = ranked.join(
        F.broadcast(ranks),
        ranked.g.eqNullSafe(ranks.g) & (ranked.c == ranks.c) & (ranked.j == ranks.j),
    ).where(
        (F.col("before") <= F.col("r")) & (F.col("r") < F.col("before") + F.col("cnt"))
    ).select(ranks.g, ranks.c, "r", "x")
    return {(row.g, row.c, row.r): row.x for row in hits.collect()}


def grouped_quantiles(
    df: DataFrame,
    columns: Sequence[str],
    group: str | None,
    probs: Sequence[float] = QUARTILES,
    accuracy: int = DEFAULT_ACCURACY,
) -> dict[tuple, ColumnQuantiles]:
    """Exact percentiles of each column within each value of ``group``.

    Keys of the result are (group value, column); with no group the group
    value is None. The number of groups should be small (snapshots, not
    customers): one row of statistics per group reaches the driver.
    """
    probs = tuple(float(p) for p in probs)
    eps = 3.0 / accuracy
    sketch_qs = sorted({min(1.0, max(0.0, q)) for p in probs for q in (p - eps, p + eps)})
    stats_aggs = []
    for c in columns:
        x = F.col(c).cast("double")
        stats_aggs += [
            F.count(x).alias(f"{c}__n"),
            F.min(x).alias(f"{c}__min"),
            F.max(x).alias(f"{c}__max"),
            F.percentile_approx(x, sketch_qs, accuracy).alias(f"{c}__approx"),
        ]
    if group is None:
        stat_rows = [(None, r) for r in df.agg(*stats_aggs).collect()]
    else:
        stat_rows = [(r[group], r) for r in df.groupBy(group).agg(*stats_aggs).collect()]

    info = {}
    for g, row in stat_rows:
        for c in columns:
            approx = dict(zip(sketch_qs, row[f"{c}__approx"] or []))
            info[(g, c)] = (row[f"{c}__n"], row[f"{c}__min"], row[f"{c}__max"], approx)

    needed = {key: _ranks(v[0], probs) for key, v in info.items() if v[0] > 0}
    wanted: dict[tuple, list[tuple[float, float, int]]] = {}
    for key, rank_list in needed.items():
        n, vmin, vmax, approx = info[key]
        for p, (lo_r, hi_r, _) in zip(probs, rank_list):
            for r in {lo_r, hi_r}:
                if r in (0, n - 1) or vmin == vmax:
                    continue
                lo = approx.get(min(1.0, max(0.0, p - eps)), vmin)
                hi = approx.get(min(1.0, max(0.0, p + eps)), vmax)
                wanted.setdefault(key, []).append((min(lo, hi), max(lo, hi), r))
    found: dict[tuple, float] = {}
    while wanted:
        found.update(_resolve(df, {key: _merge(iv) for key, iv in wanted.items()}, group))
        retry: dict[tuple, list[tuple[float, float, int]]] = {}
        for key, iv in wanted.items():
            _, vmin, vmax, _ = info[key]
            for lo, hi, r in iv:
                if (*key, r) in found:
                    continue
                if lo <= vmin and hi >= vmax:
                    raise RuntimeError(f"rank {r} of {key} not found over its whole range")
                span = (hi - lo) * 8 or 1.0
                retry.setdefault(key, []).append((max(vmin, lo - span), min(vmax, hi + span), r))
        wanted = retry

    out: dict[tuple, ColumnQuantiles] = {}
    for key, (n, vmin, vmax, _) in info.items():
        if n == 0:
            none = tuple(None for _ in probs)
            out[key] = ColumnQuantiles(0, None, None, probs, none, none)
            continue

        def at(r: int, key=key, n=n, vmin=vmin, vmax=vmax) -> float:
            if vmin == vmax or r == 0:
                return vmin
            if r == n - 1:
                return vmax
            return found[(*key, r)]

        values = tuple(lerp(at(lo_r), at(hi_r), t) for (lo_r, hi_r, t) in needed[key])
        lower = tuple(at(lo_r) for (lo_r, _, _) in needed[key])
        out[key] = ColumnQuantiles(n, vmin, vmax, probs, values, lower)
    return out


def exact_quantiles(
    df: DataFrame,
    columns: Sequence[str],
    probs: Sequence[float] = QUARTILES,
    accuracy: int = DEFAULT_ACCURACY,
) -> dict[str, ColumnQuantiles]:
    """Exact linearly interpolated percentiles of each column's non-null values.

    Only a few numbers per column reach the driver.
    """
    grouped = grouped_quantiles(df, columns, None, probs, accuracy)
    return {c: grouped[(None, c)] for c in columns}


def sketch_quantiles(df: DataFrame, columns: Sequence[str], probs: Sequence[float] = QUARTILES,
                     accuracy: int = DEFAULT_ACCURACY) -> dict[str, ColumnQuantiles]:
    """Sketch percentiles (``percentile_approx``) in one aggregation; the extremes are exact.

    Each value is an actual value of the column whose rank lies within
    n / ``accuracy`` of the target rank.
    """
    probs = tuple(float(p) for p in probs)
    aggs = []
    for c in columns:
        x = F.col(c).cast("double")
        aggs += [F.count(x).alias(f"{c}__n"), F.min(x).alias(f"{c}__min"), F.max(x).alias(f"{c}__max"),
                 F.percentile_approx(x, list(probs), accuracy).alias(f"{c}__q")]
    row = df.agg(*aggs).collect()[0]
    out = {}
    for c in columns:
        n, vmin, vmax = row[f"{c}__n"], row[f"{c}__min"], row[f"{c}__max"]
        if not n:
            none = tuple(None for _ in probs)
            out[c] = ColumnQuantiles(0, None, None, probs, none, none)
            continue
        values = tuple(vmin if p == 0.0 else vmax if p == 1.0 else v for p, v in zip(probs, row[f"{c}__q"]))
        out[c] = ColumnQuantiles(n, vmin, vmax, probs, values)
    return out
