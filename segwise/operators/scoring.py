"""Fitting bin edges over customers and turning measures into scores.

R, M, T and A edges are fitted over customers, not orders; F uses fixed
tiers. Fitting needs a handful of numbers per measure (counts, extremes and
order statistics), which are gathered in two small aggregations and kept in
a :class:`FittedEdges` so that scores, distributions and legends share one
fit. Scoring itself is a projection with the edges as literals, so it needs
no join and no shuffle.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from segwise.config import DEFAULT_RULES, SCORE_COLUMNS, SheetRules
from segwise.functions.binning import bucketize
from segwise.operators.quantiles import QUARTILES, ColumnQuantiles, exact_quantiles, grouped_quantiles, sketch_quantiles

INF = float("inf")

# Fixed F tiers: 1, 2, 3, and 4 for four or more distinct works.
F_EDGES: tuple[float, ...] = (0.5, 1.5, 2.5, 3.5, INF)

# Measure letter -> metrics column.
MEASURE_OF = {"R": "recency", "F": "frequency", "M": "monetary", "T": "times", "A": "average"}


@dataclass(frozen=True)
class FittedEdges:
    """Sorted distinct bin edges per measure letter, plus R's occupied-bin count."""

    edges: dict[str, tuple[float, ...]]
    r_occupied: int

    def bins(self, measure: str) -> int:
        return max(0, len(self.edges[measure]) - 1)

    def rows(self) -> list[tuple[str, int, float]]:
        return [(m, i, float(e)) for m in "RFMTA" for i, e in enumerate(self.edges[m])]


def linspace(start: float, stop: float, num: int) -> list[float]:
    """``num`` evenly spaced values from start to stop, the last exactly ``stop``."""
    step = (stop - start) / (num - 1)
    out = [i * step + start for i in range(num)]
    out[-1] = stop
    return out


def quantile_edges(q: ColumnQuantiles) -> list[float]:
    """Distinct percentiles, sorted (no fallback)."""
    return sorted({float(v) for v in q.values if v is not None})


def adaptive_edges(q: ColumnQuantiles, n_bins: int = 4) -> list[float]:
    """Edges for M, T and A.

    A constant column gets [v - 0.1, v + 0.1] (one bin). Fewer than four
    distinct percentiles fall back to ``n_bins`` equal widths over
    [min, max + 1]; otherwise the distinct percentiles are used.
    """
    if q.n == 0:
        return []
    vmin, vmax = q.minimum, q.maximum
    if vmin == vmax:
        edges = [vmin - 0.1, vmin + 0.1]
    else:
        edges = quantile_edges(q)
        if len(edges) < 4:
            edges = linspace(vmin, vmax + 1, n_bins + 1)
    return sorted(set(edges))


def recency_edges(q: ColumnQuantiles) -> list[float]:
    """Distinct percentiles of known recencies; [0, inf] when none is known."""
    if q.n == 0:
        return [0.0, INF]
    return quantile_edges(q)


def fit_quantiles(metrics: DataFrame, rules: SheetRules = DEFAULT_RULES) -> dict[str, ColumnQuantiles]:
    probs = tuple(i / rules.n_bins for i in range(rules.n_bins + 1)) if rules.n_bins != 4 else QUARTILES
    return exact_quantiles(metrics, ["recency", "monetary", "times", "average"], probs)


def occupied_bins(q: ColumnQuantiles, edges: Sequence[float]) -> int:
    """Number of bins over distinct-percentile ``edges`` holding at least one value.

    The first bin always holds the minimum. Bin (e[i-1], e[i]] holds a value
    exactly when the greatest value not above e[i] - the lower order
    statistic behind the percentile that produced e[i] - exceeds e[i-1].
    """
    if len(edges) < 2:
        return 0
    greatest_below = {}
    for v, low in zip(q.values, q.lower):
        greatest_below[float(v)] = low
    return 1 + sum(1 for i in range(2, len(edges)) if greatest_below[edges[i]] > edges[i - 1])


def occupied_recency_bins(metrics: DataFrame, r_edges: Sequence[float]) -> int:
    """Number of R bins holding at least one customer, counted over ``metrics``."""
    if len(r_edges) < 2:
        return 0
    row = metrics.agg(F.count_distinct(bucketize(F.col("recency"), r_edges)).alias("k")).collect()[0]
    return int(row.k)


def fit_edges(metrics: DataFrame, rules: SheetRules = DEFAULT_RULES) -> FittedEdges:
    """Fit every measure's edges over the customers in ``metrics``."""
    qs = fit_quantiles(metrics, rules)
    r_edges = recency_edges(qs["recency"])
    edges = {
        "R": tuple(r_edges),
        "F": F_EDGES,
        "M": tuple(adaptive_edges(qs["monetary"], rules.n_bins)),
        "T": tuple(adaptive_edges(qs["times"], rules.n_bins)),
        "A": tuple(adaptive_edges(qs["average"], rules.n_bins)),
    }
    all_unknown = qs["recency"].n == 0
    k = 1 if all_unknown else occupied_bins(qs["recency"], r_edges)
    return FittedEdges(edges, k)


def r_score(edges: FittedEdges) -> Column:
    """Reversed recency bin: occupied bins + 1 - bin. -1 without a known
    recency or a bin; 1 for everyone when no recency is known at all."""
    if edges.edges["R"] == (0.0, INF):
        return F.lit(1)
    b = bucketize(F.col("recency"), edges.edges["R"])
    return F.coalesce(F.lit(edges.r_occupied + 1) - b, F.lit(-1)).cast("int")


def f_score() -> Column:
    """Distinct works, capped at 4."""
    return F.least(F.col("frequency"), F.lit(4)).cast("int")


def binned_score(column: str, measure_edges: Sequence[float]) -> Column:
    return bucketize(F.col(column), measure_edges).cast("int")


def segment_code(parts: Sequence[str] = ("r_score", "f_score", "m_score", "t_score", "a_score")) -> Column:
    """The five scores as decimal text in R, F, M, T, A order (R = -1 gives six characters)."""
    return F.concat(*[F.col(p).cast("string") for p in parts])


def score_customers(metrics: DataFrame, edges: FittedEdges, keep: Sequence[str] = ()) -> DataFrame:
    """Add the five scores and the segment code; a projection, no shuffle."""
    keep = [F.col("`" + k.replace("`", "``") + "`") for k in keep]
    scored = metrics.select(
        *SCORE_COLUMNS[:8],
        *keep,
        r_score(edges).alias("r_score"),
        f_score().alias("f_score"),
        binned_score("monetary", edges.edges["M"]).alias("m_score"),
        binned_score("times", edges.edges["T"]).alias("t_score"),
        binned_score("average", edges.edges["A"]).alias("a_score"),
    )
    return scored.select(*SCORE_COLUMNS[:13], segment_code().alias("segment_code"), *keep)


def edges_frame(spark, edges: FittedEdges) -> DataFrame:
    """Fitted edges as rows (measure, position, edge)."""
    return spark.createDataFrame(edges.rows(), "measure string, position int, edge double")


def segment(metrics: DataFrame, rules: SheetRules = DEFAULT_RULES, keep: Sequence[str] = ()) -> tuple[DataFrame, FittedEdges]:
    """Fit edges on ``metrics`` and score it."""
    edges = fit_edges(metrics, rules)
    return score_customers(metrics, edges, keep), edges



def _edges_from(qs: dict, g, rules: SheetRules) -> FittedEdges:
    r = qs[(g, "recency")]
    r_edges = recency_edges(r)
    edges = {
        "R": tuple(r_edges),
        "F": F_EDGES,
        "M": tuple(adaptive_edges(qs[(g, "monetary")], rules.n_bins)),
        "T": tuple(adaptive_edges(qs[(g, "times")], rules.n_bins)),
        "A": tuple(adaptive_edges(qs[(g, "average")], rules.n_bins)),
    }
    return FittedEdges(edges, 1 if r.n == 0 else occupied_bins(r, r_edges))


def fit_edges_by(metrics: DataFrame, group: str, rules: SheetRules = DEFAULT_RULES) -> dict:
    """Edges fitted separately within each value of ``group`` (few groups, such as snapshots)."""
    probs = tuple(i / rules.n_bins for i in range(rules.n_bins + 1)) if rules.n_bins != 4 else QUARTILES
    qs = grouped_quantiles(metrics, ["recency", "monetary", "times", "average"], group, probs)
    return {g: _edges_from(qs, g, rules) for g in {g for g, _ in qs}}


EDGES_SCHEMA = ("_re array<double>, _me array<double>, _te array<double>, _ae array<double>, "
                "_k int, _r_unknown boolean")


def edges_row(e: FittedEdges) -> tuple:
    """Fitted edges as values of ``EDGES_SCHEMA``."""
    return (*[list(e.edges[m]) for m in "RMTA"], e.r_occupied, e.edges["R"] == (0.0, INF))


def scores_by_edges(measure: Callable[[str], Column], edge: Callable[[str], Column]) -> list[Column]:
    """The five scores, given how to reach a measure and a field of ``EDGES_SCHEMA`` by name."""
    r = F.when(edge("_r_unknown"), F.lit(1)).otherwise(
        F.coalesce(edge("_k") + 1 - bucketize(measure("recency"), edge("_re")), F.lit(-1))
    )
    return [
        r.cast("int").alias("r_score"),
        F.least(measure("frequency"), F.lit(4)).cast("int").alias("f_score"),
        bucketize(measure("monetary"), edge("_me")).cast("int").alias("m_score"),
        bucketize(measure("times"), edge("_te")).cast("int").alias("t_score"),
        bucketize(measure("average"), edge("_ae")).cast("int").alias("a_score"),
    ]


def score_customers_by(metrics: DataFrame, edges_by: dict, group: str) -> DataFrame:
    """Score each group with its own edges.

    The edges travel as a table with one row per group, broadcast into a
    join on the group key; its size is the number of groups.
    """
    spark = metrics.sparkSession
    gtype = metrics.schema[group].dataType.simpleString()
    table = spark.createDataFrame([(g, *edges_row(e)) for g, e in edges_by.items()], f"{group} {gtype}, {EDGES_SCHEMA}")
    joined = metrics.join(F.broadcast(table), group)
    scored = joined.select(group, *SCORE_COLUMNS[:8], *scores_by_edges(F.col, F.col))
    return scored.select(group, *SCORE_COLUMNS[:13], segment_code().alias("segment_code"))


def fit_edges_approx(metrics: DataFrame, rules: SheetRules = DEFAULT_RULES, accuracy: int = 10_000) -> FittedEdges:
    """Edges from sketch percentiles: one aggregation for the fit, one count for R's occupied bins."""
    qs = sketch_quantiles(metrics, ["recency", "monetary", "times", "average"], QUARTILES, accuracy)
    r_edges = recency_edges(qs["recency"])
    edges = {
        "R": tuple(r_edges),
        "F": F_EDGES,
        "M": tuple(adaptive_edges(qs["monetary"], rules.n_bins)),
        "T": tuple(adaptive_edges(qs["times"], rules.n_bins)),
        "A": tuple(adaptive_edges(qs["average"], rules.n_bins)),
    }
    k = 1 if qs["recency"].n == 0 else occupied_recency_bins(metrics, r_edges)
    return FittedEdges(edges, k)
