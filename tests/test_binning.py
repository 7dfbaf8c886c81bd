"""Bin edges and scores on small made-up value lists, including degenerate ones."""

import pytest
from pyspark.sql import functions as F

from segwise.operators.export import legend_rows
from segwise.operators.quantiles import QUARTILES, exact_quantiles
from segwise.operators.scoring import (
    INF,
    F_EDGES,
    FittedEdges,
    adaptive_edges,
    binned_score,
    occupied_bins,
    r_score,
    recency_edges,
)

MTA_CASES = [
    ([1, 2, 3, 4, 5], [1, 2, 3, 4, 5], [1, 1, 2, 3, 4]),
    ([1, 1, 2, 3, 4], [1, 2, 3, 4], [1, 1, 1, 2, 3]),
    ([1, 1, 1, 2, 7], [1, 2.75, 4.5, 6.25, 8], [1, 1, 1, 1, 4]),
    ([1, 1, 1, 1, 2], [1, 1.5, 2, 2.5, 3], [1, 1, 1, 1, 2]),
    ([1, 1, 1], [0.9, 1.1], [1, 1, 1]),
    ([0, 0], [-0.1, 0.1], [1, 1]),
]

R_CASES = [
    ([1, 2, 3, 4, 5, None], [1, 2, 3, 4, 5], [4, 4, 3, 2, 1, -1]),
    ([0, 0, 0, 0, 9], [0, 9], [1, 1, 1, 1, 1]),
    ([0, 10, 20], [0, 5, 10, 15, 20], [3, 2, 0]),
    ([0, 100], [0, 25, 50, 75, 100], [2, -1]),
    ([7, 7, 7], [7], [-1, -1, -1]),
    ([None, None], [0, INF], [1, 1]),
]


def frame(spark, values):
    return spark.createDataFrame([(i, None if v is None else float(v)) for i, v in enumerate(values)], "i int, x double")


@pytest.mark.parametrize("values,edges,scores", MTA_CASES)
def test_mta_edges_and_scores(spark, values, edges, scores):
    df = frame(spark, values)
    q = exact_quantiles(df, ["x"], QUARTILES)["x"]
    got_edges = adaptive_edges(q)
    assert got_edges == pytest.approx(edges)
    got = [r.s for r in df.select("i", binned_score("x", got_edges).alias("s")).orderBy("i").collect()]
    assert got == scores


@pytest.mark.parametrize("values,edges,scores", R_CASES)
def test_recency_edges_and_scores(spark, values, edges, scores):
    df = frame(spark, values).withColumnRenamed("x", "recency")
    q = exact_quantiles(df, ["recency"], QUARTILES)["recency"]
    got_edges = recency_edges(q)
    assert got_edges == pytest.approx(edges)
    k = 1 if q.n == 0 else occupied_bins(q, got_edges)
    fitted = FittedEdges({"R": tuple(got_edges), "F": F_EDGES, "M": (), "T": (), "A": ()}, k)
    got = [r.s for r in df.select("i", r_score(fitted).alias("s")).orderBy("i").collect()]
    assert got == scores


def test_legend_degenerate_texts():
    fitted = FittedEdges({"R": (0.0, INF), "F": F_EDGES, "M": (-0.1, 0.1), "T": (0.9, 1.1), "A": (1.0, 1.5, 2.0, 2.5, 3.0)}, 1)
    texts = [row[4] for row in legend_rows(fitted)]
    assert "R1: 0 to less than inf days" in texts
    assert "M1: $-0 and above" in texts
    assert "T1: 0 times or more in total" in texts
    fitted = FittedEdges({"R": (1.0, 2.0), "F": F_EDGES, "M": (1.0, 2.0), "T": (1.0, 1.5, 2.0, 2.5, 3.0), "A": (1.0, 2.0)}, 1)
    assert "T3: 3 to 2 times in total" in [row[4] for row in legend_rows(fitted)]


def test_exact_quantiles_match_percentile_on_large_column(spark):
    """Past the small-column limit the sketch-located path must equal exact percentiles."""
    n = 30_000
    df = spark.range(n).select(
        ((F.col("id") * 7919) % 10_007 / F.lit(7.0)).alias("x"),
        (F.col("id") % 13).cast("double").alias("tied"),
    )
    probs = (0.0, 0.1, 0.25, 0.5, 0.75, 0.9, 1.0)
    ours = exact_quantiles(df, ["x", "tied"], probs, accuracy=1_000)
    ref = df.agg(
        F.percentile("x", list(probs)).alias("x"), F.percentile("tied", list(probs)).alias("tied")
    ).collect()[0]
    for c in ("x", "tied"):
        assert list(ours[c].values) == pytest.approx(list(ref[c]), rel=1e-12)
