"""Dashboard export: scores, per-source order counts and the bin legend.

The export's width depends on the data (one column per source with a
scored order), so its column list is fixed by one small action that
lists the sources; the catalog of works bounds that list. Per-source
counts are computed in the same aggregation as the customer measures,
so the whole export costs one shuffle of the orders.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from segwise.config import SCORE_COLUMNS
from segwise.operators.scoring import FittedEdges

# Score columns that hold money; rendered through decimal with two places.
MONEY_COLUMNS = ("monetary", "average")


def quoted(name: str) -> str:
    """Column reference for any label, dots and spaces included."""
    return "`" + name.replace("`", "``") + "`"


def rounded_text(x: float) -> str:
    """x rounded half to even and printed as an integer ('-0', 'inf' kept)."""
    return format(x, ".0f")


def truncated(x: float) -> int | float:
    """x truncated toward zero."""
    return x if math.isinf(x) else int(x)


def legend_rows(edges: FittedEdges) -> list[tuple[str, int, float, float, str]]:
    """(measure, score, lo, hi, text) for every fitted bin, in R, F, M, T, A order."""
    rows = []
    r = edges.edges["R"]
    n = len(r) - 1
    for i in range(1, n + 1):
        lo, hi = r[n - i], r[n - i + 1]
        rows.append(("R", i, lo, hi, f"R{i}: {rounded_text(lo)} to less than {rounded_text(hi)} days"))
    f = edges.edges["F"]
    for i in range(1, len(f)):
        if i == 1:
            text = "F1: participated in 1 different work"
        elif i == len(f) - 1:
            text = f"F{i}: participated in {i} or more different works"
        else:
            text = f"F{i}: participated in {i} different works"
        rows.append(("F", i, f[i - 1], f[i], text))
    for m, suffix in (("M", ""), ("A", " per participation")):
        e = edges.edges[m]
        n = len(e) - 1
        for i in range(1, n + 1):
            lo, hi = e[i - 1], e[i]
            if i == n:
                text = f"{m}{i}: ${rounded_text(lo)} and above{suffix}"
            else:
                text = f"{m}{i}: ${rounded_text(lo)} to less than ${rounded_text(hi)}{suffix}"
            rows.append((m, i, lo, hi, text))
    t = edges.edges["T"]
    n = len(t) - 1
    for i in range(1, n + 1):
        lo, hi = t[i - 1], t[i]
        if i == n:
            text = f"T{i}: {truncated(lo)} times or more in total"
        else:
            start = truncated(lo) if i == 1 else truncated(lo) + 1
            text = f"T{i}: {start} to {truncated(hi)} times in total"
        rows.append(("T", i, lo, hi, text))
    order = {m: k for k, m in enumerate("RFMTA")}
    return sorted(rows, key=lambda row: (order[row[0]], row[1]))


def score_legend(spark, edges: FittedEdges) -> DataFrame:
    return spark.createDataFrame(legend_rows(edges), "measure string, score int, lo double, hi double, text string")


def legend_columns(edges: FittedEdges) -> list[tuple[str, str]]:
    """(column name, text) per fitted bin, e.g. ('r1_boundary', 'R1: ...')."""
    return [(f"{m.lower()}{i}_boundary", text) for m, i, _, _, text in legend_rows(edges)]


class LabelCollisionError(ValueError):
    """Source labels that cannot become distinct export columns."""


def check_source_columns(sources: list[str], edges_columns: list[str] = ()) -> None:
    """Reject labels that are empty, repeat ignoring case, or equal a fixed column."""
    fixed = {c.lower() for c in (*SCORE_COLUMNS, *edges_columns)}
    seen: dict[str, str] = {}
    for s in sources:
        low = s.lower()
        if s == "" or low in fixed or low in seen:
            raise LabelCollisionError(f"source label {s!r} collides with {seen.get(low, low)!r}")
        seen[low] = s


def dashboard_export(scores: DataFrame, sources: list[str], edges: FittedEdges) -> DataFrame:
    """Fixed score columns, one order-count column per source, then the legend on every row."""
    legend = legend_columns(edges)
    check_source_columns(sources, [c for c, _ in legend])
    return scores.select(
        *[F.col(c) for c in SCORE_COLUMNS],
        *[F.coalesce(F.col(quoted(s)), F.lit(0)).cast("bigint").alias(s) for s in sources],
        *[F.lit(text).alias(name) for name, text in legend],
    )


def render_text(df: DataFrame, guard: tuple[str, ...] = ("monetary",)) -> DataFrame:
    """Every cell as text for a spreadsheet: nulls blank, money with two places,
    guarded money prefixed with ' so the sheet does not reformat it."""
    cols = []
    for field in df.schema.fields:
        c = F.col(quoted(field.name))
        if field.name in MONEY_COLUMNS or field.name in guard:
            text = c.cast("decimal(28,2)").cast("string")
        else:
            text = c.cast("string")
        if field.name in guard:
            text = F.concat(F.lit("'"), text)
        cols.append(F.coalesce(text, F.lit("")).alias(field.name))
    return df.select(*cols)


def spreadsheet_values(export: DataFrame, guard: tuple[str, ...] = ("monetary",)) -> DataFrame:
    """The export as it is published: numbers stay numbers, but for guarded money.

    Guarded money is text with two places after a ', so that a spreadsheet
    leaves it as it is. A missing name is blank.
    """
    values = {c: F.concat(F.lit("'"), F.col(quoted(c)).cast("decimal(28,2)").cast("string")) for c in guard}
    return export.withColumns(values | {"name": F.coalesce("name", F.lit(""))})


def attach_participation(scores: DataFrame, counts: DataFrame, sources: list[str]) -> DataFrame:
    """Left lookup of per-source order counts by email; 0 where the customer has none.

    Only the source columns are filled, so a null recency stays null. Used
    when the counts come from elsewhere; the export itself computes them in
    the scoring aggregation.
    """
    joined = scores.join(counts, "email", "left")
    return joined.select(
        *[F.col(quoted(c)) for c in scores.columns],
        *[F.coalesce(F.col(quoted(s)), F.lit(0)).cast("bigint").alias(s) for s in sources],
    )
