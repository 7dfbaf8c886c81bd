"""Segment codes over many refreshes, with one row per customer.

A customer's measures change only at refreshes that see other orders than the
one before, so they are kept per span of refreshes. Codes are worked out for
every refresh, but within the customer's row: no row per customer and refresh
is ever stored or shuffled.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from segwise.operators.scoring import EDGES_SCHEMA, FittedEdges, edges_row, scores_by_edges


def measured_spans(orders: DataFrame) -> DataFrame:
    """Per email, the measures of each span of refreshes that sees the same orders.

    ``orders`` are scored orders, each seen by the refreshes from ``start`` to
    before ``stop``. They are first summed per customer, source and span, so
    what a customer gathers is bounded by the catalog and the calendar.
    """
    sums = orders.groupBy("email", "source", "start", "stop").agg(
        F.count(F.lit(1)).alias("times"), F.sum("amount").alias("amount"), F.max("order_time").alias("latest")
    )
    seen = sums.groupBy("email").agg(F.collect_list(F.struct("source", "start", "stop", "times", "amount", "latest")).alias("seen"))
    turns = F.array_sort(F.array_distinct(F.flatten(F.transform("seen", lambda s: F.array(s["start"], s["stop"])))))
    seen = seen.withColumn("turns", turns)
    between = F.size("turns") - 1
    parts = F.zip_with(F.slice("turns", 1, between), F.slice("turns", 2, between), lambda start, stop: F.struct(
        start.alias("start"), stop.alias("stop"),
        F.filter("seen", lambda s: (s["start"] <= start) & (s["stop"] > start)).alias("seen"),
    ))
    exact = f"decimal(38,{sums.schema['amount'].dataType.scale})"

    def measures(part: Column) -> Column:
        return F.struct(
            part["start"].alias("start"), part["stop"].alias("stop"),
            F.size(F.array_distinct(part["seen"]["source"])).cast("bigint").alias("frequency"),
            F.aggregate(part["seen"], F.lit(0).cast(exact), lambda total, s: (total + s["amount"]).cast(exact)).cast("double").alias("monetary"),
            F.aggregate(part["seen"], F.lit(0).cast("bigint"), lambda total, s: total + s["times"]).alias("times"),
            F.array_max(part["seen"]["latest"]).alias("latest"),
        )

    return seen.select("email", F.transform(F.filter(parts, lambda p: F.size(p["seen"]) > 0), measures).alias("spans"))


def _recency(span: Column, refreshed_on: Column) -> Column:
    return F.datediff(refreshed_on, F.to_date(span["latest"]))


def measures_by_refresh(spans: DataFrame, dates: list[dt.date]) -> DataFrame:
    """One row per refresh (``snapshot``, an index of ``dates``) and customer, to fit edges over."""
    span = F.col("span")
    rows = spans.select(F.explode("spans").alias("span")).select(
        "span", F.explode(F.sequence(span["start"], span["stop"] - 1)).alias("snapshot")
    )
    return rows.select(
        "snapshot", _recency(span, F.get(_array(dates), F.col("snapshot"))).alias("recency"), "span.frequency", "span.monetary",
        "span.times", (span["monetary"] / span["times"]).alias("average"),
    )


def _array(dates: list[dt.date]) -> Column:
    return F.array(*[F.lit(d) for d in dates])


def segment_intervals(spans: DataFrame, edges_by: dict[int, FittedEdges], dates: list[dt.date]) -> DataFrame:
    """Each customer's segment codes over the refreshes, as (email, segment_code, valid_from, valid_to).

    Consecutive refreshes with one code make one interval; a refresh without
    the customer closes it. ``valid_to`` is null for what holds at the last.
    """
    edges = [edges_row(edges_by[i]) if i in edges_by else None for i in range(len(dates))]
    table = spans.sparkSession.createDataFrame([(dates, edges)], f"dates array<date>, edges array<struct<{_fields(EDGES_SCHEMA)}>>")

    def code(span: Column, i: Column) -> Column:
        values = {"recency": _recency(span, F.get("dates", i)), "average": span["monetary"] / span["times"]}
        scores = scores_by_edges(lambda m: values.get(m, span[m]), lambda e: F.get("edges", i)[e])
        return F.struct(i.alias("i"), F.concat(*[s.cast("string") for s in scores]).alias("code"))

    codes = F.flatten(F.transform("spans", lambda s: F.transform(F.sequence(s["start"], s["stop"] - 1), lambda i: code(s, i))))
    coded = spans.crossJoin(F.broadcast(table)).select("email", "dates", codes.alias("codes"))

    def turn(step: int) -> Column:
        """The codes whose neighbour, one ``step`` away, is of another run."""
        def differs(c: Column, n: Column) -> Column:
            other = F.get("codes", n + step)
            return ~F.coalesce((other["code"] == c["code"]) & (other["i"] == c["i"] + step), F.lit(False))
        return F.filter("codes", differs)

    runs = F.zip_with(turn(-1), turn(1), lambda first, last: F.struct(
        first["code"].alias("segment_code"), F.get("dates", first["i"]).alias("valid_from"), F.get("dates", last["i"] + 1).alias("valid_to")
    ))
    return coded.select("email", F.explode(runs).alias("run")).select("email", "run.*")


def _fields(schema: str) -> str:
    return ", ".join(f"{name}: {kind}" for name, kind in (field.split(" ") for field in schema.split(", ")))
