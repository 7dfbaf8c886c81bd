"""How filters act on one another: what each removes in every order they can run in.

Removing documents is a game whose players are the filters: the value of a
coalition is the number of documents that at least one of its filters
rejects. What a filter removes at any step is the difference of two values,
and its fair share (the Shapley value) is the difference of two potentials,
each made from those of the coalitions with one filter less.
"""

from __future__ import annotations

import math
from collections.abc import Mapping
from functools import reduce
from itertools import permutations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Maximal runs of anything but ASCII white space.
BETWEEN_WORDS = r"[ \t-\r]+"


def text_failures(text: Column) -> dict[str, Column]:
    """The conditions under which a text fails each filter that looks at it alone.

    A: short; B: repetitive; C: many capitals; D: signs of code or tables.
    """
    words = F.array_remove(F.split(text, BETWEEN_WORDS), "")
    different = F.size(F.array_distinct(words))
    capitals = F.octet_length(text) - F.octet_length(F.regexp_replace(text, "[A-Z]+", ""))
    return {
        "A": F.size(words) < 100,
        "B": different * 100 < F.size(words) * 80,
        "C": capitals.cast("long") * 100 > F.char_length(text).cast("long") * 10,
        "D": text.rlike("[#$%&*|]"),
    }


def repeats_earlier(docs: DataFrame, id_col: str, digest_col: str, name: str) -> DataFrame:
    """``docs`` with the column ``name``: whether a smaller id has the same digest.

    Only the smallest id of each digest is looked up, by digest and id, so
    copies spread over all tasks. Rows without an id or a digest repeat nothing.
    """
    first = docs.groupBy(digest_col).agg(F.min(id_col).alias("_first")).where(F.col("_first").isNotNull())
    known = first.select(F.col(digest_col).alias("_digest"), "_first", F.lit(True).alias("_is_first"))
    same = (F.col(digest_col) == F.col("_digest")) & (F.col(id_col) == F.col("_first"))
    repeated = F.col("_is_first").isNull() & F.col(id_col).isNotNull() & F.col(digest_col).isNotNull()
    return docs.join(known, same, "left").select(*docs.columns, repeated.alias(name))


def audit_filters(docs: DataFrame, part: str, filters: list[str], marks: Mapping[str, str]) -> DataFrame:
    """One row for each part, order of all ``filters`` and step of that order.

    ``filters`` are boolean columns named by one letter each, true where a
    document fails; null counts as false. ``marks`` maps the names of further
    counts to boolean columns: how many documents of that mark the step loses.
    A part's documents are counted by the set of filters they fail before
    anything is shuffled.
    """
    size = 1 << len(filters)
    fails = reduce(lambda a, b: a + b, [F.when(F.col(f), 1 << i).otherwise(0) for i, f in enumerate(filters)])
    counted = {"all": F.count(F.lit(1))} | {name: F.count_if(F.col(c)) for name, c in marks.items()}
    sets = docs.groupBy(F.col(part).alias("part"), fails.alias("fails")).agg(*[c.alias(name) for name, c in counted.items()])

    def values(name: str) -> Column:
        """Documents that each coalition removes, by its bits."""
        hit = [F.coalesce(F.sum(F.when(F.col("fails").bitwiseAND(s) != 0, F.col(name))), F.lit(0)) for s in range(size)]
        return F.array(*hit).cast("array<long>").alias(name)

    games = sets.groupBy("part").agg(F.sum("all").alias("docs"), *[values(name) for name in counted])
    orders = math.factorial(len(filters))

    def potential(known: Column, s: Column) -> Column:
        """Of coalition ``s``, times the number of orders, from those of all smaller bit sets."""
        without = [F.when(s.bitwiseAND(1 << i) != 0, F.get(known, s - (1 << i))).otherwise(F.lit(0)) for i in range(len(filters))]
        total = reduce(lambda a, b: a + b, without, F.get(F.col("all"), s) * orders)
        return F.concat(known, F.array((total / F.bit_count(s)).cast("long")))

    potentials = F.aggregate(F.sequence(F.lit(1), F.lit(size - 1)), F.array(F.lit(0).cast("long")), potential)
    names = [F.lit("".join(p)) for p in permutations(filters)]
    steps = games.select("*", potentials.alias("potential"), F.explode(F.array(*names)).alias("filter_order"))
    steps = steps.select("*", F.explode(F.sequence(F.lit(1), F.lit(len(filters)))).alias("step"))

    place = {f: F.instr("filter_order", f) for f in filters}
    before = reduce(lambda a, b: a + b, [F.when(place[f] < F.col("step"), 1 << i).otherwise(0) for i, f in enumerate(filters)])
    own = reduce(lambda a, b: a + b, [F.when(place[f] == F.col("step"), 1 << i).otherwise(0) for i, f in enumerate(filters)])
    steps = steps.select("*", before.alias("before"), own.alias("own"))

    def lost(name: str) -> Column:
        return F.get(name, F.col("before") + F.col("own")) - F.get(name, "before")

    everyone = F.lit(size - 1)
    return steps.select(
        "part", "filter_order", "step",
        (F.col("docs") - F.get("all", F.col("before") + F.col("own"))).alias("kept"),
        lost("all").alias("removed"),
        (F.get("all", "own") - lost("all")).alias("redundant"),
        (F.get("all", everyone) - F.get("all", everyone - F.col("own"))).alias("unique_fails"),
        *[lost(name).alias(name) for name in marks],
        (F.get("potential", everyone) - F.get("potential", everyone - F.col("own"))).alias("shapley"),
    )
