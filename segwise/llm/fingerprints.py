"""Document fingerprints by consistent weighted sampling, in DataFrame functions only.

Every term of a text is weighted by its number of occurrences and belongs to
one of 128 bins. Hashes of the term give two gamma-distributed numbers and an
offset, which place its weight on a random grid and give it a value; the term
with the least value is the sample of its bin, together with its place on the
grid. Two texts agree in a bin with about the probability of the generalised
Jaccard similarity of their weights: the sum of the lesser over the greater.
"""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from segwise.llm.text import ascii_lower
from segwise.session import run_folder, write_table

#: A fingerprint is 16 longs with one byte for each of 128 bins, 0 where the bin is empty.
LONGS = 16


def _uniform(bits: Column, shift: int) -> Column:
    """21 bits of a hash as a number between 0 and 1, both excluded."""
    return (F.shiftrightunsigned(bits, shift).bitwiseAND(F.lit(0x1FFFFF)) + 0.5) / float(1 << 21)


def _sample(term: Column, weight: Column) -> Column:
    """The term's value in the upper bits and its sample, 1 to 255, in the lowest eight; null without weight."""
    one, two = F.xxhash64(term, F.lit(1)), F.xxhash64(term, F.lit(2))
    scale = -F.log(_uniform(one, 0) * _uniform(one, 21))
    gamma = -F.log(_uniform(one, 42) * _uniform(two, 0))
    offset = _uniform(two, 21)
    place = F.floor(F.log(weight) / scale + offset)
    value = F.log(gamma) - scale * (place - offset) - scale
    ordered = F.shiftleft(((value + 1000) * float(1 << 40)).cast("long"), 8)
    sample = ordered.bitwiseOR(F.pmod(F.xxhash64(term, place), F.lit(255)) + 1)
    return F.when(weight > 0, sample)


def fingerprints(parts: DataFrame, texts: dict[str, tuple[int, ...]]) -> DataFrame:
    """(id, one fingerprint for each of ``texts``) from ``parts`` (id, part, text).

    ``texts`` names the parts that each text consists of, so that what texts
    have in common is counted once. Terms are the lower-cased (A-Z) words
    between spaces and line breaks, and no term may span two parts. An id
    without terms has no row. Where ``parts`` is partitioned by id nothing is
    shuffled.
    """
    plain = F.replace(ascii_lower(F.col("text")), F.lit("\n"), F.lit(" "))
    words = parts.select("id", "part", F.explode(F.split(plain, " ")).alias("word")).where("word <> ''")
    counts = words.groupBy("id", F.xxhash64("word").alias("term")).agg(
        *(F.count_if(F.col("part").isin(*own)).alias(name) for name, own in texts.items())
    )
    sampled = counts.select(
        "id", F.pmod("term", F.lit(8 * LONGS)).alias("bin"), *(_sample(F.col("term"), F.col(name)).alias(name) for name in texts)
    )
    least = sampled.groupBy("id", "bin").agg(*(F.min(name).bitwiseAND(F.lit(255)).alias(name) for name in texts))
    place = F.shiftright("bin", 3)
    shift = (F.col("bin").bitwiseAND(F.lit(7)) * 8).cast("int")
    longs = least.groupBy("id").agg(
        *(
            F.bit_or(F.when(place == i, F.call_function("shiftleft", name, shift))).alias(f"{name}_{i}")
            for name in texts
            for i in range(LONGS)
        )
    )
    return longs.select(
        "id", *(F.array(*(F.coalesce(f"{name}_{i}", F.lit(0)) for i in range(LONGS))).alias(name) for name in texts)
    )


def as_text(fingerprint: Column) -> Column:
    """The fingerprint as 256 hexadecimal digits; all 0 for a null."""
    return F.concat(*(F.lpad(F.hex(F.coalesce(fingerprint[i], F.lit(0))), 16, "0") for i in range(LONGS)))


def _filled(long: Column) -> Column:
    """Number of bytes of a long that aren't 0."""
    for shift in (4, 2, 1):
        long = long.bitwiseOR(F.shiftrightunsigned(long, shift))
    return F.bit_count(long.bitwiseAND(F.lit(0x0101010101010101)))


def likeness(a: Column, b: Column) -> Column:
    """Share of equal samples among the bins that either text fills; 1 if both are empty."""
    pairs = [(F.coalesce(a[i], F.lit(0)), F.coalesce(b[i], F.lit(0))) for i in range(LONGS)]
    filled = reduce(add, (_filled(x.bitwiseOR(y)) for x, y in pairs))
    unequal = reduce(add, (_filled(x.bitwiseXOR(y)) for x, y in pairs))
    return F.when(filled == 0, 1.0).otherwise((filled - unequal) / filled)


def following(ids: DataFrame) -> DataFrame:
    """(id, next_id): the next lesser id, and the greatest after the least; ids must be distinct.

    Ids are dealt to tasks by ranges. Each task finds the neighbours within
    its range, and one row per range links it to the range before.
    """
    ranged = ids.select("id").repartitionByRange("id").select("id", F.spark_partition_id().alias("part"))
    ranged = write_table(ranged, run_folder(ids.sparkSession, "id_ranges"))
    inside = ranged.select("part", "id", F.lag("id").over(Window.partitionBy("part").orderBy("id")).alias("lesser"))
    ends = ranged.groupBy("part").agg(F.max("id").alias("last"))
    before = ends.select(
        "part", F.coalesce(F.lag("last").over(Window.orderBy("part")), F.max("last").over(Window.partitionBy(F.lit(1)))).alias("last")
    )
    return inside.join(F.broadcast(before), "part").select("id", F.coalesce("lesser", "last").alias("next_id"))


def compare_with_edited(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """How well fingerprints tell an edited text and another document from the original.

    One row per document: id, n_chars, edited_sha256, fingerprint,
    edited_fingerprint, near_edited, near_next. In the edited text the last
    half is replaced by the beginning of the next document's text, as many
    characters or all it has; the next document is that of the next lesser
    id, and that of the greatest after the least. A null text counts as
    empty. Rows without an id are left out, and rows that repeat one count
    once, with the text that sorts first.
    """
    folder = run_folder(docs.sparkSession, "fingerprints")
    texts = docs.where(F.col(id_col).isNotNull()).groupBy(F.col(id_col).alias("id"))
    texts = texts.agg(F.min(F.coalesce(F.col(text_col), F.lit(""))).alias("text"))
    # A text takes at most half its own length from the next, so no more of that is moved.
    sizes = docs.where(F.col(id_col).isNotNull()).groupBy(F.col(id_col).alias("id"))
    sizes = sizes.agg(F.floor(F.coalesce(F.max(F.char_length(text_col)), F.lit(0)) / 2).cast("int").alias("most"))
    chain = write_table(following(sizes).join(sizes, "id"), f"{folder}/chain")

    after = texts.withColumnsRenamed({"id": "next_id", "text": "next_text"}).join(chain, "next_id")
    after = after.select("id", F.substring("next_text", F.lit(1), F.col("most")).alias("next_text"))
    half = F.floor(F.char_length("text") / 2).cast("int")
    kept = F.substring("text", F.lit(1), F.char_length("text") - half)
    both = texts.join(after, "id").select("id", "text", kept.alias("kept"), F.substring("next_text", F.lit(1), half).alias("new"))
    facts = both.select(
        "id", F.char_length("text").cast("long").alias("n_chars"), F.sha2(F.concat("kept", "new"), 256).alias("edited_sha256")
    )
    # Both texts begin with the words before the last space that is kept.
    word = F.substring_index(F.replace("kept", F.lit("\n"), F.lit(" ")), " ", -1)
    common = F.char_length("kept") - F.char_length(word)
    pieces = F.array(
        F.substring("kept", F.lit(1), common),
        F.substring("text", common + 1, F.char_length("text")),
        F.concat(F.substring("kept", common + 1, F.char_length("kept")), "new"),
    )
    parts = both.select("id", F.posexplode(pieces).alias("part", "text"))
    prints = fingerprints(parts, {"own": (0, 1), "edited": (0, 2)})
    told = write_table(facts.join(prints, "id", "left").join(chain.drop("most"), "id"), f"{folder}/prints")
    other = told.select(F.col("id").alias("next_id"), F.col("own").alias("other"))
    joined = told.join(other, "next_id")
    return joined.select(
        F.col("id").alias(id_col),
        "n_chars",
        "edited_sha256",
        as_text(F.col("own")).alias("fingerprint"),
        as_text(F.col("edited")).alias("edited_fingerprint"),
        likeness(F.col("own"), F.col("edited")).alias("near_edited"),
        likeness(F.col("own"), F.col("other")).alias("near_next"),
    )
