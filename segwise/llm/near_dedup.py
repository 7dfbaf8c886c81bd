"""Near-duplicates by word shingles: one-permutation MinHash, banded buckets, exact confirmation."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from segwise.llm.text import bounded
from segwise.operators.components import connected_components
from segwise.session import run_folder, write_table

BANDS, ROWS = 32, 8
SLOTS = BANDS * ROWS
#: Hubs of a bucket that are joined to its members as one row.
HUBS_AT_ONCE = 256
#: Members of a bucket that may wait to be a hub before the bucket is split by differences.
CROWD = 64
_RANDOM = np.random.default_rng(20)
#: Odd factors that mix the words of a shingle and the slots of a band.
_FACTORS = _RANDOM.integers(1 << 62, size=(2, 64), dtype=np.uint64) * np.uint64(2) + np.uint64(1)
#: For every slot, all slots in an order of its own: an empty slot takes the value of the first that is filled.
_DONORS = np.array([_RANDOM.permutation(SLOTS) for _ in range(SLOTS)])
_SLOT_STARTS = np.arange(SLOTS, dtype=np.uint64) << np.uint64(56)


class WordHashes(dict):
    """64-bit hashes of words, remembered."""

    def __missing__(self, word: bytes) -> int:
        if len(self) > 500_000:
            self.clear()
        self[word] = value = xxhash.xxh3_64_intdigest(word)
        return value


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
    return x ^ (x >> np.uint64(29))


def words_of(text: str | None) -> list[bytes]:
    """Words between ASCII white space, with A-Z lower-cased."""
    return (text or "").encode().lower().split()


def shingle_hashes(words: list[bytes], size: int, known: WordHashes) -> np.ndarray:
    """Sorted distinct hashes of all runs of ``size`` words; of the whole text where it is shorter."""
    if not words:
        return np.empty(0, np.uint64)
    hashes = np.fromiter(map(known.__getitem__, words), np.uint64, len(words))
    size = min(size, len(words))
    count = len(words) - size + 1
    total = np.full(count, size, np.uint64)
    for k in range(size):
        total += _mixed(hashes[k : k + count] * _FACTORS[0, k % 64] + np.uint64(k))
    return np.unique(_mixed(total))


def band_keys(shingles: np.ndarray) -> np.ndarray:
    """One key per band; sets of similarity s share a given key with probability s ** ROWS.

    The hash range is cut into equal slots, each holding the least hash that
    falls into it, so one hash per shingle fills the whole signature.
    """
    first = np.searchsorted(shingles, _SLOT_STARTS)
    filled = np.diff(np.append(first, len(shingles))) > 0
    source = np.arange(SLOTS)
    if not filled.all():
        source = np.where(filled, source, _DONORS[source, filled[_DONORS].argmax(axis=1)])
    slots = shingles[first[source]].reshape(BANDS, ROWS)
    return _mixed((slots * _FACTORS[1, :ROWS]).sum(axis=1, dtype=np.uint64) + np.arange(BANDS, dtype=np.uint64))


def _signatures(docs: DataFrame, id_col: str, text_col: str, size: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = WordHashes()
        for batch in bounded(batches):
            sets = [shingle_hashes(words_of(x), size, known) for x in batch.column(1).to_pylist()]
            yield pa.record_batch(
                [
                    batch.column(0),
                    pa.array([len(x) for x in sets], pa.int64()),
                    pa.array([xxhash.xxh3_128_digest(x.tobytes()) for x in sets], pa.binary()),
                    pa.array([band_keys(x).view(np.int64) if len(x) else None for x in sets], pa.list_(pa.int64())),
                ],
                ["id", "n_shingles", "set_key", "bands"],
            )

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(
        run, f"id {kind}, n_shingles long, set_key binary, bands array<long>"
    )


def _confirmed(pairs: DataFrame, size: int, percent: int) -> DataFrame:
    """The (a, b) of those pairs whose full shingle sets are similar enough."""

    def shingles(text: str) -> set:
        words = words_of(text)
        n = min(size, len(words))
        return set(zip(*(words[k:] for k in range(n))))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, hub = None, set()  # pairs with one text in common mostly stand together
        for batch in bounded(batches):
            keep = []
            for a, b in zip(batch.column(2).to_pylist(), batch.column(3).to_pylist()):
                if a != last:
                    last, hub = a, shingles(a)
                own = shingles(b)
                shared = len(own & hub)
                keep.append(100 * shared >= percent * (len(own) + len(hub) - shared))
            yield batch.select([0, 1]).filter(pa.array(keep, pa.bool_()))

    kind = pairs.schema["a"].dataType.simpleString()
    return pairs.select("a", "b", "a_text", "b_text").mapInArrow(run, f"a {kind}, b {kind}")


def _open_members(members: DataFrame, components: DataFrame) -> DataFrame:
    """Members of the buckets that still hold untested pairs, with their component and whether they wait to be a hub.

    One component of a bucket needs no hubs of its own, as the others' hubs
    meet its members. That is the one with the most members that were no hub.
    """
    placed = members.join(components, "id")
    sizes = placed.groupBy("bucket", "component").agg(F.count_if(~F.col("used")).alias("unused"))
    spared = sizes.groupBy("bucket").agg(
        F.max_by("component", "unused").alias("spared"), (F.sum("unused") - F.max("unused")).alias("waiting")
    )
    placed = placed.join(spared.where("waiting > 0"), "bucket")
    return placed.withColumn("waits", ~F.col("used") & (F.col("component") != F.col("spared"))).drop("spared")


def _differences(pairs: DataFrame, size: int, percent: int) -> DataFrame:
    """(id, n_shingles, bucket, close, linked): the differences by which each member ``b`` meets others of its hub ``a``.

    Texts x and y with sets X and Y differ from the hub's set H by Dx and Dy.
    If x and y are linked, X and Y differ by at most |X| * (100 - percent) /
    percent shingles, and Dx and Dy share all of Dx but these. Unless both are
    also linked with the hub, the one that is not differs more from H than
    from the other, so they share over half of the other's differences, up to
    a term for the sizes. In one order of all shingles, the first one that Dx
    and Dy share is thus among the first few of both. Shingles that the hub
    lacks come first, since few texts share them.

    ``close`` differences are enough for all pairs but those of a member that
    is linked with the hub and one that is not; there the latter needs the
    others, too.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = WordHashes()
        last, hub, hub_key = None, np.empty(0, np.uint64), np.uint64(0)
        for batch in bounded(batches):
            found, close, linked, sizes = [], [], [], []
            for a, b in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist()):
                if a != last:
                    last, hub = a, shingle_hashes(words_of(a), size, known)
                    hub_key = np.uint64(xxhash.xxh3_64_intdigest(hub.tobytes()))
                own = shingle_hashes(words_of(b), size, known)
                new, lacking = (np.setdiff1d(x, y, assume_unique=True) for x, y in ((own, hub), (hub, own)))
                count = len(new) + len(lacking)
                reach = len(own) * (100 - percent) // percent + 1
                total = 100 + percent
                half = count - (total * count + (100 - percent) * (len(hub) - len(own))) // (2 * total)
                is_linked = 100 * (len(own) - len(new)) >= percent * (len(own) + len(lacking))
                keys = np.concatenate([new, lacking])[: min(half, reach) if is_linked else reach]
                found.append(_mixed(keys ^ hub_key).view(np.int64))
                close.append(np.arange(len(keys)) < half)
                linked.append(is_linked)
                sizes.append(len(own))
            counts = [len(x) for x in found]
            yield pa.record_batch(
                [
                    batch.column(0).take(pa.array(np.repeat(np.arange(len(counts)), counts))),
                    pa.array(np.repeat(np.array(sizes, np.int64), counts)),
                    pa.array(np.concatenate(found)),
                    pa.array(np.concatenate(close)),
                    pa.array(np.repeat(linked, counts)),
                ],
                ["id", "n_shingles", "bucket", "close", "linked"],
            )

    kind = pairs.schema["b"].dataType.simpleString()
    return pairs.select("b", "a_text", "b_text").mapInArrow(
        run, f"id {kind}, n_shingles long, bucket long, close boolean, linked boolean"
    )


def _split_crowds(placed: DataFrame, texts: DataFrame, size: int, percent: int, folder: str) -> DataFrame:
    """Members of all buckets, after crowded ones gave way to buckets of members that share a difference from the hub."""
    crowded = placed.where(F.col("waiting") > CROWD)
    hubs = crowded.where("used").select("bucket", F.col("id").alias("a"))
    pairs = crowded.where("NOT used").join(hubs, "bucket").select("a", F.col("id").alias("b")).distinct()
    found = write_table(_differences(_with_texts(pairs, texts), size, percent), f"{folder}/differences")
    shared = found.groupBy("bucket").agg(
        F.min("id").alias("low"), F.max("id").alias("high"), F.bool_or("linked").alias("meets_linked")
    )
    found = found.join(shared.where("low <> high"), "bucket").where("close OR meets_linked")
    kept = placed.where(F.col("waiting") <= CROWD).select("bucket", "id", "n_shingles", "used")
    return kept.unionByName(found.select("bucket", "id", "n_shingles", F.lit(False).alias("used")))


def _next_hubs(placed: DataFrame, links: DataFrame, step: int) -> DataFrame:
    """(bucket, id, component, n_shingles) of new hubs: the member with the most links, and up to 4 ** step that wait.

    The text that all others were made from gathers links from every hub, so
    it is soon a hub itself and joins the whole group.
    """
    hub = F.struct("id", "component", "n_shingles")
    degrees = links.select(F.explode(F.array("a", "b")).alias("id")).groupBy("id").agg(F.count(F.lit(1)).alias("links"))
    linked = placed.where("NOT used").join(degrees, "id").groupBy("bucket").agg(F.max_by(hub, "links").alias("hub"))
    part = F.pmod(F.xxhash64("id", "bucket", F.lit(step)), F.lit(4**step))
    waiting = placed.where("waits").groupBy("bucket", part.alias("part")).agg(F.min_by(hub, "id").alias("hub"))
    return linked.unionByName(waiting.drop("part")).select("bucket", "hub.*").distinct()


def _hub_pairs(placed: DataFrame, hubs: DataFrame, percent: int) -> DataFrame:
    """(a, b), a < b: members of each bucket with its hubs in other components, where the sizes allow a link."""
    block = F.pmod(F.xxhash64("id"), F.lit(1 << 20)) % F.greatest(F.lit(1), F.ceil(F.col("count") / HUBS_AT_ONCE))
    blocks = hubs.join(hubs.groupBy("bucket").count(), "bucket").groupBy("bucket", block.alias("block"))
    blocks = blocks.agg(F.collect_list(F.struct("id", "component", "n_shingles")).alias("hubs"))
    both = placed.join(blocks, "bucket").select("id", "component", "n_shingles", F.explode("hubs").alias("hub"))
    low, high = F.least("n_shingles", "hub.n_shingles"), F.greatest("n_shingles", "hub.n_shingles")
    both = both.where((F.col("hub.component") != F.col("component")) & (100 * low >= percent * high))
    return both.select(F.least("id", "hub.id").alias("a"), F.greatest("id", "hub.id").alias("b")).distinct()


def _merged(components: DataFrame, links: DataFrame) -> DataFrame:
    """``components`` (id, component) after new links, which are followed between components, not documents."""
    ends = links
    for end in ("a", "b"):
        place = components.select(F.col("id").alias(end), F.col("component").alias(f"{end}_component"))
        ends = ends.join(place, end)
    joined = connected_components(ends, "a_component", "b_component")
    joined = joined.select(F.col("node").alias("component"), F.col("component").alias("least"))
    return components.join(joined, "component", "left").select("id", F.coalesce("least", "component").alias("component"))


def _with_texts(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The pairs with both texts, those of one ``a`` side by side."""
    first = texts.select(F.col("id").alias("a"), F.col("text").alias("a_text"))
    second = texts.select(F.col("id").alias("b"), F.col("text").alias("b_text"))
    return pairs.join(second, "b").join(first, "a")


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", size: int = 5, percent: int = 80
) -> DataFrame:
    """One row per document: id, n_shingles, component_id, kept.

    Two documents are linked when their sets of ``size``-word shingles have a
    Jaccard similarity of at least ``percent`` / 100. ``component_id`` is the
    least id that links lead to, and that document is kept.

    Documents with equal sets are one class, represented by its least id.
    Representatives meet in the buckets of 32 bands. A bucket pairs its hub
    with the other members, never all with all, so the pairs grow with the
    documents; they are confirmed on the texts' full sets. Where many members
    are still apart, such as edited copies of one text that differ too much
    from each other, those meet again by the shingles in which they differ
    from the hub; two that could be linked share one of these. A bucket whose
    members are still in several components gets new hubs, more each round,
    until all members outside one component have been a hub. So no two
    documents of a bucket that could be linked stay apart untested.

    A text without words has an empty set and is linked with nothing. A null
    text counts as empty. Rows that repeat an id are classed by their texts.
    A row without an id is kept only where no row with an id has its set.
    """
    folder = run_folder(docs.sparkSession, "near_duplicates")
    signed = write_table(_signatures(docs, id_col, text_col, size), f"{folder}/signatures")
    filled = signed.where("n_shingles > 0")
    classes = filled.groupBy("set_key").agg(F.min("id").alias("first_id"))
    first = filled.join(classes, "set_key").where("id = first_id").select("id", "n_shingles", "bands")
    first = write_table(first, f"{folder}/classes")

    members = first.select("id", "n_shingles", F.explode("bands").alias("bucket"))
    shared = members.groupBy("bucket").agg(F.min("id").alias("low"), F.max("id").alias("high")).where("low <> high")
    members = write_table(members.join(shared.select("bucket", "low"), "bucket"), f"{folder}/members")
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    texts = write_table(texts.join(members.select("id").distinct(), "id", "left_semi"), f"{folder}/texts")

    # The first hub of a bucket is its least id, which makes the hubs of a large group mostly the same one.
    components = members.select("id", F.col("id").alias("component")).distinct()
    placed = members.select("bucket", "id", "n_shingles", F.col("id").alias("component"), (F.col("id") == F.col("low")).alias("used"))
    hubs = placed.where("used").drop("used")
    tested = links = None
    step = 0
    while True:
        pairs = _hub_pairs(placed, hubs, percent)
        if tested is not None:
            pairs = pairs.join(tested, ["a", "b"], "left_anti")
        pairs = write_table(pairs, f"{folder}/pairs/{step}")
        new = write_table(_confirmed(_with_texts(pairs, texts), size, percent), f"{folder}/links/{step}")
        if new.head(1):
            components = write_table(_merged(components, new), f"{folder}/components/{step}")
        tested = pairs if tested is None else tested.unionByName(pairs)
        links = new if links is None else links.unionByName(new)
        step += 1
        if step > 1:
            now = hubs.select("bucket", "id", F.lit(True).alias("now"))
            placed = placed.join(now, ["bucket", "id"], "left").withColumn("used", F.col("used") | F.col("now").isNotNull())
        members = placed.select("bucket", "id", "n_shingles", "used")
        placed = write_table(_open_members(members, components), f"{folder}/open/{step}")
        if step == 1 and placed.where(F.col("waiting") > CROWD).head(1):
            members = _split_crowds(placed, texts, size, percent, folder)
            placed = write_table(_open_members(members, components), f"{folder}/split")
        if not placed.head(1):
            break
        hubs = write_table(_next_hubs(placed, links, step), f"{folder}/hubs/{step}")

    components = components.withColumnRenamed("id", "first_id")
    placed = classes.join(components, "first_id", "left").select(
        "set_key", F.coalesce("component", "first_id").alias("component_id")
    )
    component = F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("id"))
    return signed.join(placed, "set_key", "left").select(
        F.col("id").alias(id_col),
        "n_shingles",
        component.alias("component_id"),
        F.col("id").eqNullSafe(component).alias("kept"),
    )
