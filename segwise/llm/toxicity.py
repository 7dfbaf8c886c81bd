"""Toxicity by the nearest labelled examples: exact TF-IDF cosine over a block-max index."""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from segwise.llm.text import bounded
from segwise.session import run_folder, write_table

#: Labelled documents of each label that serve as examples, at most.
MAX_EXAMPLES = 1_500
#: Examples in one block of the index, and the most frequent terms, for which blocks have bounds.
BLOCK, COMMON = 64, 512
#: How many neighbours may vote; the examples decide which number tells them apart best.
NEIGHBOURS = (25, 50, 100)
#: Neighbours returned as evidence.
EVIDENCE = 5

_WORD = re.compile(r"\w+")


def terms_of(chunk: str) -> list[str]:
    """Terms of a text without spaces: each word, and the first four letters of longer ones."""
    words = _WORD.findall(chunk.lower())
    return words + [w[:4] + "*" for w in words if len(w) > 4]


class KnownTerms(dict):
    """Numbers of the vocabulary's terms in each chunk of text, remembered."""

    def __init__(self, vocabulary: dict[str, int]) -> None:
        super().__init__()
        self.vocabulary = vocabulary

    def __missing__(self, chunk: str) -> tuple[int, ...]:
        if len(self) > 200_000:
            self.clear()
        known = self.vocabulary
        self[chunk] = value = tuple(known[t] for t in terms_of(chunk) if t in known)
        return value

    def count(self, text: str | None) -> tuple[np.ndarray, np.ndarray]:
        """The text's distinct terms and how often it has each; a null text has none."""
        found = chain.from_iterable(map(self.__getitem__, (text or "").split()))
        return np.unique(np.fromiter(found, np.int64), return_counts=True)


def tf_idf(terms: np.ndarray, counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    """Weights of a text's terms, as a vector of length 1."""
    weights = (1 + np.log(counts)) * idf[terms]
    return weights / (math.sqrt(weights @ weights) or 1.0)


class Examples:
    """Labelled TF-IDF vectors, in blocks that know the greatest weight of each common term.

    Rare terms have posting lists. Common ones, which would have the longest
    lists, are kept as a dense table that is read only for the blocks whose
    bound can still reach the nearest examples.
    """

    def __init__(self, ids: list, toxic: np.ndarray, vectors: list[tuple[np.ndarray, np.ndarray]], terms: int) -> None:
        # Examples that share their heaviest term stand together, which keeps the bounds of other blocks low.
        order = sorted(range(len(ids)), key=lambda i: (vectors[i][0][vectors[i][1].argmax()] if len(vectors[i][0]) else -1, i))
        self.ids, self.toxic = [ids[i] for i in order], np.asarray(toxic)[order] if order else np.zeros(0)
        self.blocks = -(-len(order) // BLOCK)
        term = np.concatenate([np.zeros(0, np.int64), *(vectors[i][0] for i in order)])
        weight = np.concatenate([np.zeros(0), *(vectors[i][1] for i in order)])
        owner = np.repeat(np.arange(len(order)), [len(vectors[i][0]) for i in order])

        common = np.argsort(-np.bincount(term, minlength=terms), kind="stable")[:COMMON]
        self.column = np.full(terms, -1)
        self.column[common] = np.arange(len(common))
        dense = self.column[term] >= 0
        self.table = np.zeros((self.blocks, BLOCK, COMMON), np.float32)
        self.table.reshape(-1, COMMON)[owner[dense], self.column[term[dense]]] = weight[dense]
        self.most = self.table.max(axis=1)

        by_term = np.flatnonzero(~dense)[np.argsort(term[~dense], kind="stable")]
        self.owners, self.weights = owner[by_term], weight[by_term].astype(np.float32)
        self.starts = np.searchsorted(term[by_term], np.arange(terms + 1))

    def nearest(self, terms: np.ndarray, weights: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """(places, cosines) of the k most similar examples that share a term, exactly; ties go to the first places."""
        column = self.column[terms]
        query = np.zeros(COMMON, np.float32)
        query[column[column >= 0]] = weights[column >= 0]
        low, size = self.starts[terms], self.starts[terms + 1] - self.starts[terms]
        posting = np.arange(size.sum()) + np.repeat(low - np.cumsum(size) + size, size)
        scores = np.bincount(
            self.owners[posting], np.repeat(weights.astype(np.float32), size) * self.weights[posting], minlength=self.blocks * BLOCK
        ).reshape(-1, BLOCK)

        bounds = scores.max(axis=1, initial=0) + self.most @ query
        by_bound = np.argsort(-bounds, kind="stable")
        places, cosines, step = np.zeros(0, np.int64), np.zeros(0), max(1, self.blocks // 3)
        for at in range(0, self.blocks, step):
            if bounds[by_bound[at]] <= 0 or len(cosines) == k and bounds[by_bound[at]] < cosines[-1] - 1e-5:
                break
            blocks = by_bound[at : at + step]
            found = np.concatenate([scores[b] + self.table[b] @ query for b in blocks])
            places = np.concatenate([places, (blocks[:, None] * BLOCK + np.arange(BLOCK)).ravel()[found > 0]])
            cosines = np.concatenate([cosines, found[found > 0]])
            best = np.lexsort((places, -cosines))[:k]
            places, cosines = places[best], cosines[best]
        return places, cosines


class Votes:
    """What the nearest examples say of a text, from the terms it has."""

    def __init__(self, index: Examples, idf: np.ndarray) -> None:
        self.index, self.idf = index, idf
        self.place_of = {own: place for place, own in enumerate(index.ids)}
        self.voters, self.slope, self.offset = NEIGHBOURS[0], 1.0, 0.0

    def calibrate(self, rows: list[tuple[object, np.ndarray, np.ndarray]], toxic: np.ndarray, weights: np.ndarray) -> None:
        """Learn from the examples' own votes how many should vote, and how often a text with such votes is toxic."""
        near = [self.near(*row) for row in rows]
        fits = []
        for voters in NEIGHBOURS:
            odds = np.array([self.odds(*x, voters) for x in near])
            fits.append((*calibrated(odds, toxic, weights), voters))
        _, self.slope, self.offset, self.voters = min(fits)

    def near(self, own: object, terms: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(places, cosines) of the nearest examples of document ``own``, which isn't its own neighbour."""
        places, cosines = self.index.nearest(terms, tf_idf(terms, counts, self.idf), max(NEIGHBOURS) + 1)
        others = places != self.place_of.get(own, -1)
        return places[others], cosines[others]

    def odds(self, places: np.ndarray, cosines: np.ndarray, voters: int) -> float:
        """Log odds of the votes for toxic, each neighbour counting by its cosine; 0 without neighbours."""
        cosines = cosines[:voters]
        total = cosines.sum() or 1.0
        toxic = cosines @ self.index.toxic[places[:voters]]
        return math.log((toxic / total + 0.01) / ((cosines.sum() - toxic) / total + 0.01))

    def score(self, own: object, terms: np.ndarray, counts: np.ndarray) -> tuple[float, list[tuple[int, float]]]:
        """(calibrated probability of being toxic, the nearest examples as evidence)."""
        if not self.index.ids:
            return 0.0, []
        places, cosines = self.near(own, terms, counts)
        odds = self.slope * self.odds(places, cosines, self.voters) + self.offset
        evidence = list(zip(places[:EVIDENCE].tolist(), cosines[:EVIDENCE].tolist()))
        return 1 / (1 + math.exp(-max(-500.0, min(500.0, odds)))), evidence


def calibrated(odds: np.ndarray, toxic: np.ndarray, weights: np.ndarray) -> tuple[float, float, float]:
    """(loss, slope, offset) of the logistic curve from log odds of votes to the share of toxic, by Newton's method."""
    x = np.column_stack([odds, np.ones(len(odds))])
    fitted = np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ fitted, -30, 30)))
        slope = x.T @ (weights * (toxic - p)) - 0.01 * fitted
        step = np.linalg.solve((x * (weights * p * (1 - p))[:, None]).T @ x + 0.01 * np.eye(2), slope)
        fitted = fitted + np.clip(step, -2, 2)
    log_odds = np.clip(x @ fitted, -30, 30)
    loss = weights @ np.log1p(np.exp(np.where(toxic == 1, -log_odds, log_odds)))
    return float(loss), float(fitted[0]), float(fitted[1])


def _vocabulary(examples: DataFrame) -> dict[str, int]:
    """All terms of the examples, numbered."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded(batches):
            chunks = {chunk for text in batch.column(0).to_pylist() for chunk in (text or "").split()}
            yield pa.record_batch([pa.array(list({t for c in chunks for t in terms_of(c)}), pa.string())], ["term"])

    rows = examples.select("text").mapInArrow(run, "term string").distinct().orderBy("term").collect()
    return {r.term: i for i, r in enumerate(rows)}


def _term_counts(docs: DataFrame, vocabulary: Broadcast) -> DataFrame:
    """``docs`` (id, text) as (id, terms, counts), with the terms that the vocabulary has."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = KnownTerms(vocabulary.value)
        for batch in bounded(batches):
            found = [known.count(x) for x in batch.column(1).to_pylist()]
            ends = np.cumsum([0, *(len(terms) for terms, _ in found)]).astype(np.int32)
            lists = [pa.ListArray.from_arrays(ends, np.concatenate(x).astype(np.int32)) for x in zip(*found)]
            yield pa.record_batch([batch.column(0), *lists], ["id", "terms", "counts"])

    kind = docs.schema["id"].dataType.simpleString()
    return docs.select("id", "text").mapInArrow(run, f"id {kind}, terms array<int>, counts array<int>")


def _rows(batch: pa.RecordBatch) -> Iterator[tuple[object, np.ndarray, np.ndarray]]:
    """(id, terms, counts) of each row."""
    ends = batch.column(1).offsets.to_numpy()
    terms, counts = (batch.column(i).values.to_numpy() for i in (1, 2))
    shift = batch.column(2).offsets.to_numpy()[0] - ends[0]
    for own, low, high in zip(batch.column(0).to_pylist(), ends[:-1].tolist(), ends[1:].tolist()):
        yield own, terms[low:high], counts[low + shift : high + shift]


def _inverse_frequencies(counted: DataFrame, size: int) -> np.ndarray:
    """Inverse document frequency of each of ``size`` terms; each task adds up its documents first."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(size, np.int64)
        for batch in batches:
            seen += np.bincount(batch.column(0).flatten().to_numpy(), minlength=size)
        terms = np.flatnonzero(seen)
        yield pa.record_batch([pa.array(terms), pa.array(seen[terms])], ["term", "n"])

    total, idf = counted.count(), np.zeros(size)
    sums = counted.select("terms").mapInArrow(run, "term long, n long").groupBy("term").agg(F.sum("n").alias("n"))
    for term, n in sums.collect():
        idf[term] = math.log(1 + total / n)
    return idf


def _chosen_examples(docs: DataFrame, labels: DataFrame, id_col: str, label_col: str) -> tuple[DataFrame, dict[int, int]]:
    """((id, toxic, text) of the examples, number of usable labels of each kind)."""
    spark = docs.sparkSession
    usable = labels.where(F.col(id_col).isNotNull() & F.col(label_col).isin(0, 1)).groupBy(F.col(id_col).alias("id"))
    usable = usable.agg(F.max(F.col(label_col).cast("int")).alias("toxic"))
    usable = write_table(usable, run_folder(spark, "toxicity_labels"))
    clean, toxic = (usable.where(F.col("toxic") == x).orderBy(F.xxhash64("id"), "id").limit(MAX_EXAMPLES) for x in (0, 1))
    found = docs.join(F.broadcast(clean.unionByName(toxic)), "id").dropDuplicates(["id"])
    totals = {r.toxic: r["count"] for r in usable.groupBy("toxic").count().collect()}
    return write_table(found, run_folder(spark, "toxicity_examples")), totals


def _fit(docs: DataFrame, labels: DataFrame, id_col: str, label_col: str) -> tuple[Broadcast, DataFrame, Votes]:
    """(numbered terms, their counts in all documents, votes) from ``docs`` (id, text) and their labels."""
    spark = docs.sparkSession
    examples, totals = _chosen_examples(docs, labels, id_col, label_col)
    terms = _vocabulary(examples)
    vocabulary = spark.sparkContext.broadcast(terms)
    counted = write_table(_term_counts(docs, vocabulary), run_folder(spark, "toxicity_terms"))
    idf = _inverse_frequencies(counted, len(terms))

    toxic = {r.id: r.toxic for r in examples.select("id", "toxic").collect()}
    known = [(r.id, np.array(r.terms, int), np.array(r.counts, int)) for r in _term_counts(examples, vocabulary).orderBy("id").collect()]
    labels_of = np.array([toxic[own] for own, _, _ in known], int)
    votes = Votes(Examples([r[0] for r in known], labels_of, [(t, tf_idf(t, n, idf)) for _, t, n in known], len(terms)), idf)
    if known:
        # Each label weighs as much as it has labelled documents, not examples.
        weights = np.array([totals[x] for x in labels_of]) / np.bincount(labels_of)[labels_of]
        votes.calibrate(known, labels_of, weights / weights.mean())
    return vocabulary, counted, votes


def score_toxicity(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic"
) -> DataFrame:
    """One row per document: id, score, neighbours (array of id, toxic, cosine).

    ``labels`` (id, label) marks documents as toxic (1) or not (0). At most
    ``MAX_EXAMPLES`` of each label serve as examples, chosen by a hash of
    their id. All their terms are counted in all documents, which also gives
    the inverse document frequencies. The nearest examples of a document vote,
    each by its cosine. The examples' own votes, each without itself, tell how
    often a document with such votes is toxic; that share is the score. The
    nearest ``EVIDENCE`` examples are returned with it.

    A null text counts as empty; it has no neighbours, and its votes are even.
    Labels that are null, or whose document is missing, are not used; a label
    given twice counts once, toxic if any row says so. Without usable examples
    every score is 0. A document that is an example itself is not its own
    neighbour.
    """
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    _, counted, votes = _fit(docs, labels, id_col, label_col)
    shared = docs.sparkSession.sparkContext.broadcast(cloudpickle.dumps(votes))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        votes = cloudpickle.loads(shared.value)
        for batch in bounded(batches):
            scores, evidence = [], []
            for row in _rows(batch):
                score, near = votes.score(*row)
                scores.append(score)
                evidence.append([{"id": votes.index.ids[p], "toxic": int(votes.index.toxic[p]), "cosine": s} for p, s in near])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(scores, pa.float64()), pa.array(evidence, neighbours)],
                [id_col, "score", "neighbours"],
            )

    id_type = counted.schema["id"].dataType.simpleString()
    arrow_id = {"bigint": pa.int64(), "int": pa.int32()}.get(id_type, pa.string())
    neighbours = pa.list_(pa.struct({"id": arrow_id, "toxic": pa.int32(), "cosine": pa.float64()}))
    return counted.mapInArrow(
        run, f"`{id_col}` {id_type}, score double, neighbours array<struct<id:{id_type},toxic:int,cosine:double>>"
    )


def without_toxic(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic"
) -> DataFrame:
    """``docs`` with all columns, less the rows whose text ``score_toxicity`` scores 0.5 or more.

    Each row is judged by its own text where it stands: no text is shuffled,
    and rows that repeat an id are kept or dropped on their own.
    """
    vocabulary, _, votes = _fit(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")), labels, id_col, label_col)
    shared = docs.sparkSession.sparkContext.broadcast(cloudpickle.dumps(votes))
    own, text = docs.columns.index(id_col), docs.columns.index(text_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        votes, known = cloudpickle.loads(shared.value), KnownTerms(vocabulary.value)
        for batch in bounded(batches):
            rows = zip(batch.column(own).to_pylist(), batch.column(text).to_pylist())
            yield batch.filter(pa.array([votes.score(i, *known.count(x))[0] < 0.5 for i, x in rows], pa.bool_()))

    return docs.mapInArrow(run, docs.schema)
