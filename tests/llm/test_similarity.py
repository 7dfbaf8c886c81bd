import random

import numpy as np
from pyspark.sql import functions as F

import corpus_pipeline
from segwise.llm import fingerprints, line_dedup, near_dedup, packing, secrets, toxicity

WORDS = [f"w{i}" for i in range(400)]


def test_near_duplicates_equal_brute_force(spark):
    rng = random.Random(2)
    texts = []
    for _ in range(25):
        words = [rng.choice(WORDS) for _ in range(rng.choice([4, 9, 60, 200]))]
        for _ in range(rng.randrange(1, 12)):
            words = list(words)
            words[rng.randrange(len(words))] = rng.choice(WORDS)
            texts.append(" ".join(words))
    sets = [set(zip(*(t.split()[k:] for k in range(3)))) for t in texts]
    component = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if 100 * len(a & b) >= 85 * len(a | b):
                low, high = sorted((component[i], component[j]))
                component = [low if c == high else c for c in component]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    got = near_dedup.near_duplicates(docs, size=3, percent=85).orderBy("doc_id").collect()
    assert [r.component_id for r in got] == component


def test_links_are_found_after_a_hub_without_any(spark, monkeypatch):
    signatures = near_dedup._signatures
    one_bucket = F.when(F.col("n_shingles") > 0, F.array(F.lit(1).cast("long")))
    monkeypatch.setattr(near_dedup, "_signatures", lambda *a: signatures(*a).withColumn("bands", one_bucket))
    copies = [" ".join(WORDS[:100]), " ".join(WORDS[:99])]
    docs = spark.createDataFrame(list(enumerate([" ".join(WORDS[200:300]), *copies])), "doc_id int, text string")
    got = near_dedup.near_duplicates(docs).orderBy("doc_id").collect()
    assert [r.component_id for r in got] == [0, 1, 1]


def test_edited_copies_of_one_text_are_not_all_compared(spark, monkeypatch):
    """The copies are made up for this test; most are linked with few others, or with none."""
    rng = random.Random(12)
    first = [rng.choice(WORDS) for _ in range(120)]
    copies = [first]
    for _ in range(240):
        words = list(rng.choice(copies) if rng.random() < 0.4 else first)
        for _ in range(rng.randrange(1, 9)):
            place = rng.randrange(len(words))
            words[place : place + rng.choice([0, 1, 1, 2])] = [rng.choice(WORDS)] * rng.choice([0, 1, 1])
        copies.append(words[: rng.choice([200, 200, 200, 105, 90])])
    sets = [set(zip(*(words[k:] for k in range(3)))) for words in copies]
    component = list(range(len(sets)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if 100 * len(a & b) >= 85 * len(a | b):
                low, high = sorted((component[i], component[j]))
                component = [low if c == high else c for c in component]
    signatures, confirmed, tested = near_dedup._signatures, near_dedup._confirmed, []
    one_bucket = F.array(F.lit(1).cast("long"))
    monkeypatch.setattr(near_dedup, "_signatures", lambda *a: signatures(*a).withColumn("bands", one_bucket))
    monkeypatch.setattr(near_dedup, "_confirmed", lambda pairs, *a: tested.append(pairs.count()) or confirmed(pairs, *a))
    docs = spark.createDataFrame([(i, " ".join(words)) for i, words in enumerate(copies)], "doc_id int, text string")
    got = near_dedup.near_duplicates(docs, size=3, percent=85).orderBy("doc_id").collect()
    assert [r.component_id for r in got] == component
    assert len(set(component)) > 100 and sum(tested) < 5000


def test_nearest_examples_are_exact():
    rng = np.random.default_rng(4)
    idf = rng.uniform(1, 5, 2000)
    spread = 1 / np.arange(1, 2001)
    vectors = []
    for _ in range(900):
        terms = np.sort(rng.choice(2000, 30, replace=False, p=spread / spread.sum()))
        vectors.append((terms, toxicity.tf_idf(terms, rng.integers(1, 5, 30), idf)))
    dense = np.zeros((900, 2000))
    for row, (terms, weights) in zip(dense, vectors):
        row[terms] = weights
    index = toxicity.Examples(list(range(800)), np.zeros(800, int), vectors[:800], 2000)
    for query, row in zip(vectors[800:], dense[800:]):
        places, cosines = index.nearest(*query, 15)
        assert np.allclose(cosines, np.sort(dense[:800] @ row)[::-1][:15], atol=1e-5)
        assert np.allclose(dense[[index.ids[p] for p in places]] @ row, cosines, atol=1e-5)


def test_every_shared_term_gives_neighbours(spark):
    docs = spark.createDataFrame([(1, "one two"), (2, "two three"), (3, "four"), (4, None)], "doc_id int, text string")
    labels = spark.createDataFrame([(1, 1), (3, 0)], "doc_id int, toxic int")
    got = {r.doc_id: [n.id for n in r.neighbours] for r in toxicity.score_toxicity(docs, labels).collect()}
    assert got == {1: [], 2: [1], 3: [], 4: []}


def test_toxic_words_are_learned(spark):
    rng = random.Random(1)
    rows = []
    for i in range(600):
        toxic = int(i % 5 == 0)
        words = [rng.choice(WORDS) for _ in range(40)] + ["nastyword", "vileword"] * toxic
        rows.append((i, " ".join(words), toxic))
    docs = spark.createDataFrame(rows, "doc_id int, text string, toxic int")
    got = toxicity.score_toxicity(docs.drop("toxic"), docs.where("doc_id < 400").select("doc_id", "toxic"))
    judged = got.where("doc_id >= 400").join(docs, "doc_id").select((F.col("score") >= 0.5).cast("int") == F.col("toxic"))
    assert [r[0] for r in judged.collect()] == [True] * 200


def test_fingerprint_likeness_follows_jaccard(spark):
    rng = random.Random(8)
    rows, expected = [], []
    for i in range(60):
        words = [rng.choice(WORDS) for _ in range(300)]
        cut = 5 * i
        other = words[:cut] + [f"x{rng.randrange(400)}" for _ in range(300 - cut)]
        rows.append((i, " ".join(words), " ".join(other)))
        expected.append(cut / (600 - cut))
    pairs = spark.createDataFrame(rows, "id int, a string, b string")
    parts = pairs.select("id", F.posexplode(F.array("a", "b")).alias("part", "text"))
    prints = fingerprints.fingerprints(parts, {"a": (0,), "b": (1,)})
    got = [r[0] for r in prints.orderBy("id").select(fingerprints.likeness(F.col("a"), F.col("b"))).collect()]
    assert np.abs(np.array(got) - expected).mean() < 0.06


def test_lines_of_many_sites_go(spark):
    shared, rare = "read our terms", "only here and there"
    rows = [(i, f"own line {i}\n{shared}\n\n{rare if i < 9 else 'x'}", f"site{i}") for i in range(12)]
    docs = spark.createDataFrame(rows, "doc_id int, text string, source string")
    got = {r.doc_id: r.text for r in line_dedup.remove_shared_lines(docs, min_sites=9).collect()}
    assert got == {i: f"own line {i}\n" + ("" if i < 9 else "\nx") for i in range(12)}


def test_bins_hold_no_conflicts():
    rng = np.random.default_rng(3)
    sizes = rng.integers(0, 101, 3000)
    source, cluster = rng.integers(0, 90, 3000), rng.integers(0, 1500, 3000)
    source[:1000] = 0
    bins = packing.best_fit(sizes, 100, source, cluster)
    assert np.bincount(bins, sizes).max() <= 100
    for key in (source, cluster):
        assert len(set(zip(bins.tolist(), key.tolist()))) == 3000


def test_packing_keeps_missing_and_repeated_ids(spark):
    rows = [(None, "no id", "a"), (1, "first", "b"), (1, "second", "c"), (2, "other", "d")]
    packed = corpus_pipeline.pack(spark, spark.createDataFrame(rows, "doc_id int, text string, source string"), "")
    assert sorted((r.doc_id or 0, r.text) for r in packed.collect()) == [(0, "no id"), (1, "first"), (1, "second"), (2, "other")]


def test_secrets_are_told_from_look_alikes(spark):
    """The credentials are made up for this test."""
    rng = random.Random(6)
    rows = []
    for i in range(300):
        value = "".join(rng.choice("0123456789abcdef") for _ in range(40))
        kind = i % 3
        text = [f'set token = "{value}" now', f"see docs/example/page{i}/index.html there", f"card {rng.randrange(10**15, 10**16)} paid"][kind]
        rows.append((i, f"At first {text}.", kind))
    docs = spark.createDataFrame(rows, "doc_id int, text string, kind int")
    got = secrets.redact_secrets(docs).collect()
    assert all(("[secret]" in r.text) == (r.kind == 0) for r in got)
    assert got[0].text.startswith("At first ")


def test_rare_secrets_are_among_the_examples(spark, monkeypatch):
    """The credentials are made up for this test."""
    monkeypatch.setattr(secrets, "MAX_EXAMPLES", 10)
    rng = random.Random(9)
    rows = [(i, f"see docs/example/page{i}/index.html there") for i in range(1000)]
    for i in range(0, 1000, 200):
        rows[i] = (i, f'set token = "{rng.randbytes(20).hex()}" now')
    docs = spark.createDataFrame(rows, "doc_id int, text string")
    got = secrets.scan_secrets(docs).where("is_secret").orderBy("doc_id").collect()
    assert [r.doc_id for r in got] == [0, 200, 400, 600, 800]


def test_short_assigned_values_are_secrets(spark):
    """The credentials are made up for this test."""
    rows = [(i, f"see docs/example/page{i}/index.html there") for i in range(100)]
    rows += [(100 + i, f'DB1_SERVICE_PASSWORD = "Tr0ub4dor&{i}" is set, Tr0ub4dor') for i in range(50)]
    rows += [(150 + i, 'a password="a!$" is a bad one') for i in range(50)]
    got = {r.doc_id: r.text for r in secrets.redact_secrets(spark.createDataFrame(rows, "doc_id int, text string")).collect()}
    expected = dict(rows[:100]) | {100 + i: 'DB1_SERVICE_PASSWORD = "[secret]" is set, Tr0ub4dor' for i in range(50)}
    assert got == expected | {150 + i: 'a password="[secret]" is a bad one' for i in range(50)}
