"""The whole pipeline over a few made-up documents, with repeated and missing ids, nulls and an empty table."""

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def run(spark, folder, texts):
    rows = [(i, t, "en", f"s{k}", len(t or "")) for k, (i, t) in enumerate(texts)]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(1, 0, 0)], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return sorted((r.doc_id is not None, r.doc_id, r.text) for r in corpus_pipeline.run(spark, folder).collect())


def test_texts_of_repeated_ids_are_kept(spark, tmp_path):
    first, second = (" ".join(f"{word}{i}" for i in range(40)) for word in ("river", "mountain"))
    texts = [(1, first), (2, first), (2, second), (None, second.replace("mountain", "valley")), (3, None), (4, "")]
    got = run(spark, f"{tmp_path}/some", texts)
    kept = [text for _, _, text in got if text]
    assert sorted(kept) == sorted({first, second, second.replace("mountain", "valley")})
    assert run(spark, f"{tmp_path}/none", []) == []
