"""Stored tables, publishing over tables and the scheduled refresh. All rows are made up for the test."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from segwise.config import SCORE_COLUMNS
from segwise.operators.models import add_months
from segwise.plans import jobs
from segwise.plans.refresh import refresh_dashboard
from segwise.sources.sinks import TargetLayoutError, TargetMissingError, publish_overwrite
from segwise.sources.stored_table import StoredTable, upsert
from segwise.sources.tables import read_table


def content(spark, table):
    rows = table.read(spark)
    return None if rows is None else sorted(tuple(r) for r in rows.collect())


def test_stored_table_rewrites_touched_parts_only(spark, tmp_path):
    table = StoredTable(f"{tmp_path}/t", ("k",), parts=16)
    assert content(spark, table) is None
    table.replace(spark.createDataFrame([(i, "a") for i in range(40)], "k int, v string"))
    batch = spark.createDataFrame([(3, "b"), (99, "b")], "k int, v string")
    for _ in range(2):  # applying a batch again changes nothing
        StoredTable(f"{tmp_path}/t", ("k",), parts=5).merge(batch, lambda old, new: upsert(old, new, ["k"]))
        assert content(spark, table) == [(i, "b" if i in (3, 99) else "a") for i in [*range(40), 99]]
    copies = sorted(p for p in (tmp_path / "t").iterdir())
    assert len(list(copies[0].glob("_part=*"))) > len(list(copies[1].glob("_part=*"))) in (1, 2)

    table.merge(batch.limit(0), lambda old, new: new)
    with pytest.raises(Exception, match="broken"):
        table.merge(batch, lambda old, new: new.withColumn("v", F.raise_error(F.lit("broken")).cast("string")))
    assert len(content(spark, table)) == 41
    table.replace(table.read(spark).where("k < 2"))
    assert content(spark, table) == [(0, "a"), (1, "a")]


def test_publish_over_a_table(spark, tmp_path):
    new = spark.createDataFrame([("a@x", 1)], "email string, `n, of 甲` int")
    spark.createDataFrame([("old@x", 7)], "email string, was int").write.parquet(f"{tmp_path}/old")
    spark.sql(f"CREATE TABLE test_table (email string, was int) USING parquet LOCATION '{tmp_path}/old'")
    try:
        for stamp in ("2024-07-01 08:00:00", "2024-07-02 08:00:00"):
            publish_overwrite(new, "test_table", updated_at=stamp)
            assert [r.asDict() for r in spark.table("test_table").collect()] == [
                {"email": "a@x", "was": None, "n, of 甲": 1, "updated_at": stamp}
            ]
        for bad in (new.withColumn("was", F.lit("text")), new.withColumn("email", F.raise_error(F.lit("broken")).cast("string"))):
            with pytest.raises((TargetLayoutError, Exception)):
                publish_overwrite(bad, "test_table")
            assert spark.table("test_table").select("email", "updated_at").collect() == [("a@x", "2024-07-02 08:00:00")]
    finally:
        spark.sql("DROP TABLE test_table")


def test_refresh_takes_in_what_is_new(spark, sf001, tmp_path):
    landing, store = f"{tmp_path}/landing", f"{tmp_path}/store"

    def land(folder, name):
        read_table(spark, sf001, name).write.mode("append").parquet(f"{landing}/{folder}")

    def values(scores):
        rows = scores.select("email", F.coalesce("name", F.lit("")), *SCORE_COLUMNS[2:5], *SCORE_COLUMNS[6:]).collect()
        return sorted(map(tuple, rows), key=lambda r: r[0])

    land("online", "signup_rows")
    land("onsite", "walkin_rows")
    with pytest.raises(TargetMissingError):
        refresh_dashboard(spark, landing, store, "absent_dashboard")
    assert not (tmp_path / "store").exists()
    spark.range(1).select(F.lit("old@x").alias("email")).write.parquet(f"{tmp_path}/old")
    spark.sql(f"CREATE OR REPLACE VIEW refreshed AS SELECT * FROM parquet.`{tmp_path}/old`")

    first = refresh_dashboard(spark, landing, store, "refreshed", updated_at="1")
    assert {r.updated_at for r in first.collect()} == {"1"}
    land("online", "row_edits")
    second = refresh_dashboard(spark, landing, store, "refreshed", updated_at="2")
    edited = jobs.segment_after_edits(spark, sf001)
    assert values(second) == values(edited)
    before = second.drop("updated_at").collect()
    third = refresh_dashboard(spark, landing, store, "refreshed", updated_at="3")
    assert sorted(map(str, third.drop("updated_at").collect())) == sorted(map(str, before))
    assert {r.updated_at for r in third.collect()} == {"3"}
    money = {r.email: f"'{r.monetary:.2f}" for r in edited.collect()}
    assert {r.email: r.monetary for r in third.collect()} == money
    assert "r1_boundary" in third.columns and set(third.columns) > {r.source for r in jobs.list_sources(spark, sf001).collect()}


def test_later_runs_find_rows_and_scores(spark, sf001, tmp_path):
    rows, scores = StoredTable(f"{tmp_path}/rows", ("sheet", "row_num")), StoredTable(f"{tmp_path}/scores", ("email",))
    scores.replace(spark.createDataFrame([("gone@x",)], "email string"))
    for _ in range(2):
        merged = jobs.merge_sheet_edits(spark, sf001, rows.path)
        assert sorted(map(str, merged.collect())) == sorted(map(str, jobs.merge_sheet_edits(spark, sf001).collect()))
    after = jobs.segment_after_edits(spark, sf001, store=scores.path)
    assert content(spark, scores) == sorted(map(tuple, after.collect()))


def test_months_end_on_the_last_day():
    assert add_months(dt.date(2026, 7, 31), -1) == dt.date(2026, 6, 30)
    assert add_months(dt.date(2024, 1, 30), 1) == dt.date(2024, 2, 29)
    assert add_months(dt.date(2024, 12, 5), -12) == dt.date(2023, 12, 5)
