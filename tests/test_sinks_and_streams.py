"""Publishing sinks and streaming jobs: overwrite rules, restarts, batch splits.

Rows are made up for the test and landed as files by the test itself.
"""

import datetime as dt
import os
import tempfile
import time

import pytest
from pyspark.sql import functions as F

from segwise.operators.edits import merge_sheet_edits
from segwise.sources.sinks import TargetMissingError, publish_overwrite, publish_snapshot
from segwise.streaming import jobs as stream_jobs
from segwise.sources.edited_table import EditedTable
from segwise.sources.stored_table import StoredTable, upsert

PAID, CARD, ONSITE = "已付款", "信用卡", "現場付款"
RAW_SCHEMA = ("sheet string, row_num bigint, email string, name string, phone string, order_time string, "
              "amount string, pay_status string, pay_method string, ticket string, note string, seat string, "
              "synced_at timestamp_ntz")


def raw_rows(n=60):
    rows = []
    base = dt.datetime(2024, 1, 1)
    for i in range(n):
        sync = base + dt.timedelta(days=i)
        order = sync - dt.timedelta(days=(20 if i % 9 == 0 else 1))
        rows.append((f"w{i % 4}", i + 2, f"C{i % 7}@x.test" if i % 5 else "", f"N{i}", "" if i % 3 else None,
                     order.strftime("%Y-%m-%d %H:%M:%S") if i % 11 else "unknown",
                     str(100 + i) if i % 13 else "n/a", PAID if i % 6 else "未付款", ONSITE if i % 4 == 0 else CARD,
                     None, None, None, sync))
    return rows


def land(spark, rows, folder, chunks):
    df = spark.createDataFrame(rows, RAW_SCHEMA)
    size = (len(rows) + chunks - 1) // chunks
    for i in range(chunks):
        part = rows[i * size:(i + 1) * size]
        if part:
            spark.createDataFrame(part, RAW_SCHEMA).coalesce(1).write.mode("append").parquet(folder)
            time.sleep(0.02)
    return df


def batch_measures(spark, rows):
    from segwise.operators.orders import prepare_orders, scored_orders

    df = spark.createDataFrame(rows, RAW_SCHEMA)
    orders = scored_orders(prepare_orders(df, keep=("synced_at",)))
    return {r.email: (r.times, r.frequency, float(r.monetary), r.last_synced_at) for r in orders.groupBy("email").agg(
        F.count(F.lit(1)).alias("times"), F.count_distinct("source").alias("frequency"),
        F.sum("amount").alias("monetary"), F.max("synced_at").alias("last_synced_at")).collect()}


def stream_measures(df):
    return {r.email: (r.times, r.frequency, r.monetary, r.last_synced_at) for r in df.collect()}


@pytest.mark.parametrize("chunks,per_batch", [(1, 1), (5, 1), (6, 4)])
def test_measures_do_not_depend_on_batches(spark, chunks, per_batch):
    run = tempfile.mkdtemp(prefix="segwise-stream-")
    rows = raw_rows()
    land(spark, rows, f"{run}/landing", chunks)
    got = stream_jobs.stream_customer_measures(spark, f"{run}/landing", f"{run}/store", f"{run}/ckpt",
                                               files_per_batch=per_batch)
    assert stream_measures(got) == batch_measures(spark, rows)


def test_restart_neither_loses_nor_repeats(spark):
    run = tempfile.mkdtemp(prefix="segwise-stream-")
    rows = raw_rows()
    first, second = rows[:30], rows[30:]
    land(spark, first, f"{run}/landing", 3)
    stream_jobs.stream_customer_measures(spark, f"{run}/landing", f"{run}/store", f"{run}/ckpt")
    # A restart with nothing new changes nothing.
    again = stream_jobs.stream_customer_measures(spark, f"{run}/landing", f"{run}/store", f"{run}/ckpt")
    assert stream_measures(again) == batch_measures(spark, first)
    land(spark, second, f"{run}/landing", 2)
    final = stream_jobs.stream_customer_measures(spark, f"{run}/landing", f"{run}/store", f"{run}/ckpt")
    assert stream_measures(final) == batch_measures(spark, rows)


def test_first_orders_emitted_once(spark):
    run = tempfile.mkdtemp(prefix="segwise-stream-")
    rows = raw_rows()
    land(spark, rows[:25], f"{run}/landing", 2)
    stream_jobs.stream_first_orders(spark, f"{run}/landing", f"{run}/store", f"{run}/ckpt")
    land(spark, rows[25:], f"{run}/landing", 3)
    out = stream_jobs.stream_first_orders(spark, f"{run}/landing", f"{run}/store", f"{run}/ckpt")
    emails = [r.email for r in out.collect()]
    assert len(emails) == len(set(emails))
    from segwise.operators.orders import prepare_orders

    valid = prepare_orders(spark.createDataFrame(rows, RAW_SCHEMA), keep=("synced_at",))
    expected = {r.email: (r.f.synced_at, r.f.source, r.f.source_row) for r in valid.groupBy("email").agg(
        F.min(F.struct("synced_at", "source", "source_row")).alias("f")).collect()}
    assert {r.email: (r.synced_at, r.source, r.source_row) for r in out.collect()} == expected


def test_apply_edits_idempotent(spark):
    run = tempfile.mkdtemp(prefix="segwise-stream-")
    base_rows = [("w1", 2, "a@x", "A", "", "2024-01-01 10:00:00", "100", PAID, CARD, "t", "", dt.datetime(2024, 1, 1)),
                 ("w1", 3, "b@x", "B", "", "2024-01-02 10:00:00", "200", PAID, CARD, "t", "", dt.datetime(2024, 1, 2))]
    schema = ("sheet string, row_num bigint, email string, name string, phone string, order_time string, amount string, "
              "pay_status string, pay_method string, ticket string, note string, synced_at timestamp_ntz")
    edits = [("w1", 2, "a@x", "A", "", "2024-01-01 10:00:00", "100", "已退款", CARD, "t", "", dt.datetime(2024, 2, 1)),
             ("w1", 2, "a@x", "A", "", "2024-01-01 10:00:00", "100", "已付款", CARD, "t", "", dt.datetime(2024, 1, 15)),
             ("w1", 9, "c@x", "C", "", "2024-01-03 10:00:00", "300", PAID, CARD, "t", "", dt.datetime(2024, 3, 1))]
    base = spark.createDataFrame(base_rows + base_rows[:1], schema)
    for i, e in enumerate(edits + edits[:1]):
        spark.createDataFrame([e], schema).write.mode("append").parquet(f"{run}/landing")
        time.sleep(0.02)
    out = stream_jobs.stream_apply_edits(spark, base, f"{run}/landing", f"{run}/store", f"{run}/ckpt", files_per_batch=1)
    got = {(r.sheet, r.row_num): (r.pay_status, r.synced_at) for r in out.collect()}
    assert got == {
        ("w1", 2): ("已退款", dt.datetime(2024, 2, 1)),
        ("w1", 3): (PAID, dt.datetime(2024, 1, 2)),
        ("w1", 9): (PAID, dt.datetime(2024, 3, 1)),
    }


def test_edits_rewrite_the_stored_rows_once(spark, tmp_path):
    schema = "sheet string, row_num int, pay_status string, synced_at timestamp_ntz"

    def images(status, day, rows):
        return spark.createDataFrame([("w", i, status, dt.datetime(2024, 1, day)) for i in rows], schema)

    table = EditedTable(f"{tmp_path}/rows")
    assert table.read(spark) is None and table.fold(spark) is None
    arrived = [images("a", 1, range(20)), images("b", 2, range(5)), images("z", 2, range(3)), images("c", 3, [1, 30])]
    for number, batch in enumerate(arrived):
        table.add(batch, number)
    expected = {i: "a" for i in range(20)} | {i: "b" for i in range(5)} | {1: "c", 30: "c"}
    assert {r.row_num: r.pay_status for r in table.read(spark).collect()} == expected
    assert spark.read.parquet(f"{tmp_path}/rows/*/*").count() == 20 + 5 + 3 + 2
    for _ in range(2):
        assert {r.row_num: r.pay_status for r in table.fold(spark).collect()} == expected
        assert spark.read.parquet(f"{tmp_path}/rows/*/*").count() == 30 + 21
    table.add(arrived[2], 2)  # a batch that was applied before it is repeated
    assert {r.row_num: r.pay_status for r in table.fold(spark).collect()} == expected


def test_edits_go_on_from_rows_dealt_by_key(spark, tmp_path):
    schema = "sheet string, row_num int, pay_status string, synced_at timestamp_ntz"
    old = spark.createDataFrame([("w", i, "a", dt.datetime(2024, 1, 1)) for i in range(9)], schema)
    StoredTable(f"{tmp_path}/rows", ("sheet", "row_num")).replace(old)
    table = EditedTable(f"{tmp_path}/rows")
    table.add(spark.createDataFrame([("w", 2, "b", dt.datetime(2024, 1, 2))], schema), 5)
    for rows in (table.read(spark), table.fold(spark)):
        assert {r.row_num: r.pay_status for r in rows.collect()} == {i: "b" if i == 2 else "a" for i in range(9)}


def test_publish_replaces_what_readers_of_the_target_see(spark, tmp_path):
    new = spark.createDataFrame([("a@x", 1)], "email string, `n, of 甲` int")
    with pytest.raises(TargetMissingError):
        publish_overwrite(new, "absent_dashboard", f"{tmp_path}/absent")
    assert not os.path.exists(f"{tmp_path}/absent")
    spark.createDataFrame([("old@x",), ("old2@x",)], "email string").write.parquet(f"{tmp_path}/old")
    spark.sql(f"CREATE OR REPLACE VIEW test_dashboard AS SELECT * FROM parquet.`{tmp_path}/old`")
    for stamp in ("2024-07-01 08:00:00", "2024-07-02 08:00:00"):
        publish_overwrite(new, "test_dashboard", updated_at=stamp)
        assert [tuple(r) for r in spark.table("test_dashboard").collect()] == [("a@x", 1, stamp)]


def test_publish_snapshot_refuses_existing_name(spark):
    base = tempfile.mkdtemp(prefix="segwise-snap-")
    df = spark.createDataFrame([("a@x", "1")], "email string, n string")
    at = dt.datetime(2024, 7, 1, 8, 0, 0)
    publish_snapshot(df, base, "segments", at)
    assert os.path.isdir(f"{base}/segments_20240701_080000")
    with pytest.raises(Exception):
        publish_snapshot(df, base, "segments", at)


def test_merging_a_batch_again_changes_nothing(spark):
    stored = spark.createDataFrame([("a", 1), (None, 2)], "k string, v int")
    batch = spark.createDataFrame([("a", 5), (None, None), ("c", 3)], "k string, v int")
    once = upsert(stored, batch, ["k"])
    assert {tuple(r) for r in once.collect()} == {("a", 5), (None, None), ("c", 3)}
    assert sorted(map(str, upsert(once, batch, ["k"]).collect())) == sorted(map(str, once.collect()))


def test_equal_sync_time_keeps_the_stored_row(spark):
    schema = "sheet string, row_num int, pay_status string, synced_at timestamp_ntz"
    at = dt.datetime(2024, 1, 1)
    stored, edit = (spark.createDataFrame([("w", 2, status, at)], schema) for status in ("a", "z"))
    assert [r.pay_status for r in merge_sheet_edits(stored, edit).collect()] == ["a"]
    assert [r.pay_status for r in merge_sheet_edits(edit, stored).collect()] == ["z"]
