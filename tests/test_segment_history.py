"""Segment history in one pass equals scoring each refresh separately."""

import datetime as dt

from pyspark.sql import functions as F

from segwise.operators import edits as edit_ops
from segwise.operators import orders as order_ops
from segwise.operators.models import add_months
from segwise.plans import jobs
from segwise.plans.common import fitted_segmentation
from segwise.sources.tables import LOAD_COLUMNS, read_table, select_load_columns
from tests.conftest import data_root


def test_history_matches_each_refresh_scored_alone(spark):
    d = f"{data_root()}/sf0.001"
    as_of = dt.date(2026, 7, 1)
    dates = [add_months(as_of, -i) for i in range(2, -1, -1)]
    rows = jobs.segment_history(spark, d, as_of, refreshes=3).collect()
    got = {}
    for r in rows:
        start = dates.index(r.valid_from)
        stop = dates.index(r.valid_to) if r.valid_to else len(dates)
        assert start < stop
        for i in range(start, stop):
            assert (r.email, i) not in got
            got[(r.email, i)] = r.segment_code
    images = jobs.sheet_images(spark, d)
    onsite = select_load_columns(read_table(spark, d, "walkin_rows"), "walkin_rows", ("synced_at",))
    expected = {}
    for i, day in enumerate(dates):
        current = edit_ops.newest_images(images.where(F.col("synced_at") < F.lit(day)))
        raw = select_load_columns(current, "current").unionByName(
            onsite.where(F.col("synced_at") < F.lit(day)).select(*LOAD_COLUMNS, "phone"))
        scores, _ = fitted_segmentation(order_ops.scored_orders(order_ops.prepare_orders(raw)), day)
        expected.update({(r.email, i): r.segment_code for r in scores.select("email", "segment_code").collect()})
    assert got == expected
