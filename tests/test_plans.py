"""Physical plans: shuffles, pushed filters and no Python in the hot path."""

import contextlib
import io

import datetime as dt

from segwise.operators.metrics import customer_metrics
from segwise.plans import jobs
from segwise.plans.common import orders_for_scoring
from tests.conftest import data_root


def plan_text(df):
    """The formatted physical plan, as ``explain`` prints it."""
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_customer_metrics_is_one_shuffle_with_pushed_filter(spark):
    # Earlier jobs may have cached this very plan; look at it uncached.
    spark.catalog.clearCache()
    df = customer_metrics(orders_for_scoring(spark, f"{data_root()}/sf0.001"), dt.date(2026, 7, 1))
    text = plan_text(df)
    assert text.count("Exchange (") == 1
    assert "EqualTo(pay_status,已付款)" in text and "Not(EqualTo(email,))" in text
    schemas = [line for line in text.splitlines() if line.startswith("ReadSchema")]
    assert schemas and all("note" not in line and "ticket" not in line for line in schemas)


def test_no_python_evaluation_in_jobs(spark):
    d = f"{data_root()}/sf0.001"
    for job in (jobs.load_orders, jobs.dashboard_export, jobs.order_gaps, jobs.cohort_retention,
                jobs.source_overlap, jobs.merge_sheet_edits, jobs.segment_history):
        text = plan_text(job(spark, d))
        assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text and "PythonUDF" not in text


def test_top_per_group_limits_map_side(spark):
    text = plan_text(jobs.top_customers_per_source(spark, f"{data_root()}/sf0.001"))
    assert "WindowGroupLimit" in text and "Partial" in text


def test_recommendations_shuffle_no_sets_of_works(spark):
    text = plan_text(jobs.next_source_recommendation(spark, f"{data_root()}/sf0.001"))
    assert "hashpartitioning(email" in text and "hashpartitioning(joined" not in text


def test_history_shuffles_no_row_per_customer_and_refresh(spark):
    text = plan_text(jobs.segment_history(spark, f"{data_root()}/sf0.001", refreshes=2))
    assert "hashpartitioning" not in text
