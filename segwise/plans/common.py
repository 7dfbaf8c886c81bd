"""Building blocks shared by the jobs: reading, loading and scoring once."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from segwise.config import DEFAULT_AS_OF, DEFAULT_RULES, SCORE_COLUMNS, SheetRules
from segwise.operators.metrics import customer_metrics, metrics_with_quality
from segwise.operators.orders import prepare_orders, scored_orders
from segwise.operators.scoring import FittedEdges, fit_edges, score_customers
from segwise.operators.reports import quality_summary
from segwise.session import run_folder, write_table
from segwise.sources.tables import raw_sheet_rows


def valid_orders(spark: SparkSession, tables_dir: str, rules: SheetRules = DEFAULT_RULES) -> DataFrame:
    """Valid paid orders of the online and on-site sheets (null amounts kept)."""
    return prepare_orders(raw_sheet_rows(spark, tables_dir), rules)


def orders_for_scoring(spark: SparkSession, tables_dir: str, rules: SheetRules = DEFAULT_RULES) -> DataFrame:
    """Valid orders whose amount parsed."""
    return scored_orders(valid_orders(spark, tables_dir, rules))


def segmentation_run(
    orders: DataFrame,
    as_of: dt.date = DEFAULT_AS_OF,
    rules: SheetRules = DEFAULT_RULES,
    extra_aggs: dict | None = None,
) -> tuple[DataFrame, FittedEdges, DataFrame]:
    """Score the customers of ``orders`` (scored orders) as of a date.

    The per-customer metrics are stored in a new run folder: edge fitting
    reads them twice and scoring once more, and each read starts from one row
    per customer instead of the orders. Nothing stays cached, so the next run
    sees the tables as they are then.
    """
    metrics = stored(customer_metrics(orders, as_of, extra_aggs), "customer_metrics")
    edges = fit_edges(metrics, rules)
    keep = tuple((extra_aggs or {}).keys())
    return score_customers(metrics, edges, keep), edges, metrics


def fitted_segmentation(
    orders: DataFrame,
    as_of: dt.date = DEFAULT_AS_OF,
    rules: SheetRules = DEFAULT_RULES,
    extra_aggs: dict | None = None,
) -> tuple[DataFrame, FittedEdges]:
    """Scores and edges."""
    scores, edges, _ = segmentation_run(orders, as_of, rules, extra_aggs)
    return scores, edges


def stored_segmentation(orders: DataFrame, job: str, as_of: dt.date = DEFAULT_AS_OF,
                        rules: SheetRules = DEFAULT_RULES) -> DataFrame:
    """Score valid ``orders``, store the scores and the run's quality counts.

    The score table and a one-row report (bad amounts, undated orders,
    customers without R, customers, customers with a phone) are written to a
    new run folder; the scores are returned read back.
    """
    folder = run_folder(orders.sparkSession, job)
    # One pass over the orders gives both the measures and the run's order counts.
    counted = stored(metrics_with_quality(orders, as_of), "customer_metrics")
    metrics = counted.where(F.col("times") > 0).drop("bad_amounts", "undated_orders")
    scores = score_customers(metrics, fit_edges(metrics, rules))
    written = write_table(scores.select(*SCORE_COLUMNS), f"{folder}/scores")
    order_counts = counted.agg(
        F.sum("bad_amounts").alias("bad_amounts"), F.sum("undated_orders").alias("undated_orders")
    )
    write_table(quality_summary(order_counts, written), f"{folder}/report")
    return written


def stored(df: DataFrame, job: str) -> DataFrame:
    """``df`` written to a new run folder and read back."""
    return write_table(df, run_folder(df.sparkSession, job))
