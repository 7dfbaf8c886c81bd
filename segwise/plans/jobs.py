"""One function per job. Each takes the session and the folder holding the
stored tables (``works``, ``signup_rows``, ``walkin_rows``, ``row_edits``)
and returns its result as a DataFrame.

Jobs whose result is a stored table (valid orders, customer scores, merged
sheet rows, quarantined rows) write it to a new folder under the session's
checkpoint folder and return it read back.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from segwise.config import DEFAULT_AS_OF, DEFAULT_RULES, ORDER_COLUMNS, SheetRules
from segwise.functions.cleaning import clean_source_label, is_placeholder_name, parse_order_time
from segwise.operators import analysis as analysis_ops
from segwise.operators import catalog as catalog_ops
from segwise.operators import edits as edit_ops
from segwise.operators import export as export_ops
from segwise.operators import history as history_ops
from segwise.operators import identities as identity_ops
from segwise.operators import metrics as metrics_ops
from segwise.operators import models as model_ops
from segwise.operators import orders as order_ops
from segwise.operators import reports as report_ops
from segwise.operators.models import add_months
from segwise.operators.quantiles import QUARTILES, exact_quantiles, sketch_quantiles
from segwise.operators.scoring import (
    edges_frame,
    fit_edges,
    fit_edges_approx,
    fit_edges_by,
    score_customers,
    score_customers_by,
)
from segwise.plans.common import (
    fitted_segmentation,
    orders_for_scoring,
    stored,
    stored_segmentation,
    valid_orders,
)
from segwise.session import run_folder, save_result, write_table
from segwise.sources import sinks
from segwise.sources.sheets import NoSourceLoadedError, read_sheets
from segwise.sources.stored_table import StoredTable
from segwise.sources.tables import (
    LOAD_COLUMNS,
    RAW_COLUMNS,
    online_rows,
    raw_sheet_rows,
    read_table,
    select_load_columns,
)
from segwise.sources.tables import union_sources as union_frames


# ---------------------------------------------------------------- loading


def union_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Online and on-site raw rows as one table, aligned by column name, every row kept."""
    signup = read_table(spark, tables_dir, "signup_rows")
    walkin = read_table(spark, tables_dir, "walkin_rows")
    return union_frames([signup, walkin], RAW_COLUMNS)


def load_orders(spark: SparkSession, tables_dir: str, rules: SheetRules = DEFAULT_RULES) -> DataFrame:
    """Typed valid paid orders, written as a table beside a per-source load report.

    The needed columns are checked from the schemas before any row is read.
    """
    raw = raw_sheet_rows(spark, tables_dir)
    folder = run_folder(spark, "load_orders")
    orders = write_table(order_ops.prepare_orders(raw, rules), f"{folder}/orders")
    report = raw.groupBy(clean_source_label("sheet").alias("source")).agg(
        F.count(F.lit(1)).alias("rows_read"),
        F.count_if(order_ops.valid_order(rules)).alias("rows_kept"),
    )
    write_table(report, f"{folder}/report")
    return orders.select(*ORDER_COLUMNS)


def quarantine_rejected_rows(spark: SparkSession, tables_dir: str, rules: SheetRules = DEFAULT_RULES) -> DataFrame:
    """Every raw row loading drops, with the first rule it fails, written to a quarantine table."""
    rejected = order_ops.rejected_rows(raw_sheet_rows(spark, tables_dir), rules)
    return save_result(rejected, "quarantine")


def parse_audit(spark: SparkSession, tables_dir: str, rules: SheetRules = DEFAULT_RULES) -> DataFrame:
    """Per source: raw rows and cells failing each cleaning rule."""
    return order_ops.parse_audit(raw_sheet_rows(spark, tables_dir), rules)


def sheet_time_formats(spark: SparkSession, tables_dir: str, rules: SheetRules = DEFAULT_RULES) -> DataFrame:
    """Per source: order times in the a.m./p.m. layout that loading leaves null."""
    return order_ops.sheet_time_formats(raw_sheet_rows(spark, tables_dir), rules)


# ---------------------------------------------------------------- customers


def customer_metrics(spark: SparkSession, tables_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Per-customer measures and profile before scoring."""
    return metrics_ops.customer_metrics(orders_for_scoring(spark, tables_dir), as_of)


def segmentation(spark: SparkSession, tables_dir: str, as_of: dt.date = DEFAULT_AS_OF, rules: SheetRules = DEFAULT_RULES):
    """Customer scores and the edges they were fitted with."""
    return fitted_segmentation(orders_for_scoring(spark, tables_dir, rules), as_of, rules)


def segment_customers(spark: SparkSession, tables_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Score every customer on R, F, M, T, A and build the segment code.

    Writes the score table and returns it read back.
    """
    return stored_segmentation(valid_orders(spark, tables_dir), "segment_customers", as_of)


def fitted_edges(spark: SparkSession, tables_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """The bin edges a scoring run uses, one row per (measure, position)."""
    _, edges = segmentation(spark, tables_dir, as_of)
    return edges_frame(spark, edges)


def quantile_edges(spark: SparkSession, tables_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Exact quartiles of each customer measure, before de-duplication or fallbacks."""
    metrics = stored(customer_metrics(spark, tables_dir, as_of), "customer_metrics")
    cols = ["recency", "monetary", "times", "average"]
    qs = exact_quantiles(metrics, cols, QUARTILES)
    rows = [(c, p, qs[c].values[i]) for c in cols for i, p in enumerate(QUARTILES)]
    return spark.createDataFrame(rows, "measure string, p double, value double")


def customer_identity_merge(spark: SparkSession, tables_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Score people instead of emails: those that share a phone count as one customer.

    Writes the mapping of every email to its customer and the customers'
    scores to a new run folder; returns the scores.
    """
    folder = run_folder(spark, "customer_identity_merge")
    orders = valid_orders(spark, tables_dir)
    identities = write_table(identity_ops.customer_identities(orders), f"{folder}/identities")
    metrics = identity_ops.identity_metrics(order_ops.scored_orders(orders), identities, as_of)
    metrics = write_table(metrics, f"{folder}/measures")
    scores = score_customers(metrics, fit_edges(metrics), keep=["emails"]).withColumnRenamed("email", "customer_id")
    columns = [c for c in scores.columns if c not in ("customer_id", "emails")]
    return write_table(scores.select("customer_id", "emails", *columns), f"{folder}/scores")


def segment_sheet_files(spark: SparkSession, sheets: Mapping[str, str], fmt: str = "csv", as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Score every customer straight from exported sheet files.

    ``sheets`` maps each sheet's label to its file, folder or file pattern.
    Empty and unreadable sheets are skipped; a report of all sheets, with the
    rows loaded, is written beside the scores. Fails when no sheet loads.
    """
    rows, report = read_sheets(spark, sheets, fmt)
    write_table(report, f"{run_folder(spark, 'segment_sheet_files')}/sheets")
    if rows is None:
        raise NoSourceLoadedError("no sheet could be loaded")
    orders = order_ops.prepare_orders(select_load_columns(rows, "the sheet files"))
    return stored_segmentation(orders, "segment_sheet_files", as_of)


def segment_outcomes(spark: SparkSession, tables_dir: str, scored_on: dt.date = dt.date(2025, 7, 1), until: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """How many customers of each score a year ago bought again since, and for how much.

    Scores are fitted on orders dated before ``scored_on`` only; the outcome
    is what the same customers ordered from then to before ``until``.
    """
    dated = _dated(spark, tables_dir)
    scores, _ = fitted_segmentation(dated.where(F.col("order_time") < F.lit(scored_on)), scored_on)
    later = dated.where((F.col("order_time") >= F.lit(scored_on)) & (F.col("order_time") < F.lit(until)))
    return report_ops.segment_outcomes(scores, later)


# ---------------------------------------------------------------- catalog


def clean_source_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean source label of every catalog sheet."""
    return catalog_ops.clean_source_labels(read_table(spark, tables_dir, "works"))


def validate_sheet_headers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Needed headers missing and headers repeated, per catalog sheet."""
    return catalog_ops.validate_sheet_headers(read_table(spark, tables_dir, "works"))


def source_label_collisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catalog labels that would collide as export columns."""
    return catalog_ops.source_label_collisions(read_table(spark, tables_dir, "works"))


def load_report(spark: SparkSession, tables_dir: str, rules: SheetRules = DEFAULT_RULES) -> DataFrame:
    """Per catalog sheet: raw rows read, valid orders kept, empty sheets flagged."""
    def counts(name: str, layout: str) -> DataFrame:
        rows = select_load_columns(read_table(spark, tables_dir, name), name)
        return rows.groupBy("sheet").agg(
            F.count(F.lit(1)).alias("raw_rows"),
            F.count_if(order_ops.valid_order(rules)).alias("valid_orders"),
        ).withColumn("layout", F.lit(layout))

    raw_counts = counts("signup_rows", "online").unionByName(counts("walkin_rows", "onsite"))
    return catalog_ops.load_report(read_table(spark, tables_dir, "works"), raw_counts)


def sheet_sync_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per catalog sheet: rows and edits received and the last sync time."""
    def per_sheet(name: str) -> DataFrame:
        return read_table(spark, tables_dir, name).select("sheet", "synced_at")

    rows = per_sheet("signup_rows").unionByName(per_sheet("walkin_rows")).groupBy("sheet").agg(
        F.count(F.lit(1)).alias("rows"), F.max("synced_at").alias("last_row_sync")
    )
    edits = per_sheet("row_edits").groupBy("sheet").agg(
        F.count(F.lit(1)).alias("edits"), F.max("synced_at").alias("last_edit_sync")
    )
    return catalog_ops.sheet_sync_status(read_table(spark, tables_dir, "works"), rows, edits)


def work_kind_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders, customers and revenue per kind of work."""
    return catalog_ops.work_kind_summary(read_table(spark, tables_dir, "works"), orders_for_scoring(spark, tables_dir))


def onsite_to_online_conversion(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of customers first met on site who later ordered online."""
    dated = orders_for_scoring(spark, tables_dir).where(F.col("order_time").isNotNull())
    return catalog_ops.onsite_to_online_conversion(read_table(spark, tables_dir, "works"), dated)


def late_row_report(spark: SparkSession, tables_dir: str, rules: SheetRules = DEFAULT_RULES) -> DataFrame:
    """Per source: how late rows are synced after their order time."""
    raw = raw_sheet_rows(spark, tables_dir, extra=("synced_at",))
    timed = raw.select(
        clean_source_label("sheet").alias("source"),
        parse_order_time("order_time").alias("order_time"),
        F.col("synced_at").cast("timestamp_ntz").alias("synced_at"),
    ).where(F.col("order_time").isNotNull())
    return analysis_ops.late_row_report(timed, rules.late_after_seconds)


# ---------------------------------------------------------------- reports


def dataset_overview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders, customers and sources before and after dropping unusable amounts."""
    return report_ops.dataset_overview(valid_orders(spark, tables_dir))


def source_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid orders per source, largest first."""
    return report_ops.source_counts(valid_orders(spark, tables_dir))


def list_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sources that get an export column, in code-point order."""
    return report_ops.list_sources(orders_for_scoring(spark, tables_dir))


def participation_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct customer and source pairs."""
    return report_ops.participation_pairs(orders_for_scoring(spark, tables_dir))


def participation_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders per customer and source, long form."""
    return report_ops.participation_counts(orders_for_scoring(spark, tables_dir))


def source_labels(scored: DataFrame) -> list[str]:
    """Sources with scored orders, code-point order; bounded by the catalog."""
    rows = scored.select("source").distinct().orderBy("source").collect()
    return [r.source for r in rows]


def participation_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders per customer (rows) and source (columns), 0 when absent."""
    scored = orders_for_scoring(spark, tables_dir)
    return report_ops.participation_matrix(scored, source_labels(scored))


def latest_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest non-null name, phone, payment method and source per customer."""
    return metrics_ops.latest_profile(orders_for_scoring(spark, tables_dir))


def preferred_display_name(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Display name per customer, real names before placeholders."""
    return metrics_ops.preferred_display_name(orders_for_scoring(spark, tables_dir))


def placeholder_name_customers(spark: SparkSession, tables_dir: str, rules: SheetRules = DEFAULT_RULES) -> DataFrame:
    """Customers whose latest name is a placeholder although a real name exists."""
    names = orders_for_scoring(spark, tables_dir).groupBy("email").agg(
        metrics_ops.latest_non_null("name").alias("name"),
        metrics_ops.preferred_name_expr(rules).alias("display_name"),
    )
    return names.where(
        is_placeholder_name("name", rules.placeholder_token) & ~is_placeholder_name("display_name", rules.placeholder_token)
        & F.col("display_name").isNotNull()
    ).select("email", "name", "display_name")


def quality_report(spark: SparkSession, tables_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """One-row data-quality summary of a scoring run."""
    scores, _ = segmentation(spark, tables_dir, as_of)
    return report_ops.quality_report(valid_orders(spark, tables_dir), scores)


def deidentified_scores(spark: SparkSession, tables_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Measures, scores and codes without email, name or phone."""
    scores, _ = segmentation(spark, tables_dir, as_of)
    return report_ops.deidentified_scores(scores)


def score_preview(spark: SparkSession, tables_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Segment codes of the first five customers in email order."""
    scores, _ = segmentation(spark, tables_dir, as_of)
    return report_ops.score_preview(scores)


def score_distribution(spark: SparkSession, tables_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Customers per score of each measure."""
    scores, edges = segmentation(spark, tables_dir, as_of)
    return report_ops.score_distribution(scores, edges)


def score_legend(spark: SparkSession, tables_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Text description of every fitted bin."""
    _, edges = segmentation(spark, tables_dir, as_of)
    return export_ops.score_legend(spark, edges)


def segment_sizes(spark: SparkSession, tables_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Customers, spend and share per segment code."""
    scores, _ = segmentation(spark, tables_dir, as_of)
    return report_ops.segment_sizes(scores)


def top_customers_by_monetary(spark: SparkSession, tables_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """The hundred highest spenders with their scores."""
    scores, _ = segmentation(spark, tables_dir, as_of)
    return report_ops.top_customers_by_monetary(scores)


def win_back_candidates(spark: SparkSession, tables_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Top spenders in the oldest recency bin."""
    scores, edges = segmentation(spark, tables_dir, as_of)
    return report_ops.win_back_candidates(scores, edges)


def source_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per source: orders, customers, revenue, average order value, time span."""
    return report_ops.source_summary(orders_for_scoring(spark, tables_dir))


def monthly_source_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders, customers and revenue per source and month."""
    return report_ops.monthly_source_revenue(orders_for_scoring(spark, tables_dir))


def heavy_customer_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customer keys holding more than 1% of all valid orders."""
    return report_ops.heavy_customer_keys(valid_orders(spark, tables_dir))


def duplicate_order_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Probable double entries among valid orders."""
    return report_ops.duplicate_order_groups(valid_orders(spark, tables_dir))


def email_case_variants(spark: SparkSession, tables_dir: str, rules: SheetRules = DEFAULT_RULES) -> DataFrame:
    """Customer keys typed in several spellings that lower-casing merges."""
    raw = raw_sheet_rows(spark, tables_dir)
    return report_ops.email_case_variants(raw.where(order_ops.valid_order(rules)).select("email"))


def approx_distinct_customers_by_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct customers per source (HyperLogLog++)."""
    return report_ops.approx_distinct_customers_by_source(valid_orders(spark, tables_dir))


def top_customers_per_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten biggest spenders of each work."""
    return report_ops.top_customers_per_source(orders_for_scoring(spark, tables_dir))


# ---------------------------------------------------------------- approximate scoring


def approx_quantile_edges(spark: SparkSession, tables_dir: str, as_of: dt.date = DEFAULT_AS_OF, accuracy: int = 10_000) -> DataFrame:
    """Sketch quartiles of the customer measures; exact extremes."""
    cols = ["recency", "monetary", "times", "average"]
    qs = sketch_quantiles(customer_metrics(spark, tables_dir, as_of), cols, QUARTILES, accuracy)
    rows = [(c, p, qs[c].values[i]) for c in cols for i, p in enumerate(QUARTILES)]
    return spark.createDataFrame(rows, "measure string, p double, value double")


def approx_segment_customers(spark: SparkSession, tables_dir: str, as_of: dt.date = DEFAULT_AS_OF, accuracy: int = 10_000) -> DataFrame:
    """Segmentation with sketch percentiles in place of exact ones."""
    metrics = stored(customer_metrics(spark, tables_dir, as_of), "customer_metrics")
    return score_customers(metrics, fit_edges_approx(metrics, accuracy=accuracy))


# ---------------------------------------------------------------- analyses


def _dated(spark: SparkSession, tables_dir: str) -> DataFrame:
    return orders_for_scoring(spark, tables_dir).where(F.col("order_time").isNotNull())


def source_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers shared by every pair of works."""
    return analysis_ops.source_overlap(report_ops.participation_pairs(orders_for_scoring(spark, tables_dir)))


def cohort_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly retention by month of first dated order."""
    return analysis_ops.cohort_retention(_dated(spark, tables_dir))


def repeat_rate_by_first_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repeat rate by the source of each customer's first order."""
    return analysis_ops.repeat_rate_by_first_source(_dated(spark, tables_dir))


def order_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Time between consecutive orders of each customer."""
    return analysis_ops.order_gaps(_dated(spark, tables_dir))


def shared_phone_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customer keys linked through shared phone numbers."""
    return analysis_ops.shared_phone_groups(valid_orders(spark, tables_dir))


def repurchase_model(spark: SparkSession, tables_dir: str, cutoff: dt.date = dt.date(2025, 7, 1)) -> DataFrame:
    """Probability of ordering again within twelve months after the cutoff."""
    return model_ops.repurchase_model(_dated(spark, tables_dir), cutoff)


def kmeans_customer_clusters(spark: SparkSession, tables_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Customers clustered on their five measures."""
    scores, _ = segmentation(spark, tables_dir, as_of)
    return model_ops.kmeans_clusters(scores)


def next_source_recommendation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Up to three works per customer, learned from co-participation."""
    pairs = stored(report_ops.participation_pairs(orders_for_scoring(spark, tables_dir)), "participation_pairs")
    overlap = analysis_ops.source_overlap(pairs)
    catalog = catalog_ops.works_by_source(read_table(spark, tables_dir, "works"))
    return model_ops.next_source_recommendation(pairs, overlap, catalog)


# ---------------------------------------------------------------- sheet edits


def sheet_images(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every image of every online sheet row: the first sync and later edits."""
    return online_rows(spark, tables_dir, "signup_rows").unionByName(online_rows(spark, tables_dir, "row_edits"))


def merged_online_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return edit_ops.merge_sheet_edits(online_rows(spark, tables_dir, "signup_rows"), online_rows(spark, tables_dir, "row_edits"))


def merge_sheet_edits(spark: SparkSession, tables_dir: str, store: str | None = None) -> DataFrame:
    """Newest image of each online sheet row, kept in the current-rows table in folder ``store``.

    A later run with the same folder finds the table and upserts into it;
    images it has seen change nothing. Without a folder the table is a new one.
    """
    table = StoredTable(store or run_folder(spark, "current_rows"), edit_ops.ROW_KEY)
    if table.read(spark) is None:
        table.replace(merged_online_rows(spark, tables_dir))
    else:
        table.merge(sheet_images(spark, tables_dir), edit_ops.merge_sheet_edits)
    stored_rows = table.read(spark)
    return merged_online_rows(spark, tables_dir) if stored_rows is None else stored_rows


def raw_after_edits(spark: SparkSession, tables_dir: str, current: DataFrame | None = None) -> DataFrame:
    current = merged_online_rows(spark, tables_dir) if current is None else current
    onsite = select_load_columns(read_table(spark, tables_dir, "walkin_rows"), "walkin_rows")
    return select_load_columns(current, "current rows").unionByName(onsite)


def segment_after_edits(spark: SparkSession, tables_dir: str, as_of: dt.date = DEFAULT_AS_OF, store: str | None = None) -> DataFrame:
    """Customer scores after applying sheet edits.

    With a folder ``store`` they replace the scores that an earlier run left there.
    """
    orders = order_ops.prepare_orders(raw_after_edits(spark, tables_dir))
    scores = stored_segmentation(orders, "segment_after_edits", as_of)
    if store:
        StoredTable(store, ("email",)).replace(scores)
    return scores


def status_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sheet rows whose payment status changed between first and latest sync."""
    return edit_ops.status_changes(sheet_images(spark, tables_dir))


def refund_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per online source: paid rows later refunded or cancelled."""
    return edit_ops.refund_summary(sheet_images(spark, tables_dir))


def segment_changes_after_edits(spark: SparkSession, tables_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Customers whose segment code changes once edits are applied.

    The orders before edits (view 0) and after them (view 1) are scored
    together: one aggregation per (view, email), edges fitted per view.
    """
    before = orders_for_scoring(spark, tables_dir).withColumn("snapshot", F.lit(0))
    after = order_ops.scored_orders(order_ops.prepare_orders(raw_after_edits(spark, tables_dir))).withColumn(
        "snapshot", F.lit(1)
    )
    tagged = before.unionByName(after)
    metrics = stored(metrics_ops.customer_metrics(tagged, as_of, by=("snapshot",)), "customer_metrics")
    scores = score_customers_by(metrics, fit_edges_by(metrics, "snapshot"), "snapshot")
    b = scores.where(F.col("snapshot") == 0).select("email", F.col("segment_code").alias("code_before"))
    a = scores.where(F.col("snapshot") == 1).select("email", F.col("segment_code").alias("code_after"))
    return b.join(a, "email", "full_outer").where(
        ~F.col("code_before").eqNullSafe(F.col("code_after"))
    ).select("email", "code_before", "code_after")


def segment_transitions(spark: SparkSession, tables_dir: str, as_of: dt.date = DEFAULT_AS_OF, before_as_of: dt.date = dt.date(2025, 7, 1)) -> DataFrame:
    """Codes a year ago against codes now, counted per pair.

    Both scorings come from one pass: every scored order belongs to the
    current view, and dated orders before ``before_as_of`` also to the
    earlier one; customers are aggregated per (view, email) and each view
    gets its own edges.
    """
    scored = orders_for_scoring(spark, tables_dir)
    earlier = F.col("order_time").isNotNull() & (F.col("order_time") < F.lit(before_as_of))
    views = F.when(earlier, F.array(F.lit(0), F.lit(1))).otherwise(F.array(F.lit(1)))
    tagged = scored.withColumn("snapshot", F.explode(views)).withColumn(
        "_as_of", F.when(F.col("snapshot") == 0, F.lit(before_as_of)).otherwise(F.lit(as_of))
    )
    metrics = stored(metrics_ops.customer_metrics(tagged, "_as_of", by=("snapshot",)), "customer_metrics")
    scores = score_customers_by(metrics, fit_edges_by(metrics, "snapshot"), "snapshot")
    after = scores.where(F.col("snapshot") == 1).select("email", F.col("segment_code").alias("code_after"))
    before = scores.where(F.col("snapshot") == 0).select("email", F.col("segment_code").alias("code_before"))
    joined = after.join(before, "email", "left")
    return joined.groupBy("code_before", "code_after").agg(F.count(F.lit(1)).cast("bigint").alias("customers"))


def segment_history(spark: SparkSession, tables_dir: str, as_of: dt.date = DEFAULT_AS_OF, refreshes: int | None = None) -> DataFrame:
    """Each customer's segment code over monthly refreshes, as validity intervals.

    Refreshes run from the first that sees any row to ``as_of``, or are the
    last ``refreshes``. A refresh on date D sees what had been synced before
    D: the newest image of each online row synced before D and the on-site
    rows synced before D. A customer's measures are stored once for each span
    of refreshes that sees the same orders. Edges are fitted per refresh; each
    customer is then scored at all refreshes in place.
    Consecutive refreshes with the same code merge into one interval;
    ``valid_to`` is the first refresh with another code (null while current).
    """
    needed = ("sheet", "row_num", "email", "order_time", "amount", "pay_status", "pay_method", "synced_at")
    images = sheet_images(spark, tables_dir).select(*needed)
    onsite = read_table(spark, tables_dir, "walkin_rows").select(*needed)
    if refreshes is None:
        first = images.select("synced_at").unionByName(onsite.select("synced_at")).agg(F.min("synced_at")).first()[0] or as_of
        refreshes = max(1, (as_of.year - first.year) * 12 + as_of.month - first.month + 1)
    dates = [add_months(as_of, -i) for i in range(refreshes - 1, -1, -1)]
    stamps = F.array(*[F.lit(dt.datetime.combine(d, dt.time())).cast("timestamp_ntz") for d in dates])

    def first_after(ts):
        """Index of the first refresh strictly after ``ts``."""
        return F.size(F.filter(stamps, lambda d: d <= ts))

    # Identical copies collapse map-side; each image is the visible one from
    # the first refresh after its sync up to the first after the next image's.
    following = F.lead("synced_at").over(Window.partitionBy("sheet", "row_num").orderBy("synced_at"))
    online = images.distinct().withColumn("_next", following)
    seen = online.withColumn("stop", F.when(F.col("_next").isNull(), F.lit(refreshes)).otherwise(first_after(F.col("_next"))))
    raw = seen.drop("_next").unionByName(onsite.withColumn("stop", F.lit(refreshes)))
    raw = raw.select("*", first_after(F.col("synced_at")).alias("start"), *[F.lit(None).cast("string").alias(c) for c in ("name", "phone")])
    orders = order_ops.scored_orders(order_ops.prepare_orders(raw.where("start < stop"), keep=("start", "stop")))
    spans = stored(history_ops.measured_spans(orders), "customer_measures")
    edges = fit_edges_by(history_ops.measures_by_refresh(spans, dates), "snapshot")
    return history_ops.segment_intervals(spans, edges, dates)


# ---------------------------------------------------------------- export


def export_of(scored: DataFrame, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Dashboard export of scored orders: scores, per-source order counts and the legend.

    The per-source counts are computed in the same aggregation as the
    customer measures, so the export shuffles the orders once.
    """
    sources = source_labels(scored)
    export_ops.check_source_columns(sources)
    counts = {s: F.count_if(F.col("source") == F.lit(s)) for s in sources}
    scores, edges = fitted_segmentation(scored, as_of, extra_aggs=counts)
    return export_ops.dashboard_export(scores, sources, edges)


def export_frame(spark: SparkSession, tables_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    return export_of(orders_for_scoring(spark, tables_dir), as_of)


def dashboard_export(spark: SparkSession, tables_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Wide dashboard table, one row per customer."""
    return export_frame(spark, tables_dir, as_of)


def render_export_text(spark: SparkSession, tables_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """The dashboard export as spreadsheet text cells."""
    return export_ops.render_text(export_frame(spark, tables_dir, as_of))


def publish_dashboard(spark: SparkSession, tables_dir: str, target: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Load, score, build the export and make it the content of the existing view or table ``target``."""
    return sinks.publish_overwrite(export_ops.spreadsheet_values(export_frame(spark, tables_dir, as_of)), target)


def publish_snapshot(spark: SparkSession, tables_dir: str, base: str | None = None,
                     title: str = "customer_segments", as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Write the export as a new all-text output named from ``title`` and the time."""
    base = base or run_folder(spark, "snapshots")
    return sinks.publish_snapshot(export_ops.render_text(export_frame(spark, tables_dir, as_of)), base, title)
