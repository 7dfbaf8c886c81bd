"""Every job that has reference SQL, run on the stored tables and compared in DuckDB."""

import pytest

import segwise.plans.reference_sql as ref
from segwise.plans import jobs
from tests.conftest import data_root
from tests.helpers import compare_with_sql, duck

CASES = {
    "union_sources": (jobs.union_sources, ref.UNION_SOURCES_SQL),
    "quarantine_rejected_rows": (jobs.quarantine_rejected_rows, ref.QUARANTINE_REJECTED_ROWS_SQL),
    "parse_audit": (jobs.parse_audit, ref.PARSE_AUDIT_SQL),
    "load_report": (jobs.load_report, ref.LOAD_REPORT_SQL),
    "clean_source_labels": (jobs.clean_source_labels, ref.CLEAN_SOURCE_LABELS_SQL),
    "validate_sheet_headers": (jobs.validate_sheet_headers, ref.VALIDATE_SHEET_HEADERS_SQL),
    "source_label_collisions": (jobs.source_label_collisions, ref.SOURCE_LABEL_COLLISIONS_SQL),
    "sheet_sync_status": (jobs.sheet_sync_status, ref.SHEET_SYNC_STATUS_SQL),
    "work_kind_summary": (jobs.work_kind_summary, ref.WORK_KIND_SUMMARY_SQL),
    "onsite_to_online_conversion": (jobs.onsite_to_online_conversion, ref.ONSITE_TO_ONLINE_CONVERSION_SQL),
    "late_row_report": (jobs.late_row_report, ref.LATE_ROW_REPORT_SQL),
    "dataset_overview": (jobs.dataset_overview, ref.DATASET_OVERVIEW_SQL),
    "source_counts": (jobs.source_counts, ref.SOURCE_COUNTS_SQL),
    "list_sources": (jobs.list_sources, ref.LIST_SOURCES_SQL),
    "participation_pairs": (jobs.participation_pairs, ref.PARTICIPATION_PAIRS_SQL),
    "participation_counts": (jobs.participation_counts, ref.PARTICIPATION_COUNTS_SQL),
    "latest_profile": (jobs.latest_profile, ref.LATEST_PROFILE_SQL),
    "preferred_display_name": (jobs.preferred_display_name, ref.PREFERRED_DISPLAY_NAME_SQL),
    "placeholder_name_customers": (jobs.placeholder_name_customers, ref.PLACEHOLDER_NAME_CUSTOMERS_SQL),
    "source_summary": (jobs.source_summary, ref.SOURCE_SUMMARY_SQL),
    "monthly_source_revenue": (jobs.monthly_source_revenue, ref.MONTHLY_SOURCE_REVENUE_SQL),
    "heavy_customer_keys": (jobs.heavy_customer_keys, ref.HEAVY_CUSTOMER_KEYS_SQL),
    "duplicate_order_groups": (jobs.duplicate_order_groups, ref.DUPLICATE_ORDER_GROUPS_SQL),
    "email_case_variants": (jobs.email_case_variants, ref.EMAIL_CASE_VARIANTS_SQL),
    "top_customers_per_source": (jobs.top_customers_per_source, ref.TOP_CUSTOMERS_PER_SOURCE_SQL),
    "source_overlap": (jobs.source_overlap, ref.SOURCE_OVERLAP_SQL),
    "cohort_retention": (jobs.cohort_retention, ref.COHORT_RETENTION_SQL),
    "repeat_rate_by_first_source": (jobs.repeat_rate_by_first_source, ref.REPEAT_RATE_BY_FIRST_SOURCE_SQL),
    "order_gaps": (jobs.order_gaps, ref.ORDER_GAPS_SQL),
    "deidentified_scores": (jobs.deidentified_scores, ref.DEIDENTIFIED_SCORES_SQL),
    "quality_report": (jobs.quality_report, ref.QUALITY_REPORT_SQL),
    "score_preview": (jobs.score_preview, ref.SCORE_PREVIEW_SQL),
    "score_distribution": (jobs.score_distribution, ref.SCORE_DISTRIBUTION_SQL),
    "fitted_edges": (jobs.fitted_edges, ref.FITTED_EDGES_SQL),
    "quantile_edges": (jobs.quantile_edges, ref.QUANTILE_EDGES_SQL),
    "segment_sizes": (jobs.segment_sizes, ref.SEGMENT_SIZES_SQL),
    "top_customers_by_monetary": (jobs.top_customers_by_monetary, ref.TOP_CUSTOMERS_BY_MONETARY_SQL),
    "win_back_candidates": (jobs.win_back_candidates, ref.WIN_BACK_CANDIDATES_SQL),
    "merge_sheet_edits": (jobs.merge_sheet_edits, ref.MERGE_SHEET_EDITS_SQL),
    "status_changes": (jobs.status_changes, ref.STATUS_CHANGES_SQL),
    "refund_summary": (jobs.refund_summary, ref.REFUND_SUMMARY_SQL),
    "segment_after_edits": (jobs.segment_after_edits, ref.SEGMENT_AFTER_EDITS_SQL),
    "segment_changes_after_edits": (jobs.segment_changes_after_edits, ref.SEGMENT_CHANGES_AFTER_EDITS_SQL),
    "segment_transitions": (jobs.segment_transitions, ref.SEGMENT_TRANSITIONS_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_sql(spark, name, folder):
    job, sql = CASES[name]
    d = f"{data_root()}/{folder}"
    compare_with_sql(job(spark, d), duck(d), sql)
