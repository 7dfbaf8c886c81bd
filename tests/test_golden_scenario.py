"""A small hand-made set of sheet rows with known scores, legend and reports.

All rows are made up for the test: four works (spring, summer, autumn,
winter), case variants of one address, an unpaid row, a zero amount, an
on-site zero, a blank amount paid on site, undated rows, a thousands
separator and an exact duplicate.
"""

import datetime as dt

import pytest

from segwise.operators import export as export_ops
from segwise.operators import metrics as metrics_ops
from segwise.operators import reports as report_ops
from segwise.operators.orders import prepare_orders, rejected_rows, scored_orders
from segwise.plans.common import fitted_segmentation

AS_OF = dt.date(2024, 7, 1)
PAID, UNPAID, ONSITE, CARD = "已付款", "未付款", "現場付款", "信用卡"
N = None

ROWS = [
    ("spring", 2, "Ann@Example.com", "Ann", "0900000001", "2024-01-10 10:00:00", "1000", PAID, CARD),
    ("spring", 3, "bo@example.com", "Bo", "0900000002", "2024-01-11 09:00:00", "500", PAID, CARD),
    ("spring", 4, "cy@example.com", "Cy", "0900000003", "2024-01-12 09:00:00", "0", PAID, ONSITE),
    ("spring", 5, "", "Nobody", "", "2024-01-13 09:00:00", "900", PAID, CARD),
    ("spring", 6, "di@example.com", "Di", "0900000004", "2024-01-14 09:00:00", "700", UNPAID, ONSITE),
    ("spring", 7, "ed@example.com", "Ed", "0900000005", "2024-01-15 09:00:00", "0", PAID, CARD),
    ("spring", 8, "gus@example.com", "Gus", "0900000007", "2024-02-01 09:00:00", "300", PAID, CARD),
    ("summer", 2, "ann@example.com", "Ann", "0900000011", "2024-03-01 09:00:00", "1200", PAID, CARD),
    ("summer", 3, "ann@example.com", "參加者2", "", "2024-03-02 09:00:00", "1200", PAID, CARD),
    ("summer", 4, "bo@example.com", "Bo Undated", "0900000022", "unknown", "600", PAID, CARD),
    ("summer", 5, "di@example.com", "Di", "0900000004", "2024-03-15 09:00:00", "800", PAID, CARD),
    ("summer", 6, "fay@example.com", "Fay", "0900000006", "2024-03-20 09:00:00", "", PAID, ONSITE),
    ("summer", 7, "hal@example.com", "Hal", "0900000008", "unknown", "450", PAID, CARD),
    ("autumn", 2, "ann@example.com", "Ann", N, "2024-05-01 09:00:00", "1500", PAID, CARD),
    ("autumn", 3, "bo@example.com", "Bo", N, "2024-05-02 09:00:00", "700", PAID, CARD),
    ("autumn", 4, "di@example.com", "Di Lin", N, "2024-05-20 09:00:00", "-100", PAID, ONSITE),
    ("autumn", 5, "ivy@example.com", "Ivy", N, "2024-05-31 23:59:59", "2000", PAID, CARD),
    ("autumn", 6, "gus@example.com", "Gus", N, "2024-05-05 09:00:00", "1,000", PAID, CARD),
    ("winter", 2, "ANN@example.com", "參加者1", "", "2024-06-21 09:00:00", "1100", PAID, CARD),
    ("winter", 3, "jo@example.com", "Jo", "0900000010", "2024-06-30 09:00:00", "250", PAID, CARD),
    ("winter", 4, "jo@example.com", "Jo", "0900000010", "2024-06-30 09:00:00", "250", PAID, CARD),
]
SCHEMA = "sheet string, row_num bigint, email string, name string, phone string, order_time string, amount string, pay_status string, pay_method string"

EXPECTED = {
    "ann@example.com": ("參加者1", "", 10, 4, 6000.0, 5, 1200.0, "44434"),
    "bo@example.com": ("Bo Undated", "0900000022", 60, 3, 1800.0, 3, 600.0, "23333"),
    "cy@example.com": ("Cy", "0900000003", 171, 1, 0.0, 1, 0.0, "11111"),
    "di@example.com": ("Di Lin", "0900000004", 42, 2, 700.0, 2, 350.0, "32322"),
    "gus@example.com": ("Gus", "0900000007", 151, 1, 300.0, 1, 300.0, "11112"),
    "hal@example.com": ("Hal", "0900000008", None, 1, 450.0, 1, 450.0, "-11213"),
    "ivy@example.com": ("Ivy", "", 31, 1, 2000.0, 1, 2000.0, "31414"),
    "jo@example.com": ("Jo", "0900000010", 1, 1, 500.0, 2, 250.0, "41221"),
}

LEGEND = [
    "R1: 106 to less than 171 days",
    "R2: 42 to less than 106 days",
    "R3: 20 to less than 42 days",
    "R4: 1 to less than 20 days",
    "F1: participated in 1 different work",
    "F2: participated in 2 different works",
    "F3: participated in 3 different works",
    "F4: participated in 4 or more different works",
    "M1: $0 to less than $412",
    "M2: $412 to less than $600",
    "M3: $600 to less than $1850",
    "M4: $1850 and above",
    "T1: 1 to 1 times in total",
    "T2: 2 to 2 times in total",
    "T3: 2 times or more in total",
    "A1: $0 to less than $288 per participation",
    "A2: $288 to less than $400 per participation",
    "A3: $400 to less than $750 per participation",
    "A4: $750 and above per participation",
]


@pytest.fixture(scope="module")
def raw(spark):
    return spark.createDataFrame(ROWS, SCHEMA)


@pytest.fixture(scope="module")
def segmented(raw):
    orders = prepare_orders(raw)
    scores, edges = fitted_segmentation(scored_orders(orders), AS_OF)
    return orders, scores, edges


def test_valid_orders(raw):
    orders = prepare_orders(raw)
    assert orders.count() == 17
    rejected = {(r.source, r.source_row): r.reason for r in rejected_rows(raw).collect()}
    assert rejected == {("spring", 5): "no_email", ("spring", 6): "not_paid", ("spring", 7): "bad_amount", ("autumn", 6): "bad_amount"}


def test_scores(segmented):
    _, scores, _ = segmented
    got = {r.email: (r.name, r.phone, r.recency, r.frequency, r.monetary, r.times, r.average, r.segment_code) for r in scores.collect()}
    assert got == EXPECTED


def test_edges(segmented):
    _, _, edges = segmented
    assert edges.edges["R"] == (1, 20.5, 42, 105.5, 171)
    assert edges.edges["M"] == (0, 412.5, 600, 1850, 6000)
    assert edges.edges["T"] == (1, 1.5, 2.25, 5)
    assert edges.edges["A"] == (0, 287.5, 400, 750, 2000)


def test_legend(segmented):
    _, _, edges = segmented
    assert [row[4] for row in export_ops.legend_rows(edges)] == LEGEND


def test_reports(spark, segmented):
    orders, scores, edges = segmented
    ov = report_ops.dataset_overview(orders).collect()[0]
    assert (ov.orders, ov.customers, ov.sources) == (17, 9, 4)
    assert (ov.scored_orders, ov.scored_customers, ov.scored_sources) == (16, 8, 4)
    counts = [(r.source, r.orders, r.position) for r in report_ops.source_counts(orders).orderBy("position").collect()]
    assert counts == [("summer", 6, 1), ("autumn", 4, 2), ("spring", 4, 3), ("winter", 3, 4)]
    dist = {(r.measure, r.score): r.customers for r in report_ops.score_distribution(scores, edges).collect()}
    assert {k[1]: v for k, v in dist.items() if k[0] == "R"} == {-1: 1, 1: 2, 2: 1, 3: 2, 4: 2}
    assert {k[1]: v for k, v in dist.items() if k[0] == "F"} == {1: 5, 2: 1, 3: 1, 4: 1}
    assert {k[1]: v for k, v in dist.items() if k[0] == "T"} == {1: 4, 2: 2, 3: 2}
    assert all(v == 2 for k, v in dist.items() if k[0] in "MA")
    q = report_ops.quality_report(orders, scores).collect()[0]
    assert (q.bad_amounts, q.undated_orders, q.r_missing, q.customers, q.with_phone) == (1, 2, 1, 8, 6)
    preview = [r.segment_code for r in report_ops.score_preview(scores).orderBy("position").collect()]
    assert preview == ["44434", "23333", "11111", "32322", "11112"]


def test_export_shape(segmented):
    orders, scores_unused, _ = segmented
    from pyspark.sql import functions as F

    scored = scored_orders(orders)
    sources = sorted({r.source for r in scored.select("source").distinct().collect()})
    counts = {s: F.count_if(F.col("source") == F.lit(s)) for s in sources}
    scores, edges = fitted_segmentation(scored, AS_OF, extra_aggs=counts)
    export = export_ops.dashboard_export(scores, sources, edges)
    assert export.count() == 8
    assert len(export.columns) == 37
    ann = export.where(F.col("email") == "ann@example.com").collect()[0]
    assert (ann.autumn, ann.spring, ann.summer, ann.winter) == (1, 1, 2, 1)
    jo = export.where(F.col("email") == "jo@example.com").collect()[0]
    assert (jo.autumn, jo.spring, jo.summer, jo.winter) == (0, 0, 0, 2)


def test_attach_participation_fills_zero(spark, segmented):
    orders, scores, _ = segmented
    counts = report_ops.participation_matrix(scored_orders(orders), ["autumn", "spring", "summer", "winter"])
    out = {r.email: (r.autumn, r.spring, r.summer, r.winter, r.recency)
           for r in export_ops.attach_participation(scores, counts, ["autumn", "spring", "summer", "winter"]).collect()}
    assert out["hal@example.com"] == (0, 0, 1, 0, None)
    assert out["ann@example.com"] == (1, 1, 2, 1, 10)


def test_placeholder_preference(raw):
    names = {r.email: r.name for r in metrics_ops.preferred_display_name(scored_orders(prepare_orders(raw))).collect()}
    assert names["ann@example.com"] == "Ann"
