"""People behind emails and outcomes of scores, against plain Python. All rows are made up for the test."""

import datetime as dt
import random
from collections import defaultdict
from decimal import Decimal

from segwise.operators.identities import customer_identities, identity_metrics
from segwise.operators.metrics import customer_metrics
from segwise.operators.reports import segment_outcomes
from segwise.plans import jobs

ORDERS = ("source string, source_row bigint, email string, name string, phone string, order_time timestamp_ntz, "
          "amount decimal(18,2)")


def some_orders(n=400):
    rng = random.Random(2)
    phones = [f"09{i:08d}" for i in range(25)] + ["+886 900-000-003", "12", "", None]
    rows = []
    for i in range(n):
        email = rng.choice([" ", "　", *[f"c{k}@x.test" for k in range(60)]])
        time = None if i % 9 == 0 else dt.datetime(2025, 1, 1) + dt.timedelta(hours=rng.randrange(9000))
        amount = None if i % 17 == 0 else Decimal(rng.randrange(-500, 9000)) / 100
        rows.append((f"w{rng.randrange(5)}", i, email, rng.choice([None, "", f"N{i}"]), rng.choice(phones), time, amount))
    return rows


def people(rows):
    """Email -> least email it is linked to by phones."""
    root = {r[2]: r[2] for r in rows}
    changed = True
    while changed:
        changed = False
        by_phone = defaultdict(set)
        for _, _, email, _, phone, _, _ in rows:
            digits = "".join(c for c in phone or "" if c.isdigit())
            digits = "0" + digits[3:] if digits.startswith("886") else digits
            if len(digits) >= 9 and email.strip():
                by_phone[digits].add(email)
        for emails in by_phone.values():
            least = min(root[e] for e in emails)
            for e in emails:
                changed |= root[e] != least
                root[e] = least
    return root


def test_identities(spark):
    rows = some_orders()
    orders = spark.createDataFrame(rows, ORDERS)
    identities = customer_identities(orders)
    want = people(rows)
    assert {r.email: r.customer_id for r in identities.collect()} == want
    assert len(set(want.values())) > 2 and want[" "] == " "

    # With every order under its person's id, the measures are those of plain customers.
    scored = [r for r in rows if r[6] is not None]
    renamed = spark.createDataFrame([(*r[:2], want[r[2]], *r[3:]) for r in scored], ORDERS)
    as_of = dt.date(2026, 7, 1)
    plain = customer_metrics(renamed, as_of)
    merged = identity_metrics(spark.createDataFrame(scored, ORDERS), identities, as_of)
    assert sorted(map(tuple, merged.select(plain.columns).collect())) == sorted(map(tuple, plain.collect()))
    sizes = {r.email: r.emails for r in merged.collect()}
    assert all(sizes[k] == sum(v == k for v in want.values()) for k in sizes)


def test_merging_keeps_the_totals(spark, sf001):
    merged, plain = jobs.customer_identity_merge(spark, sf001), jobs.segment_customers(spark, sf001)
    totals = [(df.agg({"times": "sum"}).first()[0], round(df.agg({"monetary": "sum"}).first()[0], 2)) for df in (merged, plain)]
    assert totals[0] == totals[1] and merged.count() < plain.count()


def test_outcomes(spark):
    scores = [("a", -1, 1, 2, 3, 4, "-11234"), ("b", 1, 1, 2, 3, 4, "11234"), ("c", 1, 2, 2, 3, 4, "12234")]
    later = [("a", Decimal("5.50")), ("a", Decimal("-7.00")), ("c", Decimal("0.00")), ("new", Decimal("9.00"))]
    got = segment_outcomes(
        spark.createDataFrame(scores, "email string, r_score int, f_score int, m_score int, t_score int, a_score int, segment_code string"),
        spark.createDataFrame(later, "email string, amount decimal(18,2)"),
    ).collect()
    found = {(r.measure, r.score): (r.customers, r.returned, r.return_rate, str(r.revenue)) for r in got}
    assert found == {
        ("R", "-1"): (1, 1, 1.0, "-1.50"), ("R", "1"): (2, 1, 0.5, "0.00"), ("F", "1"): (2, 1, 0.5, "-1.50"), ("F", "2"): (1, 1, 1.0, "0.00"),
        ("M", "2"): (3, 2, 2 / 3, "-1.50"), ("T", "3"): (3, 2, 2 / 3, "-1.50"), ("A", "4"): (3, 2, 2 / 3, "-1.50"),
        ("code", "-11234"): (1, 1, 1.0, "-1.50"), ("code", "11234"): (1, 0, 0.0, "0.00"), ("code", "12234"): (1, 1, 1.0, "0.00"),
    }


def test_outcomes_use_no_later_order_for_scores(spark, sf001):
    scored_on = dt.date(2025, 7, 1)
    rows = jobs.segment_outcomes(spark, sf001, scored_on).collect()
    totals = defaultdict(lambda: [0, 0, Decimal(0)])
    for r in rows:
        totals[r.measure] = [a + b for a, b in zip(totals[r.measure], (r.customers, r.returned, r.revenue))]
    assert len(totals) == 6 and len({tuple(t) for t in totals.values()}) == 1
    held = {(r.measure, r.score): r.customers for r in rows}
    later = jobs.segment_outcomes(spark, sf001, scored_on, until=scored_on).collect()
    assert {(r.measure, r.score): r.customers for r in later} == held and not sum(r.returned for r in later)
