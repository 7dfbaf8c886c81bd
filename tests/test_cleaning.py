"""Cleaning rules on hand-picked and generated text values (all made up)."""

import datetime as dt
import re
from decimal import Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from segwise.functions.cleaning import (
    clean_source_label,
    normalize_email,
    normalize_phone,
    parse_amount,
    parse_order_time,
)


def one_column(spark, values, fn):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    return [r.o for r in df.select("i", fn(F.col("v")).alias("o")).orderBy("i").collect()]


def test_amounts(spark):
    values = ["1000", "-100", "0", "12.5", "12.50", "0.004", "1,000", "NT$1200", "", "免費", "n/a", "5d", "NaN",
              "inf", "+5", " 5", "1e3", "12.345", None, "99999999999999999999"]
    expected = [Decimal("1000.00"), Decimal("-100.00"), Decimal("0.00"), Decimal("12.50"), Decimal("12.50"),
                None, None, None, None, None, None, None, None, None, None, None, None, None, None, None]
    assert one_column(spark, values, parse_amount) == expected


def test_order_times(spark):
    values = ["2024-01-05 10:00:00", "2024/1/5 9:05:07", "2024/01/05 09:05:07", "2024-1-5 10:00:00",
              "2024-02-30 10:00:00", "2024/2/29 23:59:59", "2023/2/29 10:00:00", "2024/8/13 下午 1:19:28",
              "unknown", "待確認", "", "2024-01-05 24:00:00", "2024-01-05 10:00:60", "2024-01-05T10:00:00",
              " 2024-01-05 10:00:00", None]
    expected = [dt.datetime(2024, 1, 5, 10), dt.datetime(2024, 1, 5, 9, 5, 7), dt.datetime(2024, 1, 5, 9, 5, 7),
                None, None, dt.datetime(2024, 2, 29, 23, 59, 59), None, None, None, None, None, None, None, None,
                None, None]
    assert one_column(spark, values, parse_order_time) == expected


def test_labels_emails_phones(spark):
    assert one_column(spark, ["<a>\"b'", " x y ", "　<2022> 春季讀書會\xa0", None, "a.b"], clean_source_label) == \
        ["ab", "x y", "2022 春季讀書會", "", "a.b"]
    assert one_column(spark, [" A@X.test", "B@x", " "], normalize_email) == [" a@x.test", "b@x", " "]
    assert one_column(spark, ["0900-000-100", "+886 900 000 100", "0900000100", "12345", ""], normalize_phone) == \
        ["0900000100", "0900000100", "0900000100", None, None]


AMOUNT = re.compile(r"-?[0-9]+(\.[0-9]{1,2})?")


@settings(max_examples=60, deadline=None)
@given(st.lists(st.one_of(
    st.from_regex(r"-?[0-9]{1,8}(\.[0-9]{1,3})?", fullmatch=True),
    st.text(alphabet="0123456789.,-$NT ", max_size=8),
), min_size=1, max_size=30))
def test_amount_rule_matches_plain_python(spark, values):
    expected = [Decimal(v).quantize(Decimal("0.01")) if AMOUNT.fullmatch(v) else None for v in values]
    assert one_column(spark, values, parse_amount) == expected


def test_a_trailing_line_break_is_not_a_number_or_time(spark):
    row = spark.range(1).select(
        parse_amount(F.lit("1000\n")), parse_order_time(F.lit("2024-01-05 10:00:00\r\n")), parse_order_time(F.lit("2024/1/5 1:00:00\n"))
    )
    assert list(row.first()) == [None, None, None]
