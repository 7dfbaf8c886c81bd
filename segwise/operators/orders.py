"""From raw sheet rows to typed, valid paid orders.

A raw row survives loading when it has a customer key and is paid, and either
its amount parses to more than zero or it was paid on site (then any amount,
even an unparsed one, is kept). Loading is a projection and a filter: it never
shuffles, and the payment-status test is pushed down to the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from segwise.config import DEFAULT_RULES, SheetRules
from segwise.functions.cleaning import (
    clean_source_label,
    is_sheet_style_time,
    normalize_email,
    parse_amount,
    parse_order_time,
    strip_white_space,
)


def has_customer_key(email: str = "email") -> Column:
    """Email is neither null nor empty (a lone space is a key)."""
    return F.col(email).isNotNull() & (F.col(email) != "")


def is_paid(rules: SheetRules = DEFAULT_RULES) -> Column:
    """Status is exactly "paid"."""
    return F.col("pay_status") == rules.paid_status


def is_paid_positive(amount: Column, rules: SheetRules = DEFAULT_RULES) -> Column:
    """Paid, and the amount parses to more than zero."""
    return is_paid(rules) & (amount > 0)


def is_paid_onsite(rules: SheetRules = DEFAULT_RULES) -> Column:
    """Paid on site, whatever the amount (even an unparsed one)."""
    return is_paid(rules) & (F.col("pay_method") == rules.onsite_method)


def valid_order(rules: SheetRules = DEFAULT_RULES) -> Column:
    """The loading rule over raw text columns, as a predicate.

    Predicates here are plain comparisons: a null counts as false in a
    filter or ``count_if``, and the shared status equality is factored out
    by the optimizer and pushed down to Parquet scans.
    """
    amount = parse_amount("amount", rules.amount_type)
    return has_customer_key() & (is_paid_positive(amount, rules) | is_paid_onsite(rules))


def rejection_reason(rules: SheetRules = DEFAULT_RULES) -> Column:
    """First loading rule a raw row fails, or null when it is kept."""
    amount = parse_amount("amount", rules.amount_type)

    def holds(c: Column) -> Column:
        return F.coalesce(c, F.lit(False))

    return (
        F.when(~has_customer_key(), F.lit("no_email"))
        .when(~holds(is_paid(rules)), F.lit("not_paid"))
        .when(~(holds(amount > 0) | holds(is_paid_onsite(rules))), F.lit("bad_amount"))
    )


def prepare_orders(raw: DataFrame, rules: SheetRules = DEFAULT_RULES, keep: tuple[str, ...] = ()) -> DataFrame:
    """Raw sheet rows -> valid paid orders, one row per surviving raw row.

    ``raw`` needs sheet, row_num, email, name, phone, order_time, amount,
    pay_status and pay_method as text. Repeated rows stay. Unparsed order
    times become null and the row is kept. ``keep`` carries more raw
    columns through unchanged.
    """
    return raw.where(valid_order(rules)).select(
        clean_source_label("sheet").alias("source"),
        F.col("row_num").cast("bigint").alias("source_row"),
        normalize_email("email").alias("email"),
        F.col("name"),
        F.col("phone"),
        parse_order_time("order_time").alias("order_time"),
        parse_amount("amount", rules.amount_type).alias("amount"),
        F.col("pay_status"),
        F.col("pay_method"),
        *[F.col(c) for c in keep],
    )


def scored_orders(orders: DataFrame) -> DataFrame:
    """Orders that take part in scoring: those whose amount parsed."""
    return orders.where(F.col("amount").isNotNull())


def rejected_rows(raw: DataFrame, rules: SheetRules = DEFAULT_RULES) -> DataFrame:
    """Every raw row loading drops, with the first rule it fails.

    Together with :func:`prepare_orders` this accounts for every raw row once.
    """
    return (
        raw.select(
            clean_source_label("sheet").alias("source"),
            F.col("row_num").cast("bigint").alias("source_row"),
            "email", "amount", "pay_status", "pay_method",
            rejection_reason(rules).alias("reason"),
        )
        .where(F.col("reason").isNotNull())
    )


def sheet_time_formats(raw: DataFrame, rules: SheetRules = DEFAULT_RULES) -> DataFrame:
    """Per source: a.m./p.m. order times, and how many undated orders accepting them would date."""
    sheet_style = is_sheet_style_time("order_time")
    undated = valid_order(rules) & parse_order_time("order_time").isNull()
    return raw.groupBy(clean_source_label("sheet").alias("source")).agg(
        F.count(F.lit(1)).alias("raw_rows"),
        F.count_if(sheet_style).alias("sheet_style"),
        F.count_if(undated).alias("undated_orders"),
        F.count_if(undated & sheet_style).alias("sheet_style_orders"),
    )


def parse_audit(raw: DataFrame, rules: SheetRules = DEFAULT_RULES) -> DataFrame:
    """Per source: raw rows and counts of cells failing each cleaning rule."""
    amount = parse_amount("amount", rules.amount_type)
    status = F.col("pay_status")
    odd_status = status.isNotNull() & ((status != strip_white_space(status)) | (status == ""))
    return (
        raw.groupBy(clean_source_label("sheet").alias("source"))
        .agg(
            F.count(F.lit(1)).alias("raw_rows"),
            F.count_if(~has_customer_key()).alias("blank_email"),
            F.count_if(amount.isNull()).alias("bad_amount"),
            F.count_if(parse_order_time("order_time").isNull()).alias("bad_time"),
            F.count_if(odd_status).alias("odd_status"),
            F.count_if(valid_order(rules)).alias("valid_orders"),
        )
    )
