"""Per-customer measures and profile, computed in one aggregation.

All measures and the latest name and phone come from a single
``groupBy("email").agg(...)``: one shuffle of the orders. Every aggregate
is combined map-side first, so a customer key holding a large share of the
orders (a group-booking desk) sends one partial row per map task, not its
rows, to the reducer.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from segwise.config import DEFAULT_RULES, SheetRules
from segwise.functions.cleaning import is_placeholder_name, order_key


def latest_non_null(column: str, key: Column | None = None, where: Column | None = None) -> Column:
    """Value of ``column`` in the greatest-keyed row where it is not null.

    Rows whose value is null get a null ordering and are skipped by
    ``max_by``. The value itself closes the key, so ties between different
    rows with equal keys resolve the same way on every run.
    """
    key = order_key() if key is None else key
    c = F.col(column)
    present = c.isNotNull() if where is None else c.isNotNull() & where
    return F.max_by(c, F.when(present, F.struct(key.alias("k"), c.alias("v"))))


def preferred_name_expr(rules: SheetRules = DEFAULT_RULES) -> Column:
    """Latest real (non-placeholder) name, else the latest placeholder name."""
    c = F.col("name")
    real = ~is_placeholder_name(c, rules.placeholder_token)
    return F.max_by(c, F.when(c.isNotNull(), F.struct(real.alias("real"), order_key().alias("k"), c.alias("v"))))



def customer_metrics(orders: DataFrame, as_of: dt.date | str, extra_aggs: dict[str, Column] | None = None,
                     by: tuple[str, ...] = ()) -> DataFrame:
    """One row per email: recency, frequency, monetary, times, average, name, phone.

    ``orders`` are scored orders (non-null amount). ``times`` counts every
    order, repeats, free and undated ones included; ``frequency`` counts
    distinct sources; ``monetary`` is summed exactly and returned as double.
    Name and phone are each the latest non-null value by (order_time with
    undated last, source, source_row); a blank "" is non-null and can win.
    ``extra_aggs`` adds more aggregates to the same pass. ``by`` adds
    grouping columns (such as a snapshot key); ``as_of`` may then name a
    date column holding each group's reporting date.
    """
    aggs = [
        F.count(F.lit(1)).alias("times"),
        # The set of a customer's sources is bounded by the catalog of works;
        # gathering it keeps the whole aggregation to one shuffle.
        F.size(F.collect_set("source")).alias("frequency"),
        F.sum("amount").alias("monetary_exact"),
        F.max("order_time").alias("latest_order_time"),
        latest_non_null("name").alias("name"),
        F.coalesce(latest_non_null("phone"), F.lit("")).alias("phone"),
    ]
    for name, expr in (extra_aggs or {}).items():
        aggs.append(expr.alias(name))
    if isinstance(as_of, str):
        aggs.append(F.max(as_of).alias("_as_of"))
    grouped = orders.groupBy(*by, "email").agg(*aggs)
    as_of_value = F.col("_as_of") if isinstance(as_of, str) else F.lit(as_of)
    monetary = F.col("monetary_exact").cast("double")
    extra = [F.col("`" + k.replace("`", "``") + "`") for k in (extra_aggs or {})]
    return grouped.select(
        *by,
        "email",
        "name",
        "phone",
        F.datediff(as_of_value, F.to_date("latest_order_time")).cast("int").alias("recency"),
        F.col("frequency").cast("bigint").alias("frequency"),
        monetary.alias("monetary"),
        F.col("times").cast("bigint").alias("times"),
        (monetary / F.col("times")).alias("average"),
        *extra,
    )


def metrics_with_quality(orders: DataFrame, as_of: dt.date) -> DataFrame:
    """Customer measures over valid orders in one pass, with per-customer quality counts.

    Orders whose amount did not parse take no part in the measures (as if
    dropped before aggregating) but are counted in ``bad_amounts``;
    ``undated_orders`` counts scored orders without a time. A customer whose
    orders all lack an amount keeps a row with ``times`` 0, so run totals
    include them; keep ``times > 0`` for scoring.
    """
    scored = F.col("amount").isNotNull()
    grouped = orders.groupBy("email").agg(
        F.count_if(scored).alias("times"),
        F.size(F.collect_set(F.when(scored, F.col("source")))).alias("frequency"),
        F.sum("amount").alias("monetary_exact"),
        F.max(F.when(scored, F.col("order_time"))).alias("latest_order_time"),
        latest_non_null("name", where=scored).alias("name"),
        F.coalesce(latest_non_null("phone", where=scored), F.lit("")).alias("phone"),
        F.count_if(~scored).alias("bad_amounts"),
        F.count_if(scored & F.col("order_time").isNull()).alias("undated_orders"),
    )
    monetary = F.col("monetary_exact").cast("double")
    return grouped.select(
        "email",
        "name",
        "phone",
        F.datediff(F.lit(as_of), F.to_date("latest_order_time")).cast("int").alias("recency"),
        F.col("frequency").cast("bigint").alias("frequency"),
        monetary.alias("monetary"),
        F.col("times").cast("bigint").alias("times"),
        (monetary / F.col("times")).alias("average"),
        F.col("bad_amounts").cast("bigint").alias("bad_amounts"),
        F.col("undated_orders").cast("bigint").alias("undated_orders"),
    )


def latest_profile(orders: DataFrame) -> DataFrame:
    """Latest known name, phone, payment method and source per customer.

    Each column is taken from its own latest non-null order, so columns may
    come from different orders. A column with no non-null value is null.
    """
    return orders.groupBy("email").agg(
        latest_non_null("name").alias("name"),
        latest_non_null("phone").alias("phone"),
        latest_non_null("pay_method").alias("pay_method"),
        latest_non_null("source").alias("source"),
        F.max("order_time").alias("latest_order_time"),
    )


def preferred_display_name(orders: DataFrame, rules: SheetRules = DEFAULT_RULES) -> DataFrame:
    """Display name per customer, preferring real names over placeholders."""
    return orders.groupBy("email").agg(preferred_name_expr(rules).alias("name"))
