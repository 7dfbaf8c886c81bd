"""People behind customer keys: emails that share a phone, and their measures together."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from segwise.functions.cleaning import order_key, strip_white_space
from segwise.operators.analysis import linked_by_phone


def customer_identities(orders: DataFrame) -> DataFrame:
    """(email, customer_id) for every email of the valid ``orders``.

    Emails that share a phone, directly or through others, are one person,
    whose id is the least of them. A key of white space only stands for many
    strangers and links nobody.
    """
    linked = linked_by_phone(orders.where(strip_white_space("email") != ""))
    emails = orders.select("email").distinct()
    return emails.join(linked.withColumnRenamed("node", "email"), "email", "left").select(
        "email", F.coalesce("component", "email").alias("customer_id")
    )


def _latest(column: str) -> Column:
    """The newest non-null value with its place in time, so that results can be compared again."""
    c = F.col(column)
    return F.max(F.when(c.isNotNull(), F.struct(order_key().alias("k"), c.alias("v"))))


def identity_metrics(scored: DataFrame, identities: DataFrame, as_of: dt.date) -> DataFrame:
    """The measures and profile of every person with a scored order, and how many emails they have.

    Orders are summed per email and source before they meet the mapping, then
    per person and source, so neither a busy email nor a person with very many
    emails is gathered in one task. The column ``email`` holds the customer id.
    """
    def summed(rows: DataFrame, *by: str) -> DataFrame:
        return rows.groupBy(*by).agg(
            F.sum("times").alias("times"), F.sum("amount").alias("amount"), F.max("latest").alias("latest"),
            F.max("name").alias("name"), F.max("phone").alias("phone"),
        )

    per_email = scored.groupBy("email", "source").agg(
        F.count(F.lit(1)).alias("times"), F.sum("amount").alias("amount"), F.max("order_time").alias("latest"),
        _latest("name").alias("name"), _latest("phone").alias("phone"),
    )
    per_source = summed(per_email.join(identities, "email"), "customer_id", "source")
    people = per_source.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("frequency"), F.sum("times").alias("times"), F.sum("amount").cast("double").alias("monetary"),
        F.max("latest").alias("latest"), F.max("name").alias("name"), F.max("phone").alias("phone"),
    )
    emails = identities.groupBy("customer_id").agg(F.count(F.lit(1)).alias("emails"))
    return people.join(emails, "customer_id").select(
        F.col("customer_id").alias("email"), F.col("name.v").alias("name"), F.coalesce("phone.v", F.lit("")).alias("phone"),
        F.datediff(F.lit(as_of), F.to_date("latest")).alias("recency"), "frequency", "monetary", "times",
        (F.col("monetary") / F.col("times")).alias("average"), "emails",
    )
