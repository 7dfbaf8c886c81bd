"""The loading and scoring jobs against independent DuckDB SQL over the same tables."""

import pytest

from segwise.plans import jobs
from segwise.plans.reference_sql import CUSTOMER_METRICS_SQL, LOAD_ORDERS_SQL, SEGMENT_CUSTOMERS_SQL
from tests.helpers import compare_with_sql, duck


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_load_orders_matches_sql(spark, folder):
    from tests.conftest import data_root
    d = f"{data_root()}/{folder}"
    compare_with_sql(jobs.load_orders(spark, d), duck(d), LOAD_ORDERS_SQL)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_customer_metrics_matches_sql(spark, folder):
    from tests.conftest import data_root
    d = f"{data_root()}/{folder}"
    compare_with_sql(jobs.customer_metrics(spark, d), duck(d), CUSTOMER_METRICS_SQL)


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_segment_customers_matches_sql(spark, folder):
    from tests.conftest import data_root
    d = f"{data_root()}/{folder}"
    compare_with_sql(jobs.segment_customers(spark, d), duck(d), SEGMENT_CUSTOMERS_SQL)
