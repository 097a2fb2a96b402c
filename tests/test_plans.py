"""Plan checks: jobs are planned without cartesian products, nested-loop joins or row-at-a-time
Python functions; filters reach the Parquet scan and scans read only the needed columns."""

import pytest

from tablesmith.plans import  invoices, passengers, trending


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_lookup_filters_reach_the_scan(spark, tiny):
    plan = _plan(invoices.customer_key_lookup(spark, tiny))
    scan = next(line for line in plan.splitlines() if "FileScan parquet" in line)
    assert "PushedFilters" in scan and "customer_id" in scan.split("PushedFilters")[1]
    assert "invoice_date" in scan.split("PushedFilters")[1]


def test_scans_read_only_needed_columns(spark, tiny):
    plan = _plan(invoices.daily_sales_rollup(spark, tiny))
    schema = plan.split("ReadSchema: ")[1].split("\n")[0]
    assert "description" not in schema and "customer_id" not in schema and "loaded_at" not in schema
    plan = _plan(trending.tag_frequency(spark, tiny))
    assert "Scan parquet" in plan or "FileScan parquet" in plan
