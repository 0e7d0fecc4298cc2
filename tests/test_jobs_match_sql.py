"""Every job with an exact result against its independent DuckDB restatement.

The reference SQL lives beside each plan as a ``.sql`` file; both sides read
the same raw tables, and rows are compared as sorted multisets.
"""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb
import pytest

from shelfwise.plans import jobs
from shelfwise.plans.reference_sql import definitions

EXACT_JOBS = (
    "parse_timestamps_day_first",
    "parse_timestamps_month_first",
    "parse_money",
    "clean_sales",
    "clean_fulfillments",
    "clean_movements",
    "clean_snapshots",
    "clean_purchase_orders",
    "clean_receipts",
    "clean_shipments",
    "clean_shipments_dedup",
    "clean_telemetry",
    "clean_suppliers",
    "clean_warehouses",
    "clean_product",
    "clean_product_close_open",
    "clean_policy",
    "dim_supplier",
    "dim_warehouse",
    "dim_product",
    "fact_sales",
    "fact_purchase_orders",
    "fact_movements",
    "fact_receipts",
    "fact_shipments",
    "fact_snapshots",
    "fact_telemetry",
    "recon_inventory",
    "recon_inventory_signed_ledger",
    "recon_lead_times",
    "daily_demand",
    "daily_demand_filled",
    "forecast_calendar",
    "demand_forecast_linear_weekly",
    "replenishment_risk",
    "scenario_inbound",
    "daily_depletion",
    "forecast_total",
    "reorder_quantity",
    "revenue_at_risk",
    "risk_overview",
    "risk_status_breakdown",
    "top_skus_at_risk",
    "buyer_action_list",
    "sku_deep_dive",
    "inventory_discrepancy_summary",
    "lead_time_status_by_supplier",
    "audit_fanout",
    "audit_unmatched_keys",
    "audit_scd_overlaps",
    "audit_quarantine_reasons",
    "quarantine_rate_by_feed",
)


def _norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    return v


def _rows(rows):
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=repr)


@pytest.fixture(scope="module")
def feeds_dir(data_dir) -> str:
    return os.path.join(data_dir, "sf0.001")


@pytest.fixture(scope="module")
def reference(feeds_dir):
    """One DuckDB connection with the raw tables and every reference view defined."""
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in os.listdir(feeds_dir):
        if name.startswith("raw_") and name.endswith(".parquet"):
            path = os.path.join(feeds_dir, name)
            con.execute(f"CREATE VIEW {name[: -len('.parquet')]} AS SELECT * FROM read_parquet('{path}')")
    con.execute(definitions())
    yield con
    con.close()


@pytest.mark.parametrize("name", EXACT_JOBS)
def test_job_matches_reference_sql(spark, feeds_dir, reference, name):
    df = getattr(jobs, f"{name}_job")(spark, feeds_dir)
    result = reference.execute(f"SELECT * FROM {name}")
    assert df.columns == [d[0] for d in result.description]
    assert _rows(df.collect()) == _rows(result.fetchall())
