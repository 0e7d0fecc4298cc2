"""Reorder plans and converted revenue, with expected values worked out by hand."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from shelfwise.functions.json import epoch_timestamp, parse_variant
from shelfwise.plans.purchasing import policy_reorder_plan, sales_revenue_converted
from shelfwise.plans.staging import clean_fx_rates


def test_reorder_plan(spark):
    policies = [
        ("S1", "A", "W", True, 7, 50, 100, 45),
        ("S2", "A", "W", True, 9, 80, 100, None),
        ("S3", "A", "W", False, 9, 80, 100, 1),
        ("S1", "B", "W", True, None, None, 0, 1),
        ("S1", "C", "W", True, 1, 10, None, None),
        ("S1", "D", "W", True, 1, 10, 99, 5),
        (None, "A", "W", True, 1, 1, 1, 1),
    ]
    policy = spark.createDataFrame(
        policies,
        "supplier_id string, sku_id string, warehouse_id string, is_current boolean, lead_time_days long, moq int, reorder_point int, safety_stock int",
    )
    for c in ("moq", "reorder_point", "safety_stock"):
        policy = policy.withColumn(c, F.col(c).cast("decimal(38,9)"))
    day = dt.datetime
    snapshots = [
        ("A", day(2025, 5, 1), 400, True),
        ("A", day(2025, 5, 9), 40, True),
        ("A", day(2025, 6, 9), 900, False),
        ("C", day(2025, 5, 1), 3, True),
        ("D", day(2025, 5, 1), 6, True),
    ]
    snapshots = spark.createDataFrame(snapshots, "sku_id string, snapshot_date timestamp, on_hand_qty long, is_valid_record boolean")
    orders = spark.createDataFrame([("D", "W", 5), ("D", "W", 6)], "sku_id string, warehouse_id string, open_qty long")
    plan = policy_reorder_plan(policy, snapshots.withColumn("warehouse_id", F.lit("W")), orders)
    assert sorted(map(tuple, plan.collect())) == [
        ("S1", "A", "W", 40, 0, True, 61, True, 7),
        ("S1", "B", "W", 0, 0, True, 1, True, None),
        ("S1", "C", "W", 3, 0, False, 0, False, 1),
        ("S1", "D", "W", 6, 11, False, 0, False, 1),
        ("S2", "A", "W", 40, 0, True, 80, False, 9),
    ]


def test_revenue_takes_the_latest_earlier_rate(spark):
    day = dt.date
    rates = spark.createDataFrame([("USD", day(2025, 1, 3), 80.0), ("USD", day(2025, 1, 6), 90.0), ("EUR", day(2025, 1, 6), 100.0)], "currency_code string, day date, rate double")
    at = dt.datetime
    lines = [
        ("A", at(2025, 1, 5, 23), "USD", 2, 10.0, 1.0, True),  # a Sunday: the rate of Friday
        ("A", at(2025, 1, 6, 0), "USD", 1, 10.0, 0.0, True),
        ("A", at(2025, 1, 5, 1), "EUR", 1, 10.0, 0.0, True),  # before the first rate
        ("A", at(2025, 1, 7, 1), None, 1, 10.0, 0.0, True),
        ("A", at(2025, 1, 7, 1), "USD", 0, 10.0, 0.0, True),
        ("A", at(2025, 1, 7, 1), "USD", 5, 10.0, 0.0, False),
        ("B", at(2025, 2, 7, 1), "GBP", 1, 10.0, 0.0, True),
        ("B", at(2025, 2, 7, 1), "GBP", 1, 10.0, 0.0, True),
    ]
    sales = spark.createDataFrame(
        lines, "sku_id string, order_timestamp timestamp, currency_code string, fulfilled_qty long, price double, discount double, is_valid_record boolean"
    )
    sales = sales.withColumns({"unit_price_foreign": F.col("price").cast("decimal(38,9)"), "discount_amount_foreign": F.col("discount").cast("decimal(38,9)")})
    found = sorted(map(tuple, sales_revenue_converted(sales, rates).collect()))
    assert found == [
        ("A", day(2025, 1, 1), 3, 2500.0, 80.0, 2500.0 / 3, 2),
        ("B", day(2025, 2, 1), 0, None, None, None, 2),
    ]


def test_event_times_in_any_notation(spark):
    texts = {
        "1709633472": 1709633472,
        "1.709633472e9": 1709633472,
        "1709633472.0": 1709633472,
        '"1709633472"': 1709633472,
        '"1.7e9"': None,
        "1709633472.5": None,
        "1709633472000": None,
        "1e40": None,
        "true": None,
        "null": None,
        "{}": None,
    }
    df = spark.createDataFrame([(t, f'{{"t": {t}}}') for t in texts], "text string, payload string")
    found = df.select("text", F.unix_seconds(epoch_timestamp(parse_variant("payload"), "$.t"))).collect()
    assert {r[0]: r[1] for r in found} == texts


def test_small_rates_are_valid(spark):
    names = "rate_date_raw, base_currency_raw, target_currency_raw, exchange_rate_raw, source_system, record_updated_at, ingestion_timestamp, batch_id"
    when = "2025-03-03 00:00:00"
    rows = [(when, "VND", "INR", rate, "FX", when, when, "BATCH_202503_FX") for rate in ("0.0034", "-0.001", "0")]
    raw = spark.createDataFrame(rows, ", ".join(f"{n} string" for n in names.split(", ")))
    assert sorted((r.is_valid_record, r.exchange_rate) for r in clean_fx_rates(raw).collect()) == [(False, -0.0), (False, 0.0), (True, 0.0)]
