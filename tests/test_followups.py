"""Hand-written cases for follow-up reports and forecast accuracy."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from shelfwise.plans import followups
from shelfwise.plans.forecast import holdout_accuracy


def valid(spark, rows, schema):
    return spark.createDataFrame(rows, schema).withColumn("is_valid_record", F.lit(True))


def day(number: int, hour: int = 0) -> dt.datetime:
    return dt.datetime(2024, 3, number, hour, tzinfo=dt.timezone.utc)


def test_order_lines_against_warehouse_events(spark):
    sales = valid(
        spark,
        [("a", 1, 10, 8, day(5)), ("b", 1, 2, 2, day(5))],
        "order_id string, order_line long, ordered_qty long, fulfilled_qty long, customer_promised_delivery_date timestamp",
    )
    shipped = ("a", 1, day(6), "w", "SHIPPED", 6)
    events = [shipped, shipped, ("a", 1, day(4), None, "ALLOCATED", 8), ("z", 1, day(4), "w", "SHIPPED", 1)]
    events = valid(spark, events, "order_id string, order_line long, event_timestamp timestamp, warehouse_id string, event_type string, qty long")
    found = {r.order_id: r for r in followups.order_fulfillment(sales, events).collect()}
    assert (found["a"].allocated_qty, found["a"].shipped_qty, found["a"].gap_qty, found["a"].shipped_late) == (8, 6, 2, True)
    assert (found["b"].shipped_qty, found["b"].gap_qty, found["b"].shipped_late) == (0, 2, None)
    assert len(found) == 2


def test_only_stock_loses_sales(spark):
    rows = [
        ("i", day(1), "EUR", 10, 4, 2.5, "PARTIAL", None),
        ("i", day(9), "EUR", 3, 0, 1.0, "CANCELLED", "OUT_OF_STOCK"),
        ("i", day(9), "EUR", 3, 0, 1.0, "CANCELLED", "CUSTOMER_REQUEST"),
        ("i", day(9), "USD", 3, 3, 1.0, "PARTIAL", None),
    ]
    schema = "sku_id string, order_timestamp timestamp, currency_code string, ordered_qty long, fulfilled_qty long, unit_price_foreign double, status string, cancel_reason string"
    found = followups.lost_sales_by_item(valid(spark, rows, schema)).collect()
    assert [tuple(r) for r in found] == [("i", dt.date(2024, 3, 1), "EUR", 2, 9, 18.0)]


def test_open_supply_counts_each_receipt_once(spark):
    orders = [("p", "i", "w", 100, day(2), "OPEN"), ("p", "i", "w", 50, day(4), "CLOSED"), ("p", "i", "w", 9, day(9), "CANCELLED"), ("q", "i", "w", 5, day(2), "CLOSED")]
    orders = valid(spark, orders, "po_id string, sku_id string, warehouse_id string, ordered_qty long, expected_delivery_date timestamp, status string")
    receipts = valid(spark, [("r", "p", "i", "w", 120)] * 2, "receipt_id string, po_id string, sku_id string, warehouse_id string, received_qty long")
    found = followups.open_purchase_orders(orders, receipts).collect()
    assert [tuple(r) for r in found] == [("p", "i", "w", 150, 120, 30, dt.date(2024, 3, 4))]


def test_transfers_with_missing_or_unequal_legs(spark):
    legs = [("1", "t", "TRANSFER_OUT", -20), ("2", "T", "TRANSFER_IN", 5), ("3", "u", "TRANSFER_OUT", -7), ("4", "u", "TRANSFER_IN", 6),
            ("5", "v", "TRANSFER_OUT", -1), ("6", "v", "TRANSFER_IN", 1), ("6", "v", "TRANSFER_IN", 1), ("7", None, "TRANSFER_IN", 1)]
    legs = valid(spark, legs, "movement_id string, transfer_id string, movement_type string, quantity long").withColumns(
        {"movement_timestamp": F.lit(day(1)), "sku_id": F.lit("i")} | {c: F.lit(None).cast("string") for c in ("from_warehouse_id", "to_warehouse_id", "reference_id")}
    )
    found = {r.transfer_id: (r.issue, r.missing_qty) for r in followups.unmatched_transfers(legs).collect()}
    assert found == {"t": ("MISSING_IN", 20), "T": ("MISSING_OUT", -5), "u": ("QUANTITY_MISMATCH", 1)}


def test_milestones_of_a_shipment(spark):
    events = [("k", "destination_arrival ", day(6, 1)), ("k", "CUSTOMS_HOLD", day(3)), ("k", "CUSTOMS_CLEARED", day(3, 6)), ("m", "DOCK_RECEIVED", day(1))]
    events = spark.createDataFrame(events, "tracking_id string, event_name string, event_timestamp timestamp")
    shipments = spark.createDataFrame([("k", "c2", day(4, 23)), ("k", "c1", day(3))], "tracking_id string, carrier_id string, expected_arrival_date timestamp")
    found = {r.tracking_id: r for r in followups.shipment_milestones(events, shipments).collect()}
    assert (found["k"].carrier_id, found["k"].customs_hold_hours, found["k"].arrival_delay_days) == ("c1", 6.0, 2)
    assert found["m"].carrier_id is None and found["m"].arrival_delay_days is None


def test_held_out_weeks_of_a_straight_line(spark):
    first = dt.date(2024, 1, 1)
    rows = [("up", first + dt.timedelta(i), i) for i in range(70)] + [("short", first + dt.timedelta(i), 1) for i in range(29)]
    found = holdout_accuracy(spark.createDataFrame(rows, "product_sk string, sale_date date, units long")).collect()
    assert [r.product_sk for r in found] == ["up"]
    actual = sum(range(42, 70))
    assert (found[0].train_days, found[0].actual_units, found[0].forecast_units, found[0].mae, found[0].mape) == (42, actual, actual, 0, 0)
    assert abs(found[0].baseline_wape - 28 * 28 / actual) < 1e-9
