"""Reports that someone follows up: unfilled orders, lost sales, open supply, lost transfers, late shipments.

All of them read clean tables or facts and count each fact once, however
often a feed repeats it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.text import norm

OPEN_STATUSES = ("OPEN", "SHIPPED", "PARTIALLY_RECEIVED")
TRANSFER_COLUMNS = (
    "movement_id", "movement_timestamp", "sku_id", "from_warehouse_id", "to_warehouse_id", "movement_type",
    "quantity", "reference_id", "transfer_id",
)


def _sum_where(condition: Column, qty: str) -> Column:
    return F.coalesce(F.sum(F.when(condition, F.col(qty))), F.lit(0)).cast("long")


def order_fulfillment(clean_sales: DataFrame, clean_fulfillments: DataFrame) -> DataFrame:
    """Per valid order line: units the warehouse allocated, shipped and backordered, and whether it shipped late.

    Warehouse events that repeat in all their columns count once. Lines without
    events stay, with 0 units; ``shipped_late`` compares UTC dates.
    """
    events = clean_fulfillments.where("is_valid_record").select(
        "order_id", "order_line", "event_timestamp", "warehouse_id", "event_type", "qty"
    )
    kind = F.col("event_type")
    lines = events.distinct().groupBy("order_id", "order_line").agg(
        _sum_where(kind == "ALLOCATED", "qty").alias("allocated_qty"),
        _sum_where(kind == "SHIPPED", "qty").alias("shipped_qty"),
        _sum_where(kind == "BACKORDERED", "qty").alias("backordered_qty"),
        F.max(F.when(kind == "SHIPPED", F.col("event_timestamp"))).alias("last_shipped_at"),
    )
    units = {c: F.coalesce(c, F.lit(0)).cast("long") for c in ("allocated_qty", "shipped_qty", "backordered_qty")}
    late = F.to_date("last_shipped_at") > F.to_date("customer_promised_delivery_date")
    return clean_sales.where("is_valid_record").join(lines, ["order_id", "order_line"], "left").select(
        "order_id",
        "order_line",
        "ordered_qty",
        "fulfilled_qty",
        *[c.alias(name) for name, c in units.items()],
        (F.col("fulfilled_qty") - units["shipped_qty"]).alias("gap_qty"),
        "last_shipped_at",
        late.alias("shipped_late"),
    )


def lost_sales_by_item(clean_sales: DataFrame) -> DataFrame:
    """Units and revenue lost for want of stock, per item, UTC month and currency.

    Partly filled lines count, and cancelled ones if stock was the reason.
    Revenue is before discount.
    """
    lost = F.col("ordered_qty") - F.col("fulfilled_qty")
    no_stock = (F.col("status") == "CANCELLED") & (norm("cancel_reason") == "OUT_OF_STOCK")
    counted = clean_sales.where("is_valid_record").where((lost > 0) & ((F.col("status") == "PARTIAL") | no_stock))
    return counted.groupBy("sku_id", F.trunc("order_timestamp", "month").alias("month"), "currency_code").agg(
        F.count(F.lit(1)).alias("lost_lines"),
        F.sum(lost).alias("lost_units"),
        F.sum(lost * F.col("unit_price_foreign")).cast("double").alias("lost_revenue"),
    )


def open_purchase_orders(clean_purchase_orders: DataFrame, clean_receipts: DataFrame) -> DataFrame:
    """Units ordered but not yet received per PO, item and warehouse, and when they are expected.

    Cancelled lines never count. A PO's item shows while one of its lines is
    open, however overdue.
    """
    keys = ["po_id", "sku_id", "warehouse_id"]
    lines = clean_purchase_orders.where("is_valid_record").where(~F.col("status").eqNullSafe("CANCELLED"))
    ordered = lines.groupBy(*keys).agg(
        F.sum("ordered_qty").alias("ordered_qty"),
        F.to_date(F.max("expected_delivery_date")).alias("expected_date"),
        F.count_if(F.col("status").isin(*OPEN_STATUSES)).alias("open_lines"),
    )
    # a receipt repeats once for each order line with its item
    receipts = clean_receipts.where("is_valid_record").groupBy("receipt_id", *keys).agg(F.max("received_qty").alias("qty"))
    received = receipts.groupBy(*keys).agg(F.sum("qty").alias("received_qty"))
    rows = ordered.where("open_lines > 0").join(received, keys, "left")
    rows = rows.withColumn("received_qty", F.coalesce("received_qty", F.lit(0)).cast("long"))
    rows = rows.withColumn("open_qty", F.col("ordered_qty") - F.col("received_qty")).where("open_qty > 0")
    return rows.select(*keys, "ordered_qty", "received_qty", "open_qty", "expected_date")


def unmatched_transfers(clean_movements: DataFrame) -> DataFrame:
    """Transfers between warehouses of which a leg is missing or the quantities differ, per transfer and item."""
    out, into = F.col("movement_type") == "TRANSFER_OUT", F.col("movement_type") == "TRANSFER_IN"
    legs = clean_movements.where("is_valid_record").where((out | into) & F.col("transfer_id").isNotNull())
    pairs = legs.select(*TRANSFER_COLUMNS).distinct().groupBy("transfer_id", "sku_id").agg(
        (-_sum_where(out, "quantity")).alias("out_qty"),
        _sum_where(into, "quantity").alias("in_qty"),
        F.when(F.count_if(into) == 0, "MISSING_IN").when(F.count_if(out) == 0, "MISSING_OUT").alias("missing"),
    )
    differs = F.when(F.col("out_qty") != F.col("in_qty"), "QUANTITY_MISMATCH")
    return pairs.select(
        "transfer_id",
        "sku_id",
        F.coalesce("missing", differs).alias("issue"),
        "out_qty",
        "in_qty",
        (F.col("out_qty") - F.col("in_qty")).alias("missing_qty"),
    ).where("issue is not null")


def shipment_milestones(fact_telemetry: DataFrame, fact_shipments: DataFrame) -> DataFrame:
    """Per tracked shipment: carrier, milestone times, hours in customs and days after the expected arrival."""

    def latest(name: str) -> Column:
        return F.max(F.when(norm("event_name") == name, F.col("event_timestamp")))

    events = fact_telemetry.groupBy("tracking_id").agg(
        latest("SUPPLIER_HANDOVER").alias("handed_over_at"),
        latest("DESTINATION_ARRIVAL").alias("arrived_at"),
        latest("DOCK_RECEIVED").alias("dock_received_at"),
        ((F.unix_micros(latest("CUSTOMS_CLEARED")) - F.unix_micros(latest("CUSTOMS_HOLD"))) / 3.6e9).alias("customs_hold_hours"),
    )
    planned = fact_shipments.groupBy("tracking_id").agg(
        F.min("carrier_id").alias("carrier_id"), F.max("expected_arrival_date").alias("expected_arrival_date")
    )
    delay = F.datediff(F.to_date("arrived_at"), F.to_date("expected_arrival_date")).cast("long")
    return events.join(planned, "tracking_id", "left").select(
        "tracking_id",
        "carrier_id",
        "handed_over_at",
        "arrived_at",
        "dock_received_at",
        "customs_hold_hours",
        "expected_arrival_date",
        delay.alias("arrival_delay_days"),
    )
