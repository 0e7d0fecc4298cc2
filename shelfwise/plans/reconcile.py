"""Reconciliation models: stock and delivery lead times.

Every side is aggregated to the join grain before it is joined, so the joins
run over (warehouse x item version) or PO-line sized inputs, never raw facts,
and rows cannot multiply. NULL keys never match: a NULL warehouse or product
group stays its own row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.plans.staging import OUTBOUND_TYPES

PAIR = ("warehouse_id", "product_sk")

RECON_INVENTORY_COLUMNS = (
    "warehouse_id", "product_sk", "total_received_qty", "total_transferred_in_qty",
    "total_transferred_out_qty", "total_sold_qty", "calculated_physical_qty", "wms_reported_qty",
    "discrepancy_qty", "discrepancy_status",
)


def z(c: str) -> Column:
    """A summed quantity with a missing side counted as 0."""
    return F.coalesce(F.col(c), F.lit(0)).cast("long")


def discrepancy_status(diff: Column) -> Column:
    """``FALSE_STOCK`` when the system reports more than calculated, ``MISSING_STOCK`` when less."""
    return (
        F.when(diff > 0, F.lit("FALSE_STOCK"))
        .when(diff < 0, F.lit("MISSING_STOCK"))
        .otherwise(F.lit("ACCURATE"))
    )


def latest_snapshot(snapshots: DataFrame, ts: str = "snapshot_date") -> DataFrame:
    """Rows at the table-wide latest snapshot instant (a scalar subquery, not a driver collect)."""
    latest = snapshots.select(F.max(ts)).scalar()
    return snapshots.where(F.col(ts) == latest)


def stock_flows(receipts: DataFrame, sales: DataFrame, movements: DataFrame) -> dict[str, DataFrame]:
    """Per warehouse and item version: received, sold, and moved (in by destination, out by origin)."""
    received = receipts.groupBy(*PAIR).agg(F.sum("received_qty").alias("total_received_qty"))
    sold = sales.groupBy(*PAIR).agg(F.sum("fulfilled_qty").alias("total_sold_qty"))
    nothing = F.lit(None).cast("long")
    posts = F.array(
        F.struct(F.col("to_warehouse_id").alias("warehouse_id"), F.col("quantity").alias("moved_in"), nothing.alias("moved_out")),
        F.struct(F.col("from_warehouse_id").alias("warehouse_id"), nothing.alias("moved_in"), F.col("quantity").alias("moved_out")),
    )
    posted = movements.select("product_sk", F.inline(posts)).where(F.col("warehouse_id").isNotNull())
    moved = posted.groupBy(*PAIR).agg(
        F.sum("moved_in").alias("total_transferred_in_qty"), F.sum("moved_out").alias("total_transferred_out_qty")
    )
    return {"received": received, "sold": sold, "moved": moved}


def recon_inventory(
    receipts: DataFrame, sales: DataFrame, movements: DataFrame, snapshots: DataFrame
) -> DataFrame:
    """Stock implied by receipts, sales and movements against the latest warehouse snapshot.

    Rows come from a full outer join of the latest snapshot rows, receipt sums
    and sales sums on equal warehouse and item version; movement sums only
    attach. Movements are summed with their stored signs, inbound by
    destination and outbound by origin, and the outbound sum is subtracted.
    """
    flows = stock_flows(receipts, sales, movements)
    snap = latest_snapshot(snapshots).select(*PAIR, F.col("on_hand_qty").alias("wms_on_hand"))
    rows = (
        snap.join(flows["received"], list(PAIR), "full")
        .join(flows["sold"], list(PAIR), "full")
        .join(flows["moved"], list(PAIR), "left")
    )
    calc = (
        z("total_received_qty") + z("total_transferred_in_qty")
        - z("total_transferred_out_qty") - z("total_sold_qty")
    )
    return (
        rows.select(
            *PAIR,
            z("total_received_qty").alias("total_received_qty"),
            z("total_transferred_in_qty").alias("total_transferred_in_qty"),
            z("total_transferred_out_qty").alias("total_transferred_out_qty"),
            z("total_sold_qty").alias("total_sold_qty"),
            calc.alias("calculated_physical_qty"),
            z("wms_on_hand").alias("wms_reported_qty"),
        )
        .withColumn("discrepancy_qty", F.col("wms_reported_qty") - F.col("calculated_physical_qty"))
        .withColumn("discrepancy_status", discrepancy_status(F.col("discrepancy_qty")))
        .select(*RECON_INVENTORY_COLUMNS)
    )


def signed_ledger(movements: DataFrame) -> DataFrame:
    """Ledger sum per warehouse and item version: outbound types at the origin, all others at the destination."""
    counted_at = F.when(F.col("movement_type").isin(*OUTBOUND_TYPES), F.col("from_warehouse_id")).otherwise(
        F.col("to_warehouse_id")
    )
    return (
        movements.withColumn("warehouse_id", counted_at)
        .where(F.col("warehouse_id").isNotNull())
        .groupBy(*PAIR)
        .agg(F.sum("quantity").alias("ledger_qty"))
    )


def recon_inventory_signed_ledger(movements: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Snapshot stock against the movement ledger alone (the documented posting rule)."""
    snap = latest_snapshot(snapshots).select(*PAIR, F.col("on_hand_qty").alias("wms_on_hand"))
    rows = signed_ledger(movements).join(snap, list(PAIR), "full")
    calc = F.coalesce(F.col("ledger_qty"), F.lit(0)).cast("long")
    wms = F.coalesce(F.col("wms_on_hand"), F.lit(0)).cast("long")
    return (
        rows.select(*PAIR, calc.alias("calculated_physical_qty"), wms.alias("wms_reported_qty"))
        .withColumn("discrepancy_qty", F.col("wms_reported_qty") - F.col("calculated_physical_qty"))
        .withColumn("discrepancy_status", discrepancy_status(F.col("discrepancy_qty")))
    )


RECON_LEAD_TIME_COLUMNS = (
    "po_id", "product_sk", "ordered_qty", "received_qty", "shortage_qty", "supplier_delay_days",
    "carrier_delay_days", "fulfillment_status",
)


def receipt_rollup(receipts: DataFrame) -> DataFrame:
    """Last receipt time and total received per PO and item version."""
    return receipts.groupBy("po_id", "product_sk").agg(
        F.max("actual_receipt_date").alias("last_receipt_date"),
        F.sum("received_qty").alias("total_received_qty"),
    )


def shipment_rollup(shipments: DataFrame) -> DataFrame:
    """Independent maxima of the three shipment milestones per PO."""
    return shipments.groupBy("po_id").agg(
        F.max("supplier_handover_date").alias("handover_date"),
        F.max("ship_date").alias("ship_date"),
        F.max("expected_arrival_date").alias("expected_arrival_date"),
    )


def day_diff(later: str, earlier: str) -> Column:
    """Signed calendar days between the UTC dates of two instants; NULL when either is missing."""
    return F.datediff(F.to_date(later), F.to_date(earlier)).cast("long")


def recon_lead_times(orders: DataFrame, receipts: DataFrame, shipments: DataFrame) -> DataFrame:
    """Per PO line: received units, shortage, signed supplier and carrier delays and a status."""
    rows = (
        orders.select("po_id", "product_sk", "ordered_qty", "supplier_promised_ship_date")
        .join(receipt_rollup(receipts), ["po_id", "product_sk"], "left")
        .join(shipment_rollup(shipments), ["po_id"], "left")
    )
    received = F.coalesce(F.col("total_received_qty"), F.lit(0)).cast("long")
    out = rows.select(
        "po_id",
        "product_sk",
        F.col("ordered_qty").cast("long").alias("ordered_qty"),
        received.alias("received_qty"),
        (F.col("ordered_qty") - received).cast("long").alias("shortage_qty"),
        day_diff("handover_date", "supplier_promised_ship_date").alias("supplier_delay_days"),
        day_diff("last_receipt_date", "expected_arrival_date").alias("carrier_delay_days"),
        F.col("ship_date").isNull().alias("__no_ship"),
        F.col("last_receipt_date").isNull().alias("__no_receipt"),
    )
    status = (
        F.when(F.col("__no_ship"), F.lit("PENDING_SHIPMENT"))
        .when(F.col("__no_receipt"), F.lit("IN_TRANSIT"))
        .when(F.col("received_qty") < F.col("ordered_qty"), F.lit("SHORT_SHIPPED"))
        .when(F.col("supplier_delay_days") > 0, F.lit("SUPPLIER_LATE"))
        .when(F.col("carrier_delay_days") > 0, F.lit("CARRIER_LATE"))
        .otherwise(F.lit("ON_TIME"))
    )
    return out.withColumn("fulfillment_status", status).select(*RECON_LEAD_TIME_COLUMNS)
