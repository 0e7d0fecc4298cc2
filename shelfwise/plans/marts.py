"""Star schema: dimensions and facts built from valid clean rows.

Facts that describe an item carry ``product_sk``, the version of the item in
force at the fact's own time (a point-in-time join against ``dim_product``).
An unmatched fact stays, with a NULL key; a fact inside two overlapping
versions appears twice, which ``audit_fanout`` exposes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.keys import version_key
from shelfwise.operators.quality import valid_only
from shelfwise.operators.temporal import point_in_time_join

DIM_SUPPLIER_COLUMNS = ("supplier_id", "supplier_name", "country", "timezone", "status")
DIM_WAREHOUSE_COLUMNS = ("warehouse_id", "warehouse_name", "region", "timezone", "capacity_units", "active_flag")
DIM_PRODUCT_COLUMNS = (
    "product_sk", "sku_id", "category", "brand", "pack_size", "product_status", "effective_from",
    "effective_to", "is_current",
)

FACT_SALES_COLUMNS = (
    "product_sk", "order_id", "order_line", "warehouse_id", "order_timestamp", "ordered_qty",
    "fulfilled_qty", "unit_price_foreign", "discount_amount_foreign", "currency_code", "status",
    "cancel_reason", "customer_promised_delivery_date",
)
FACT_PO_COLUMNS = (
    "product_sk", "po_id", "po_line", "po_date", "supplier_id", "warehouse_id", "ordered_qty",
    "unit_cost_foreign", "currency_code", "expected_delivery_date", "supplier_promised_ship_date", "status",
)
FACT_MOVEMENT_COLUMNS = (
    "product_sk", "movement_id", "movement_timestamp", "from_warehouse_id", "to_warehouse_id",
    "movement_type", "quantity", "reference_id", "transfer_id",
)
FACT_RECEIPT_COLUMNS = (
    "product_sk", "receipt_id", "po_id", "warehouse_id", "actual_receipt_date", "putaway_date",
    "received_qty", "rejected_qty", "wms_bin_location",
)
FACT_SHIPMENT_COLUMNS = (
    "shipment_id", "po_id", "tracking_id", "carrier_id", "supplier_handover_date", "ship_date",
    "expected_arrival_date", "destination_warehouse_id",
)
FACT_SNAPSHOT_COLUMNS = ("product_sk", "warehouse_id", "snapshot_date", "on_hand_qty", "reserved_qty", "damaged_qty")
FACT_TELEMETRY_COLUMNS = (
    "tracking_id", "shipment_id", "delivery_status", "event_name", "location", "exception_code",
    "event_timestamp",
)


def dim_supplier(clean: DataFrame) -> DataFrame:
    """Valid supplier rows; repeated ids are not merged."""
    return valid_only(clean, DIM_SUPPLIER_COLUMNS)


def dim_warehouse(clean: DataFrame) -> DataFrame:
    """Valid warehouse rows."""
    return valid_only(clean, DIM_WAREHOUSE_COLUMNS)


def dim_product(clean: DataFrame) -> DataFrame:
    """Valid item versions with a surrogate key per (SKU, start)."""
    return (
        clean.where(F.col("is_valid_record"))
        .withColumn("product_sk", version_key("sku_id", "effective_from"))
        .select(*DIM_PRODUCT_COLUMNS)
    )


def _versioned_fact(clean: DataFrame, dim: DataFrame, ts: str, columns: tuple[str, ...]) -> DataFrame:
    valid = clean.where(F.col("is_valid_record"))
    return point_in_time_join(valid, dim, "sku_id", ts).select(*columns)


def fact_sales(clean: DataFrame, dim: DataFrame) -> DataFrame:
    return _versioned_fact(clean, dim, "order_timestamp", FACT_SALES_COLUMNS)


def fact_purchase_orders(clean: DataFrame, dim: DataFrame) -> DataFrame:
    return _versioned_fact(clean, dim, "po_date", FACT_PO_COLUMNS)


def fact_movements(clean: DataFrame, dim: DataFrame) -> DataFrame:
    return _versioned_fact(clean, dim, "movement_timestamp", FACT_MOVEMENT_COLUMNS)


def fact_receipts(clean: DataFrame, dim: DataFrame) -> DataFrame:
    return _versioned_fact(clean, dim, "actual_receipt_date", FACT_RECEIPT_COLUMNS)


def fact_snapshots(clean: DataFrame, dim: DataFrame) -> DataFrame:
    return _versioned_fact(clean, dim, "snapshot_date", FACT_SNAPSHOT_COLUMNS)


def fact_shipments(clean: DataFrame) -> DataFrame:
    """Valid shipments; repeated shipments stay repeated unless the clean table was deduplicated."""
    return valid_only(clean, FACT_SHIPMENT_COLUMNS)


def fact_telemetry(clean: DataFrame) -> DataFrame:
    """Valid carrier milestone events, at most one per tracking id and event name."""
    return valid_only(clean, FACT_TELEMETRY_COLUMNS)
