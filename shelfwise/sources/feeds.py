"""Raw feed catalogue, loaders and writers.

Every raw feed is a table of nullable strings: business columns end in
``_raw`` and four audit columns follow. Loading always applies an explicit
all-string schema, so no type is ever inferred and a column that is missing
from a file reads as NULL instead of shifting the rest.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

AUDIT_COLUMNS = ("source_system", "record_updated_at", "ingestion_timestamp", "batch_id")

# Business columns of each feed, in file order, without the ``_raw`` suffix.
FEED_COLUMNS: dict[str, tuple[str, ...]] = {
    "raw_sales_orders": (
        "order_id", "order_line", "order_timestamp", "sku_id", "warehouse_id", "ordered_qty",
        "fulfilled_qty", "unit_price_foreign", "discount_amount_foreign", "currency_code", "status",
        "cancel_reason", "customer_promised_delivery_date",
    ),
    "raw_fulfillment_events": (
        "order_id", "order_line", "event_timestamp", "warehouse_id", "event_type", "qty",
    ),
    "raw_inventory_movements": (
        "movement_id", "movement_timestamp", "sku_id", "from_warehouse_id", "to_warehouse_id",
        "movement_type", "quantity", "reference_id", "transfer_id",
    ),
    "raw_inventory_snapshots": (
        "snapshot_date", "warehouse_id", "sku_id", "on_hand_qty", "reserved_qty", "damaged_qty",
        "source_timestamp",
    ),
    "raw_purchase_orders": (
        "po_id", "po_line", "po_date", "supplier_id", "sku_id", "warehouse_id", "ordered_qty",
        "unit_cost_foreign", "currency_code", "expected_delivery_date", "supplier_promised_ship_date",
        "status",
    ),
    "raw_inbound_shipments": (
        "shipment_id", "po_id", "tracking_id", "carrier_id", "supplier_handover_date", "ship_date",
        "expected_arrival_date", "destination_warehouse_id",
    ),
    "raw_carrier_telemetry": ("tracking_id", "shipment_id", "carrier_payload"),
    "raw_goods_receipts": (
        "receipt_id", "po_id", "sku_id", "warehouse_id", "actual_receipt_date", "putaway_date",
        "received_qty", "rejected_qty", "wms_bin_location",
    ),
    "raw_product_master": (
        "sku_id", "category", "brand", "pack_size", "product_status", "effective_from", "effective_to",
        "is_current",
    ),
    "raw_sku_supplier_policy": (
        "supplier_id", "sku_id", "warehouse_id", "lead_time_days", "moq", "reorder_point",
        "safety_stock", "unit_cost_foreign", "currency_code", "effective_from", "effective_to",
        "is_current",
    ),
    "raw_supplier_master": ("supplier_id", "supplier_name", "country", "timezone", "status"),
    "raw_warehouse_master": (
        "warehouse_id", "warehouse_name", "region", "timezone", "capacity_units", "active_flag",
    ),
    "raw_fx_rates": ("rate_date", "base_currency", "target_currency", "exchange_rate"),
}

FEEDS = tuple(FEED_COLUMNS)


def raw_column_names(feed: str) -> list[str]:
    return [f"{c}_raw" for c in FEED_COLUMNS[feed]] + list(AUDIT_COLUMNS)


def feed_schema(feed: str) -> T.StructType:
    """Explicit all-string schema of a raw feed."""
    return T.StructType([T.StructField(n, T.StringType(), True) for n in raw_column_names(feed)])


def feed_path(feeds_dir: str, feed: str, fmt: str = "parquet") -> str:
    return os.path.join(feeds_dir, f"{feed}.{fmt}") if fmt == "parquet" else os.path.join(feeds_dir, feed)


def read_feed(spark: SparkSession, feeds_dir: str, feed: str, fmt: str = "parquet") -> DataFrame:
    """Load one raw feed with its all-string schema from Parquet or a CSV folder with a header."""
    schema = feed_schema(feed)
    if fmt == "parquet":
        return spark.read.schema(schema).parquet(feed_path(feeds_dir, feed, fmt))
    if fmt == "csv":
        return read_csv(spark, feed_path(feeds_dir, feed, fmt), schema)
    raise ValueError(f"unsupported feed format: {fmt}")


# CSV options that keep every value byte for byte: quotes are doubled inside
# quoted fields, white space is never trimmed and quoted fields may span lines.
CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a CSV folder with a header row against an explicit schema (no inference)."""
    return spark.read.schema(schema).options(**CSV_OPTIONS).option("mode", "PERMISSIVE").csv(path)


def write_csv(df: DataFrame, path: str) -> None:
    """Write a feed as a CSV folder with a header, quoting every field so payloads survive."""
    df.write.mode("errorifexists").options(**CSV_OPTIONS).option("quoteAll", "true").csv(path)
