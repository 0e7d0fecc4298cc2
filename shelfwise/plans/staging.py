"""Staging: type, validate, quarantine and deduplicate each raw feed.

Each ``clean_<feed>(raw)`` takes the all-string raw DataFrame and returns the
typed business columns (``_raw`` suffix removed), the audit columns,
``is_valid_record`` and ``exception_reason``. Bad rows are flagged, never
deleted. Typing and rules are one narrow projection; only the deduplicating
feeds shuffle, once, on their key. Validity is never used to choose the
surviving state: a newer bad row hides an older good one.

Text treatments (see :mod:`shelfwise.functions.text`): ``norm`` trims and
upper-cases; ``id`` is ``norm`` with ``N/A`` as NULL; ``ref`` trims, keeps case
and nulls ``N/A`` and ``''``; ``blank`` is ``norm`` with ``''`` as NULL.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.casts import (
    boolean_text,
    decimal_number,
    float_number,
    strict_boolean,
    strict_whole_number,
    whole_number,
)
from shelfwise.functions.json import epoch_timestamp, parse_variant, scalar_text, variant_array
from shelfwise.functions.money import parse_money
from shelfwise.functions.text import batch_prefix, blank_text, id_text, missing, norm, ref_text
from shelfwise.functions.timestamps import parse_day_first, parse_month_first, parse_zoneless
from shelfwise.operators.dedupe import keep_latest
from shelfwise.operators.quality import first_failing, quarantine
from shelfwise.operators.versioning import repair_versions

Typer = Callable[[Column], Column]

OUTBOUND_TYPES = ("SALE", "TRANSFER_OUT", "DAMAGE")
INBOUND_TYPES = ("OPENING_BALANCE", "RECEIPT", "TRANSFER_IN", "RETURN")

AUDIT_TS = ("record_updated_at", "ingestion_timestamp")


def _typed(raw: DataFrame, business: dict[str, Typer], audit: dict[str, Typer]) -> DataFrame:
    """Project raw text to typed columns: ``<c>_raw`` for business columns, audit columns by name."""
    cols = [fn(F.col(f"{c}_raw")).alias(c) for c, fn in business.items()]
    cols += [fn(F.col(c)).alias(c) for c, fn in audit.items()]
    return raw.select(*cols)


def _audit(ts: Typer = parse_day_first, source: Typer | None = norm) -> dict[str, Typer]:
    out: dict[str, Typer] = {}
    if source is not None:
        out["source_system"] = source
    out.update({"record_updated_at": ts, "ingestion_timestamp": ts, "batch_id": batch_prefix})
    return out


def _null(c: str) -> Column:
    return F.col(c).isNull()


def _audit_rules(batch: bool = True) -> list[tuple[str, Column]]:
    rules = [
        ("MISSING_RECORD_UPDATED_AT", _null("record_updated_at")),
        ("MISSING_INGESTION_TIMESTAMP", _null("ingestion_timestamp")),
    ]
    if batch:
        rules.append(("MISSING_BATCH_ID", missing("batch_id")))
    return rules


# ----------------------------------------------------------------------------- sales

SALES_TYPES: dict[str, Typer] = {
    "order_id": id_text,
    "order_line": whole_number,
    "order_timestamp": parse_day_first,
    "sku_id": id_text,
    "warehouse_id": id_text,
    "ordered_qty": whole_number,
    "fulfilled_qty": whole_number,
    "unit_price_foreign": parse_money,
    "discount_amount_foreign": parse_money,
    "currency_code": norm,
    "status": norm,
    "cancel_reason": blank_text,
    "customer_promised_delivery_date": parse_day_first,
}
SALES_KEY = ("order_id", "order_line")


def sales_rules() -> list[tuple[str, Column]]:
    return [
        ("MISSING_ORDER_ID", missing("order_id")),
        ("INVALID_ORDER_LINE", _null("order_line")),
        ("MISSING_ORDER_TIMESTAMP", _null("order_timestamp")),
        ("MISSING_SKU_ID", missing("sku_id")),
        # A NULL or N/A warehouse is allowed; only empty text fails.
        ("MISSING_WAREHOUSE_ID", F.col("warehouse_id") == F.lit("")),
        ("INVALID_ORDERED_QUANTITY", _null("ordered_qty")),
        ("INVALID_FULFILLED_QUANTITY", _null("fulfilled_qty")),
        ("INVALID_UNIT_PRICE", _null("unit_price_foreign")),
        ("INVALID_DISCOUNT_AMOUNT", _null("discount_amount_foreign")),
        ("MISSING_CURRENCY_CODE", missing("currency_code")),
        ("MISSING_STATUS", missing("status")),
        ("MISSING_CUSTOMER_PROMISED_DELIVERY_DATE", _null("customer_promised_delivery_date")),
        ("MISSING_SOURCE_SYSTEM", missing("source_system")),
        *_audit_rules(),
        (
            "INVALID_FULFILLED_CANCELLED_ORDER",
            (F.col("status") == F.lit("CANCELLED")) & (F.col("fulfilled_qty") > 0),
        ),
    ]


def type_sales(raw: DataFrame, money_mode: str = "comma_decimal") -> DataFrame:
    """Typed and flagged sales rows, one per raw row (no deduplication)."""
    types = dict(SALES_TYPES)
    if money_mode != "comma_decimal":
        types["unit_price_foreign"] = lambda c: parse_money(c, money_mode)
        types["discount_amount_foreign"] = lambda c: parse_money(c, money_mode)
    return quarantine(_typed(raw, types, _audit()), sales_rules())


def clean_sales(raw: DataFrame, money_mode: str = "comma_decimal") -> DataFrame:
    """Newest state of each order line, flagged; see :func:`type_sales`."""
    return keep_latest(type_sales(raw, money_mode), list(SALES_KEY))


# ----------------------------------------------------------------------------- fulfillments

FULFILLMENT_TYPES: dict[str, Typer] = {
    "order_id": norm,
    "order_line": whole_number,
    "event_timestamp": parse_month_first,
    "warehouse_id": norm,
    "event_type": norm,
    "qty": whole_number,
}


def clean_fulfillments(raw: DataFrame) -> DataFrame:
    """Warehouse events, ambiguous dates read month-first; every row kept."""
    typed = _typed(raw, FULFILLMENT_TYPES, _audit(ts=parse_month_first))
    return quarantine(
        typed,
        [
            ("MISSING_ORDER_ID", missing("order_id")),
            ("INVALID_ORDER_LINE", _null("order_line")),
            ("INVALID_QUANTITY", _null("qty")),
            ("MISSING_EVENT_TIMESTAMP", _null("event_timestamp")),
            *_audit_rules(batch=False),
        ],
    )


# ----------------------------------------------------------------------------- movements

MOVEMENT_TYPES: dict[str, Typer] = {
    "movement_id": norm,
    "movement_timestamp": parse_day_first,
    "sku_id": id_text,
    "from_warehouse_id": id_text,
    "to_warehouse_id": id_text,
    "movement_type": norm,
    "quantity": whole_number,
    "reference_id": ref_text,
    "transfer_id": ref_text,
}


def clean_movements(raw: DataFrame) -> DataFrame:
    """The signed stock ledger; sign rules by movement type come first. NULL warehouses are valid."""
    typed = _typed(raw, MOVEMENT_TYPES, _audit(ts=parse_zoneless))
    qty, kind = F.col("quantity"), F.col("movement_type")
    p = "INVALID_OR_MISSING_"
    return quarantine(
        typed,
        [
            ("INVALID_POSITIVE_QUANTITY", kind.isin(*OUTBOUND_TYPES) & (qty > 0)),
            ("INVALID_NEGATIVE_QUANTITY", kind.isin(*INBOUND_TYPES) & (qty < 0)),
            (p + "MOVEMENT_ID", missing("movement_id")),
            (p + "MOVEMENT_TIMESTAMP", _null("movement_timestamp")),
            (p + "SKU_ID", _null("sku_id")),
            (p + "MOVEMENT_TYPE", _null("movement_type")),
            (p + "QUANTITY", _null("quantity")),
            (p + "CLEAN_INGESTION_TIMESTAMP", _null("ingestion_timestamp")),
            (p + "CLEAN_BATCH_ID", _null("batch_id")),
        ],
    )


# ----------------------------------------------------------------------------- snapshots

SNAPSHOT_TYPES: dict[str, Typer] = {
    "snapshot_date": parse_day_first,
    "warehouse_id": id_text,
    "sku_id": id_text,
    "on_hand_qty": whole_number,
    "reserved_qty": whole_number,
    "damaged_qty": whole_number,
    "source_timestamp": id_text,
}


def type_snapshots(raw: DataFrame) -> DataFrame:
    """Typed and flagged snapshot rows, one per raw row; ``source_timestamp`` stays text."""
    typed = _typed(raw, SNAPSHOT_TYPES, _audit(source=None))
    return quarantine(
        typed,
        [
            ("MISSING_SNAPSHOT_DATE", _null("snapshot_date")),
            ("MISSING_WAREHOUSE_ID", missing("warehouse_id")),
            ("MISSING_SKU_ID", missing("sku_id")),
            ("INVALID_ON_HAND_QUANTITY", _null("on_hand_qty")),
            ("INVALID_RESERVED_QUANTITY", _null("reserved_qty")),
            ("INVALID_DAMAGED_QUANTITY", _null("damaged_qty")),
            ("MISSING_SOURCE_TIMESTAMP", _null("source_timestamp")),
            *_audit_rules(),
            ("NEGATIVE_ON_HAND_QTY", F.col("on_hand_qty") < 0),
            ("NEGATIVE_RESERVED_QTY", F.col("reserved_qty") < 0),
            ("NEGATIVE_DAMAGED_QTY", F.col("damaged_qty") < 0),
        ],
    )


def snapshot_key() -> list[Column]:
    """Snapshot identity: warehouse, item and UTC snapshot day."""
    return [F.col("warehouse_id"), F.col("sku_id"), F.to_date("snapshot_date")]


def clean_snapshots(raw: DataFrame) -> DataFrame:
    """One row per warehouse, item and UTC snapshot day: the newest resend wins."""
    return keep_latest(type_snapshots(raw), snapshot_key())


# ----------------------------------------------------------------------------- purchase orders

PO_TYPES: dict[str, Typer] = {
    "po_id": id_text,
    "po_line": whole_number,
    "po_date": parse_day_first,
    "supplier_id": norm,
    "sku_id": id_text,
    "warehouse_id": id_text,
    "ordered_qty": whole_number,
    "unit_cost_foreign": parse_money,
    "currency_code": norm,
    "expected_delivery_date": parse_day_first,
    "supplier_promised_ship_date": parse_day_first,
    "status": norm,
}
PO_KEY = ("po_id", "po_line")


def type_purchase_orders(raw: DataFrame) -> DataFrame:
    typed = _typed(raw, PO_TYPES, _audit())
    return quarantine(
        typed,
        [
            ("MISSING_PO_ID", missing("po_id")),
            ("INVALID_PO_LINE", _null("po_line")),
            ("MISSING_PO_DATE", _null("po_date")),
            ("MISSING_SUPPLIER_ID", missing("supplier_id")),
            ("MISSING_SKU_ID", missing("sku_id")),
            ("MISSING_WAREHOUSE_ID", missing("warehouse_id")),
            ("INVALID_ORDERED_QUANTITY", _null("ordered_qty")),
            ("INVALID_UNIT_COST", _null("unit_cost_foreign")),
            ("MISSING_CURRENCY_CODE", missing("currency_code")),
            ("MISSING_EXPECTED_DELIVERY_DATE", _null("expected_delivery_date")),
            ("MISSING_PROMISED_SHIP_DATE", _null("supplier_promised_ship_date")),
            ("MISSING_STATUS", missing("status")),
            ("MISSING_SOURCE_SYSTEM", missing("source_system")),
            *_audit_rules(),
        ],
    )


def clean_purchase_orders(raw: DataFrame) -> DataFrame:
    """Newest state of each PO line, flagged."""
    return keep_latest(type_purchase_orders(raw), list(PO_KEY))


# ----------------------------------------------------------------------------- receipts

RECEIPT_TYPES: dict[str, Typer] = {
    "receipt_id": id_text,
    "po_id": id_text,
    "sku_id": id_text,
    "warehouse_id": id_text,
    "actual_receipt_date": parse_day_first,
    "putaway_date": parse_day_first,
    "received_qty": whole_number,
    "rejected_qty": whole_number,
    "wms_bin_location": norm,
}
RECEIPT_KEY = ("receipt_id", "sku_id")


def receipt_stage_one_rules() -> list[tuple[str, Column]]:
    return [
        ("MISSING_RECEIPT_ID", missing("receipt_id")),
        ("MISSING_PO_ID", missing("po_id")),
        ("MISSING_SKU_ID", missing("sku_id")),
        ("MISSING_WAREHOUSE_ID", missing("warehouse_id")),
        ("MISSING_ACTUAL_RECEIPT_DATE", _null("actual_receipt_date")),
        ("MISSING_PUTAWAY_DATE", _null("putaway_date")),
        ("INVALID_RECEIVED_QUANTITY", _null("received_qty")),
        ("INVALID_REJECTED_QUANTITY", _null("rejected_qty")),
        ("MISSING_WMS_BIN_LOCATION", missing("wms_bin_location")),
        ("MISSING_SOURCE_SYSTEM", missing("source_system")),
        *_audit_rules(),
    ]


def dedupe_receipts(raw: DataFrame) -> DataFrame:
    """Typed receipts, newest state per receipt and item, before the PO cross-check."""
    return keep_latest(_typed(raw, RECEIPT_TYPES, _audit()), list(RECEIPT_KEY))


def clean_receipts(raw: DataFrame, clean_pos: DataFrame) -> DataFrame:
    """Receipts with two-stage quarantine; stage two checks each PO line with the same PO and item.

    Every clean PO row counts as a parent, valid or not, and a receipt matching
    two PO lines appears twice. First-stage reasons win over second-stage ones.
    """
    receipts = dedupe_receipts(raw)
    stage_one = first_failing(receipt_stage_one_rules())
    parents = clean_pos.select(
        F.col("po_id").alias("__po_id"),
        F.col("sku_id").alias("__po_sku_id"),
        F.col("po_date").alias("__po_date"),
        F.lit(True).alias("__po_found"),
    )
    joined = receipts.join(
        parents,
        (receipts["po_id"] == parents["__po_id"]) & (receipts["sku_id"] == parents["__po_sku_id"]),
        "left",
    )
    stage_two = first_failing(
        [
            ("ORPHAN_RECEIPT", F.col("__po_found").isNull()),
            ("TIMETRAVEL_RECEIPT", F.col("actual_receipt_date") < F.col("__po_date")),
            ("INVALID_NEGATIVE_RECEIVED_QTY", F.col("received_qty") < 0),
            ("INVALID_NEGATIVE_REJECTED_QTY", F.col("rejected_qty") < 0),
            ("TIMETRAVEL_PUTAWAY_BEFORE_RECEIPT", F.col("putaway_date") < F.col("actual_receipt_date")),
        ]
    )
    reason = F.coalesce(stage_one, stage_two)
    return (
        joined.withColumn("exception_reason", reason)
        .withColumn("is_valid_record", F.col("exception_reason").isNull())
        .select(*receipts.columns, "is_valid_record", "exception_reason")
    )


# ----------------------------------------------------------------------------- shipments

SHIPMENT_TYPES: dict[str, Typer] = {
    "shipment_id": id_text,
    "po_id": id_text,
    "tracking_id": id_text,
    "carrier_id": id_text,
    "supplier_handover_date": parse_day_first,
    "ship_date": parse_day_first,
    "expected_arrival_date": parse_day_first,
    "destination_warehouse_id": id_text,
}
SHIPMENT_KEY = ("shipment_id", "po_id")


def clean_shipments(raw: DataFrame, dedupe: bool = False) -> DataFrame:
    """Inbound shipments with chronology rules. Repeats stay unless ``dedupe`` keeps the newest per shipment and PO."""
    typed = _typed(raw, SHIPMENT_TYPES, _audit(source=id_text))
    flagged = quarantine(
        typed,
        [
            ("MISSING_SHIPMENT_ID", missing("shipment_id")),
            ("MISSING_PO_ID", missing("po_id")),
            ("MISSING_TRACKING_ID", missing("tracking_id")),
            ("MISSING_CARRIER_ID", missing("carrier_id")),
            ("MISSING_SUPPLIER_HANDOVER_DATE", _null("supplier_handover_date")),
            ("MISSING_SHIP_DATE", _null("ship_date")),
            ("MISSING_EXPECTED_ARRIVAL_DATE", _null("expected_arrival_date")),
            ("MISSING_DESTINATION_WAREHOUSE_ID", missing("destination_warehouse_id")),
            ("MISSING_SOURCE_SYSTEM", missing("source_system")),
            *_audit_rules(),
            ("INVALID_TIMETRAVEL_ARRIVAL", F.col("expected_arrival_date") < F.col("ship_date")),
            ("INVALID_TIMETRAVEL_SHIP_DATE", F.col("ship_date") < F.col("supplier_handover_date")),
        ],
    )
    return keep_latest(flagged, list(SHIPMENT_KEY)) if dedupe else flagged


# ----------------------------------------------------------------------------- telemetry

TELEMETRY_COLUMNS = (
    "tracking_id", "shipment_id", "delivery_status", "event_name", "location", "exception_code",
    "event_timestamp", "source_system", "record_updated_at", "ingestion_timestamp", "batch_id",
)
TELEMETRY_KEY = ("tracking_id", "event_name")


def flatten_telemetry(raw: DataFrame) -> DataFrame:
    """One row per carrier event plus the payload's top-level fields, flagged.

    An empty, missing or unparsable event array gives one row with NULL event
    fields. ``event_position`` is the element's index, kept for deduplication.
    """
    v = parse_variant(F.col("carrier_payload_raw"))
    base = raw.select(
        id_text(F.col("tracking_id_raw")).alias("tracking_id"),
        id_text(F.col("shipment_id_raw")).alias("shipment_id"),
        scalar_text(v, "$.status").alias("delivery_status"),
        F.posexplode_outer(variant_array(v, "$.events")).alias("event_position", "__event"),
        id_text(F.col("source_system")).alias("source_system"),
        parse_day_first(F.col("record_updated_at")).alias("record_updated_at"),
        parse_day_first(F.col("ingestion_timestamp")).alias("ingestion_timestamp"),
        batch_prefix(F.col("batch_id")).alias("batch_id"),
    )
    ev = F.col("__event")
    typed = base.select(
        "tracking_id",
        "shipment_id",
        "delivery_status",
        scalar_text(ev, "$.event").alias("event_name"),
        scalar_text(ev, "$.location").alias("location"),
        scalar_text(ev, "$.exception_code").alias("exception_code"),
        epoch_timestamp(ev, "$.epoch_time").alias("event_timestamp"),
        "source_system",
        "record_updated_at",
        "ingestion_timestamp",
        "batch_id",
        "event_position",
    )
    return quarantine(
        typed,
        [
            ("MISSING_TRACKING_ID", _null("tracking_id")),
            ("MISSING_EVENT_TIMESTAMP", _null("event_timestamp")),
        ],
    )


def telemetry_newest() -> list[Column]:
    """Newest first: update time, then event time, then later position in the payload."""
    return [
        F.col("record_updated_at").desc_nulls_last(),
        F.col("event_timestamp").desc_nulls_last(),
        F.col("event_position").desc_nulls_last(),
    ]


def clean_telemetry(raw: DataFrame) -> DataFrame:
    """One event per tracking id and event name: newest update, then latest event time, then later position."""
    flat = flatten_telemetry(raw)
    kept = keep_latest(flat, list(TELEMETRY_KEY), newest=telemetry_newest())
    return kept.select(*TELEMETRY_COLUMNS, "is_valid_record", "exception_reason")


# ----------------------------------------------------------------------------- masters

SUPPLIER_TYPES: dict[str, Typer] = {
    "supplier_id": id_text,
    "supplier_name": id_text,
    "country": id_text,
    "timezone": norm,
    "status": norm,
}


def clean_suppliers(raw: DataFrame) -> DataFrame:
    """Supplier master; a missing name is valid."""
    return quarantine(
        _typed(raw, SUPPLIER_TYPES, _audit()),
        [("MISSING_SUPPLIER_ID", missing("supplier_id")), *_audit_rules(batch=False)],
    )


def clean_warehouses(raw: DataFrame) -> DataFrame:
    """Warehouse master; malformed capacity or active flag fails the whole job."""
    types: dict[str, Typer] = {
        "warehouse_id": norm,
        "warehouse_name": norm,
        "region": norm,
        "timezone": norm,
        "capacity_units": lambda c: strict_whole_number(c, "capacity_units"),
        "active_flag": lambda c: strict_boolean(c, "active_flag"),
    }
    return quarantine(
        _typed(raw, types, _audit()),
        [
            ("MISSING_WAREHOUSE_ID", missing("warehouse_id")),
            ("MISSING_WAREHOUSE_NAME", missing("warehouse_name")),
        ],
    )


PRODUCT_TYPES: dict[str, Typer] = {
    "sku_id": id_text,
    "category": norm,
    "brand": norm,
    "pack_size": norm,
    "product_status": norm,
    "effective_from": parse_day_first,
    "effective_to": parse_day_first,
    "is_current": boolean_text,
}
PRODUCT_COLUMNS = (
    "sku_id", "category", "brand", "pack_size", "product_status", "effective_from", "effective_to",
    "next_effective_from", "scd_status", "is_current", "source_system", "record_updated_at",
    "ingestion_timestamp", "batch_id",
)


def type_product(raw: DataFrame) -> DataFrame:
    return _typed(raw, PRODUCT_TYPES, _audit(ts=parse_zoneless))


def clean_product(raw: DataFrame, close_open: bool = False) -> DataFrame:
    """Item master with repaired version history; valid when the SKU is not NULL."""
    repaired = repair_versions(type_product(raw), ["sku_id"], close_open=close_open)
    return repaired.select(*PRODUCT_COLUMNS, F.col("sku_id").isNotNull().alias("is_valid_record"))


POLICY_TYPES: dict[str, Typer] = {
    "supplier_id": id_text,
    "sku_id": id_text,
    "warehouse_id": norm,
    "lead_time_days": whole_number,
    "moq": decimal_number,
    "reorder_point": decimal_number,
    "safety_stock": decimal_number,
    "unit_cost_foreign": decimal_number,
    "currency_code": norm,
    "effective_from": parse_day_first,
    "effective_to": parse_day_first,
    "is_current": boolean_text,
}
POLICY_KEY = ("supplier_id", "sku_id", "warehouse_id")
POLICY_COLUMNS = (
    "supplier_id", "sku_id", "warehouse_id", "lead_time_days", "moq", "reorder_point", "safety_stock",
    "unit_cost_foreign", "currency_code", "effective_from", "effective_to", "next_effective_from",
    "scd_status", "is_current", "source_system", "record_updated_at", "ingestion_timestamp", "batch_id",
)


def type_policy(raw: DataFrame) -> DataFrame:
    return _typed(raw, POLICY_TYPES, _audit(ts=parse_zoneless))


def clean_policy(raw: DataFrame) -> DataFrame:
    """Sourcing terms per supplier, item and warehouse with repaired versions; no flag, no reason."""
    return repair_versions(type_policy(raw), list(POLICY_KEY)).select(*POLICY_COLUMNS)


# ----------------------------------------------------------------------------- exchange rates

FX_COLUMNS = ("rate_date", "base_currency", "target_currency", "exchange_rate")


def clean_fx_rates(raw: DataFrame, scale: int = 2) -> DataFrame:
    """Daily exchange rates, rounded to ``scale`` places; repeated rows kept.

    An empty currency or source system is flagged with a reason but the row
    stays valid; only a missing date or rate, or audit gaps, invalidate it.
    """
    types: dict[str, Typer] = {
        "rate_date": parse_day_first,
        "base_currency": norm,
        "target_currency": norm,
        "exchange_rate": float_number,
    }
    typed = _typed(raw, types, _audit(ts=parse_zoneless))
    rules = [
        ("INVALID_OR_MISSING_RATE_DATE", _null("rate_date")),
        ("MISSING_BASE_CURRENCY", missing("base_currency")),
        ("MISSING_TARGET_CURRENCY", missing("target_currency")),
        ("INVALID_OR_MISSING_EXCHANGE_RATE", _null("exchange_rate") | (F.col("exchange_rate") <= 0)),
        ("MISSING_SOURCE_SYSTEM", missing("source_system")),
        *_audit_rules(batch=False),
    ]
    hard = F.col("rate_date").isNull() | F.col("exchange_rate").isNull() | (F.col("exchange_rate") <= 0)
    hard = hard | F.col("base_currency").isNull() | F.col("target_currency").isNull()
    hard = hard | F.col("source_system").isNull()
    hard = hard | F.col("record_updated_at").isNull() | F.col("ingestion_timestamp").isNull()
    judged = quarantine(typed, rules, valid=~hard)  # before rounding, which makes small rates 0
    return judged.withColumn("exchange_rate", F.round("exchange_rate", scale))
