"""Turn clean tables back into dirty raw feeds, to exercise the cleaning jobs.

Source systems write one value many ways. These jobs render typed columns as
messy text and plant business anomalies, choosing affected rows by key
arithmetic (a 64-bit hash of the row's key columns modulo 1000), never by a
random generator, so the same input always yields the same feed on any
cluster layout.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.timestamps import SECONDS_PER_DAY, SERIAL_EPOCH_DAY
from shelfwise.plans.lineage import SupplyChain
from shelfwise.sources.feeds import AUDIT_COLUMNS, raw_column_names


def bucket(seed_cols: Sequence[str], salt: str) -> Column:
    """A stable number in [0, 1000) per row from its key columns and a salt."""
    return F.pmod(F.xxhash64(F.lit(salt), *[F.col(c) for c in seed_cols]), F.lit(1000))


def _instant_forms(c: Column, day: str = "yyyy-MM-dd") -> list[Column]:
    """One instant as feeds write it; the first form is the usual one."""
    seconds = F.unix_seconds(c)
    return [
        F.date_format(c, f"{day} HH:mm:ss"),
        F.date_format(c, f"{day}'T'HH:mm:ss'Z'"),
        seconds.cast("string"),
        F.format_string("%.10f", SERIAL_EPOCH_DAY + seconds / SECONDS_PER_DAY),
    ]


def _money_forms(c: Column) -> list[Column]:
    amount = c.cast("decimal(38,2)").cast("string")
    return [amount, F.translate(amount, ".", ","), F.concat(F.lit(" "), amount)]


def _word_forms(c: Column) -> list[Column]:
    return [c, F.lower(c), F.concat(F.lit(" "), c, F.lit(" ")), F.concat(F.lit("\t"), F.initcap(c))]


def _name_forms(c: Column) -> list[Column]:
    return [c, F.concat(F.lit(" "), F.lower(c), F.lit(" ")), F.replace(c, F.lit(" "), F.lit("  ")), F.initcap(c)]


def _padded(c: Column) -> list[Column]:
    text = c.cast("string")
    return [text, F.concat(F.lit(" "), text)]


#: Kind of value -> its forms, usual one first.
FORMS: dict[str, Callable[[Column], list[Column]]] = {
    "instant": _instant_forms,
    "money": _money_forms,
    "word": _word_forms,
    "name": _name_forms,
    "integer": _padded,
    "decimal": _padded,
    "text": _padded,
    "flag": lambda c: [*_padded(c), F.upper(c.cast("string"))],
    "optional_word": lambda c: _word_forms(F.coalesce(c, F.lit("N/A"))),
    "optional_text": lambda c: _padded(F.coalesce(c, F.lit("N/A"))),
    "optional": lambda c: [F.coalesce(c, F.lit(token)) for token in ("N/A", "", "null")],
}


def dirty_columns(df: DataFrame, spec: Mapping[str, str], seed_cols: Sequence[str], per_mille: int = 50) -> DataFrame:
    """Render each column of ``spec`` (name -> kind) as text in ``<name>_raw``; other columns stay.

    ``per_mille`` of the rows take one of the unusual forms of their kind, all equally often.
    """
    rendered = {}
    for name, kind in spec.items():
        usual, *others = FORMS[kind](F.col(name))
        draw = bucket(seed_cols, name)
        unusual = F.get(F.array(*others), (draw % len(others)).cast("int"))
        rendered[f"{name}_raw"] = F.when(draw < per_mille, unusual).otherwise(usual)
    return df.withColumns(rendered)


def stamp_audit_columns(
    df: DataFrame,
    source: str,
    event_col: str,
    feed: str,
    seed_cols: Sequence[str],
    load_at: str = "2026-02-03 03:15:00",
    most_lag_hours: int = 72,
) -> DataFrame:
    """Add source system, a lagged update time, the load time and a monthly batch id (typed).

    The update comes up to ``most_lag_hours`` after the event, evenly spread,
    but never after the load; the batch id names the event's month
    and the feed. Rows without an event time count as of the load. Render the instants with :func:`render_audit` to get text.
    """
    b = bucket(seed_cols, "audit")
    load = F.to_timestamp(F.lit(load_at))
    event = F.coalesce(F.col(event_col), load)
    updated = F.least(event + F.make_dt_interval(hours=(b % most_lag_hours).cast("int")), load)
    return df.select(
        *df.columns,
        F.lit(source).alias("source_system"),
        updated.alias("record_updated_at"),
        load.alias("ingestion_timestamp"),
        F.concat(F.lit("BATCH_"), F.date_format(event, "yyyyMM"), F.lit(f"_{feed.upper()}")).alias("batch_id"),
    )


def render_audit(df: DataFrame) -> DataFrame:
    """Audit instants as ``Y-m-d H:M:S`` text, as source systems send them."""
    return df.withColumns(
        {c: F.date_format(F.col(c), "yyyy-MM-dd HH:mm:ss") for c in ("record_updated_at", "ingestion_timestamp")}
    )


def inject_anomalies(
    df: DataFrame,
    seed_cols: Sequence[str],
    per_mille: int = 10,
    conflict: Mapping[str, Column] | None = None,
    orphan_col: str | None = None,
    time_travel: tuple[str, str] | None = None,
    late_duplicate_updated_col: str | None = None,
    drop_where: Column | None = None,
    overlap: tuple[str, str] | None = None,
) -> DataFrame:
    """Plant business anomalies into a built feed.

    * ``conflict``: column overrides that create a state conflict (e.g. a
      cancelled line with fulfilled units).
    * ``orphan_col``: a parent reference replaced by one that does not exist.
    * ``time_travel``: ``(later, earlier)`` — the later milestone moved before the earlier one.
    * ``drop_where``: rows lost in transit (e.g. inbound transfer legs), chosen among matching rows.
    * ``overlap``: ``(start, end)`` — chosen versions of more than ten days are
      sent again with a start ten days later; if they were open, they now end
      ten days after that start.
    * ``late_duplicate_updated_col``: chosen rows are sent again one day later
      with ``_LATE`` appended to the batch id.
    """
    out = df
    if conflict:
        hit = bucket(seed_cols, "conflict") < per_mille
        for c, value in conflict.items():
            out = out.withColumn(c, F.when(hit, value).otherwise(F.col(c)))
    if orphan_col:
        hit = bucket(seed_cols, "orphan") < per_mille
        out = out.withColumn(orphan_col, F.when(hit, F.concat(F.col(orphan_col), F.lit("-X"))).otherwise(F.col(orphan_col)))
    if time_travel:
        later, earlier = time_travel
        hit = bucket(seed_cols, "time_travel") < per_mille
        out = out.withColumn(later, F.when(hit, F.col(earlier) - F.expr("INTERVAL 2 DAYS")).otherwise(F.col(later)))
    if drop_where is not None:
        out = out.where(~(drop_where & (bucket(seed_cols, "lost") < per_mille * 5)))
    if overlap:
        start, end = overlap
        again = F.col(start) + F.expr("INTERVAL 10 DAYS")
        hit = (bucket(seed_cols, "overlap") < per_mille) & again.isNotNull() & (F.col(end).isNull() | (F.col(end) > again))
        closed = F.when(hit, F.coalesce(F.col(end), again + F.expr("INTERVAL 10 DAYS"))).otherwise(F.col(end))
        out = out.withColumn(end, closed).unionByName(out.where(hit).withColumn(start, again))
    if late_duplicate_updated_col:
        hit = bucket(seed_cols, "late") < per_mille
        late = out.where(hit).withColumn(
            late_duplicate_updated_col, F.col(late_duplicate_updated_col) + F.expr("INTERVAL 1 DAY")
        )
        if "batch_id" in out.columns:
            late = late.withColumn("batch_id", F.concat(F.col("batch_id"), F.lit("_LATE")))
        out = out.unionByName(late)
    return out


# ----------------------------------------------------------------------------- feeds built from clean tables


class BuiltFeed(NamedTuple):
    """How a raw feed is built from its clean table."""

    source: str
    event: str
    seed: tuple[str, ...]
    rendering: dict[str, str]


BUILT_FEEDS = {
    "raw_sales_orders": BuiltFeed("OMS_CORE", "order_timestamp", ("order_id", "order_line"), {
        "order_id": "word", "order_line": "integer", "order_timestamp": "instant", "sku_id": "word", "warehouse_id": "word",
        "ordered_qty": "integer", "fulfilled_qty": "integer", "unit_price_foreign": "money", "discount_amount_foreign": "money",
        "currency_code": "word", "status": "word", "cancel_reason": "optional", "customer_promised_delivery_date": "instant",
    }),
    "raw_fulfillment_events": BuiltFeed("OMS_CORE", "event_timestamp", ("order_id", "order_line", "event_timestamp", "event_type"), {
        "order_id": "word", "order_line": "integer", "event_timestamp": "instant", "warehouse_id": "word", "event_type": "word",
        "qty": "integer",
    }),
    "raw_inventory_movements": BuiltFeed("WMS_CORE", "movement_timestamp", ("movement_id",), {
        "movement_id": "word", "movement_timestamp": "instant", "sku_id": "word", "from_warehouse_id": "optional_word",
        "to_warehouse_id": "optional_word", "movement_type": "word", "quantity": "integer", "reference_id": "optional_text",
        "transfer_id": "optional_text",
    }),
    "raw_inventory_snapshots": BuiltFeed("WMS_CORE", "snapshot_date", ("snapshot_date", "warehouse_id", "sku_id"), {
        "snapshot_date": "instant", "warehouse_id": "word", "sku_id": "word", "on_hand_qty": "integer", "reserved_qty": "integer",
        "damaged_qty": "integer", "source_timestamp": "text",
    }),
    "raw_purchase_orders": BuiltFeed("ERP_CORE", "po_date", ("po_id", "po_line"), {
        "po_id": "word", "po_line": "integer", "po_date": "instant", "supplier_id": "word", "sku_id": "word", "warehouse_id": "word",
        "ordered_qty": "integer", "unit_cost_foreign": "money", "currency_code": "word", "expected_delivery_date": "instant",
        "supplier_promised_ship_date": "instant", "status": "word",
    }),
    "raw_inbound_shipments": BuiltFeed("TMS_CORE", "ship_date", ("shipment_id", "po_id"), {
        "shipment_id": "word", "po_id": "word", "tracking_id": "word", "carrier_id": "word", "supplier_handover_date": "instant",
        "ship_date": "instant", "expected_arrival_date": "instant", "destination_warehouse_id": "word",
    }),
    "raw_carrier_telemetry": BuiltFeed("CARRIER_API", "latest_event", ("tracking_id", "shipment_id"), {
        "tracking_id": "word", "shipment_id": "optional_word", "carrier_payload": "text",
    }),
    "raw_goods_receipts": BuiltFeed("WMS_CORE", "actual_receipt_date", ("receipt_id", "sku_id"), {
        "receipt_id": "word", "po_id": "word", "sku_id": "word", "warehouse_id": "word", "actual_receipt_date": "instant",
        "putaway_date": "instant", "received_qty": "integer", "rejected_qty": "integer", "wms_bin_location": "word",
    }),
    "raw_product_master": BuiltFeed("MDM_CORE", "effective_from", ("sku_id", "effective_from"), {
        "sku_id": "word", "category": "word", "brand": "word", "pack_size": "word", "product_status": "word",
        "effective_from": "instant", "effective_to": "instant", "is_current": "flag",
    }),
    "raw_sku_supplier_policy": BuiltFeed("MDM_CORE", "effective_from", ("supplier_id", "sku_id", "warehouse_id", "effective_from"), {
        "supplier_id": "optional_word", "sku_id": "optional_word", "warehouse_id": "word", "lead_time_days": "integer", "moq": "decimal",
        "reorder_point": "decimal", "safety_stock": "decimal", "unit_cost_foreign": "decimal", "currency_code": "word",
        "effective_from": "instant", "effective_to": "instant", "is_current": "flag",
    }),
    "raw_supplier_master": BuiltFeed("MDM_CORE", "changed_at", ("supplier_id",), {
        "supplier_id": "word", "supplier_name": "name", "country": "optional_word", "timezone": "word", "status": "word",
    }),
    "raw_warehouse_master": BuiltFeed("MDM_CORE", "changed_at", ("warehouse_id",), {
        "warehouse_id": "word", "warehouse_name": "name", "region": "word", "timezone": "word", "capacity_units": "integer",
        "active_flag": "flag",
    }),
}


def carrier_payloads(events: DataFrame) -> DataFrame:
    """Carrier events gathered into one JSON payload per tracking id, shipment and status, with the ``latest_event``."""
    event = F.struct(
        F.unix_seconds("event_timestamp").alias("epoch_time"), F.col("event_name").alias("event"), "location", "exception_code"
    )
    grouped = events.groupBy("tracking_id", "shipment_id", "delivery_status").agg(
        F.sort_array(F.collect_list(event)).alias("events"), F.max("event_timestamp").alias("latest_event")
    )
    payload = F.to_json(F.struct(F.col("delivery_status").alias("status"), "events"))
    return grouped.select("tracking_id", "shipment_id", payload.alias("carrier_payload"), "latest_event")


def valid_feeds(chain: SupplyChain) -> dict[str, DataFrame]:
    """The typed valid rows of every feed: its business columns and what its event time and anomalies need."""
    orders = chain.clean_purchase_orders.groupBy("po_id", "sku_id").agg(F.min("po_date").alias("po_date"))
    tables = {
        "raw_sales_orders": chain.clean_sales,
        "raw_fulfillment_events": chain.clean_fulfillments,
        "raw_inventory_movements": chain.clean_movements,
        "raw_inventory_snapshots": chain.clean_snapshots,
        "raw_purchase_orders": chain.clean_purchase_orders,
        "raw_inbound_shipments": chain.clean_shipments,
        "raw_carrier_telemetry": chain.clean_telemetry,
        "raw_goods_receipts": chain.clean_receipts,
        "raw_product_master": chain.clean_product,
        "raw_supplier_master": chain.clean_suppliers.withColumn("changed_at", F.col("record_updated_at")),
        "raw_warehouse_master": chain.clean_warehouses.withColumn("changed_at", F.col("record_updated_at")),
    }
    feeds = {feed: table.where("is_valid_record") for feed, table in tables.items()}
    feeds["raw_sku_supplier_policy"] = chain.clean_policy
    feeds["raw_carrier_telemetry"] = carrier_payloads(feeds["raw_carrier_telemetry"])
    business = {feed: feeds[feed].select(*{**built.rendering, built.event: ""}) for feed, built in BUILT_FEEDS.items()}
    # a receipt of two order lines stands in the clean table twice
    receipts = business["raw_goods_receipts"].dropDuplicates(["receipt_id", "sku_id"])
    return business | {"raw_goods_receipts": receipts.join(orders, ["po_id", "sku_id"], "left")}


def stamped_feeds(chain: SupplyChain) -> dict[str, DataFrame]:
    """:func:`valid_feeds` with audit columns stamped (still typed)."""
    return {
        feed: stamp_audit_columns(df, BUILT_FEEDS[feed].source, BUILT_FEEDS[feed].event, feed, BUILT_FEEDS[feed].seed)
        for feed, df in valid_feeds(chain).items()
    }


def feeds_with_anomalies(stamped: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """Each kind of anomaly planted in the feeds where it happens; the other feeds as they are.

    Versions are few, so more of them are chosen.
    """
    late = {"late_duplicate_updated_col": "record_updated_at"}
    cancelled = F.when(F.col("fulfilled_qty") > 0, F.lit("CANCELLED")).otherwise(F.col("status"))
    versions = {"overlap": ("effective_from", "effective_to"), "per_mille": 100}
    planted = {
        "raw_sales_orders": {"conflict": {"status": cancelled}, **late},
        "raw_inventory_movements": {"drop_where": F.col("movement_type") == "TRANSFER_IN"},
        "raw_inventory_snapshots": late,
        "raw_purchase_orders": late,
        "raw_inbound_shipments": {"time_travel": ("expected_arrival_date", "ship_date")},
        "raw_goods_receipts": {"orphan_col": "po_id", "time_travel": ("actual_receipt_date", "po_date")},
        "raw_product_master": versions,
        "raw_sku_supplier_policy": versions,
    }
    return {feed: inject_anomalies(df, BUILT_FEEDS[feed].seed, **planted.get(feed, {})) for feed, df in stamped.items()}


def render_feed(feed: str, df: DataFrame) -> DataFrame:
    """A typed feed as raw text; with its audit columns if it has been stamped."""
    rendered = dirty_columns(df, BUILT_FEEDS[feed].rendering, BUILT_FEEDS[feed].seed)
    stamped = set(AUDIT_COLUMNS) <= set(df.columns)
    return (render_audit(rendered) if stamped else rendered).select(
        *[c for c in raw_column_names(feed) if stamped or c not in AUDIT_COLUMNS]
    )


def all_feeds(feeds: Mapping[str, DataFrame]) -> DataFrame:
    """All ``feeds`` rendered into one table: ``feed`` names each row's feed, and columns that it lacks are null."""
    rendered = [render_feed(feed, df).select(F.lit(feed).alias("feed"), "*") for feed, df in feeds.items()]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), rendered)
