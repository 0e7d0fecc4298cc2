"""Runnable jobs: each takes a session and a folder of raw feeds and returns a DataFrame.

Jobs whose output is a maintained table (clean tables, dimensions, facts,
reconciliations, forecast, risk and depletion) write it into a fresh run
folder below ``spark.checkpoint.dir`` and return the stored table. The
others return a lazy DataFrame for the caller to collect or write.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.functions.money import parse_money_comma_decimal, parse_money_separator_aware
from shelfwise.functions.timestamps import parse_day_first, parse_month_first
from shelfwise.plans import audits, defects, followups, forecast, purchasing, reports, risk, staging
from shelfwise.plans.lineage import SupplyChain
from shelfwise.session import configure, cut_lineage, run_dir
from shelfwise.sources.feeds import feed_schema, read_csv, read_feed, write_csv
from shelfwise.sources.tables import publish_run

# ----------------------------------------------------------------------------- parsers over a feed column


def _distinct_texts(df: DataFrame, *cols: str) -> DataFrame:
    texts = None
    for c in cols:
        part = df.select(F.col(c).alias("raw_text"))
        texts = part if texts is None else texts.unionByName(part)
    return texts.where(F.col("raw_text").isNotNull()).distinct()


def parse_timestamps_day_first_job(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Distinct sales order timestamp texts and their day-first UTC instants."""
    raw = read_feed(configure(spark), feeds_dir, "raw_sales_orders")
    texts = _distinct_texts(raw, "order_timestamp_raw")
    return texts.select("raw_text", parse_day_first("raw_text").alias("parsed"))


def parse_timestamps_month_first_job(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Distinct fulfillment event timestamp texts and their month-first UTC instants."""
    raw = read_feed(configure(spark), feeds_dir, "raw_fulfillment_events")
    texts = _distinct_texts(raw, "event_timestamp_raw")
    return texts.select("raw_text", parse_month_first("raw_text").alias("parsed"))


def parse_money_job(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Distinct sales money texts read the way the cleaning job reads them (every comma a decimal point)."""
    raw = read_feed(configure(spark), feeds_dir, "raw_sales_orders")
    texts = _distinct_texts(raw, "unit_price_foreign_raw", "discount_amount_foreign_raw")
    return texts.select("raw_text", parse_money_comma_decimal("raw_text").alias("amount"))


def parse_money_separator_aware_job(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Distinct sales money texts read with the last separator as the decimal mark."""
    raw = read_feed(configure(spark), feeds_dir, "raw_sales_orders")
    texts = _distinct_texts(raw, "unit_price_foreign_raw", "discount_amount_foreign_raw")
    return texts.select("raw_text", parse_money_separator_aware("raw_text").alias("amount"))


# ----------------------------------------------------------------------------- published tables


def _published(name: str, attr: str | None = None, **options):
    def job(spark: SparkSession, feeds_dir: str) -> DataFrame:
        chain = SupplyChain(spark, feeds_dir, **options)
        return publish_run(getattr(chain, attr or name), name)

    job.__name__ = f"{name}_job"
    job.__doc__ = f"Build ``{name}`` from the raw feeds, write it to a fresh run folder and return it."
    return job


clean_sales_job = _published("clean_sales")
clean_fulfillments_job = _published("clean_fulfillments")
clean_movements_job = _published("clean_movements")
clean_snapshots_job = _published("clean_snapshots")
clean_purchase_orders_job = _published("clean_purchase_orders")
clean_receipts_job = _published("clean_receipts")
clean_shipments_job = _published("clean_shipments")
clean_shipments_dedup_job = _published("clean_shipments_dedup", "clean_shipments", dedupe_shipments=True)
clean_telemetry_job = _published("clean_telemetry")
clean_suppliers_job = _published("clean_suppliers")
clean_warehouses_job = _published("clean_warehouses")
clean_product_job = _published("clean_product")
clean_product_close_open_job = _published("clean_product_close_open", "clean_product", close_open=True)
clean_policy_job = _published("clean_policy")

dim_supplier_job = _published("dim_supplier")
dim_warehouse_job = _published("dim_warehouse")
dim_product_job = _published("dim_product")
fact_sales_job = _published("fact_sales")
fact_purchase_orders_job = _published("fact_purchase_orders")
fact_movements_job = _published("fact_movements")
fact_receipts_job = _published("fact_receipts")
fact_shipments_job = _published("fact_shipments")
fact_snapshots_job = _published("fact_snapshots")
fact_telemetry_job = _published("fact_telemetry")

recon_inventory_job = _published("recon_inventory")
recon_lead_times_job = _published("recon_lead_times")
demand_forecast_linear_weekly_job = _published("demand_forecast_linear_weekly", "forecast")
replenishment_risk_job = _published("replenishment_risk")
daily_depletion_job = _published("daily_depletion")


# ----------------------------------------------------------------------------- lazy results


def _lazy(attr: str, **options):
    def job(spark: SparkSession, feeds_dir: str) -> DataFrame:
        return getattr(SupplyChain(spark, feeds_dir, **options), attr)

    job.__name__ = f"{attr}_job"
    job.__doc__ = f"``{attr}`` computed from the raw feeds (lazy)."
    return job


recon_inventory_signed_ledger_job = _lazy("recon_inventory_signed_ledger")
daily_demand_job = _lazy("daily_demand")
daily_demand_filled_job = _lazy("daily_demand_filled")
forecast_calendar_job = _lazy("forecast_calendar")
scenario_inbound_job = _lazy("scenario_inbound")


def demand_forecast_job(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """30-day forecast with the changepoint trend and weekly Fourier season (grouped pandas per version)."""
    return SupplyChain(spark, feeds_dir).demand_forecast("trend_seasonal")


def demand_forecast_changepoint_job(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """30-day forecast with an L1-penalised changepoint trend and weekday levels."""
    return SupplyChain(spark, feeds_dir).demand_forecast("changepoint")


def forecast_total_job(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return risk.forecast_total(SupplyChain(spark, feeds_dir).forecast)


def reorder_quantity_job(spark: SparkSession, feeds_dir: str) -> DataFrame:
    chain = SupplyChain(spark, feeds_dir)
    return risk.reorder_quantity(chain.replenishment_risk, chain.forecast)


def revenue_at_risk_job(spark: SparkSession, feeds_dir: str) -> DataFrame:
    chain = SupplyChain(spark, feeds_dir)
    return risk.revenue_at_risk(chain.replenishment_risk, chain.forecast)


def risk_overview_job(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return reports.risk_overview(SupplyChain(spark, feeds_dir).scored)


def risk_status_breakdown_job(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return reports.risk_status_breakdown(SupplyChain(spark, feeds_dir).replenishment_risk)


def top_skus_at_risk_job(spark: SparkSession, feeds_dir: str, k: int = 10) -> DataFrame:
    chain = SupplyChain(spark, feeds_dir)
    revenue = chain.scored.select("product_sk", "revenue_at_risk")
    return reports.top_skus_at_risk(revenue, chain.dim_product, k)


def buyer_action_list_job(spark: SparkSession, feeds_dir: str, statuses=None, max_days=None) -> DataFrame:
    chain = SupplyChain(spark, feeds_dir)
    return reports.buyer_action_list(chain.scored, chain.dim_product, statuses, max_days)


def sku_deep_dive_job(spark: SparkSession, feeds_dir: str, sku: str | None = None) -> DataFrame:
    chain = SupplyChain(spark, feeds_dir)
    return reports.sku_deep_dive(chain.daily_depletion, chain.scored, chain.dim_product, sku)


def inventory_discrepancy_summary_job(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return reports.inventory_discrepancy_summary(SupplyChain(spark, feeds_dir).recon_inventory)


def lead_time_status_by_supplier_job(spark: SparkSession, feeds_dir: str) -> DataFrame:
    chain = SupplyChain(spark, feeds_dir)
    return reports.lead_time_status_by_supplier(chain.recon_lead_times, chain.fact_purchase_orders)


def supplier_fill_rate_job(spark: SparkSession, feeds_dir: str) -> DataFrame:
    chain = SupplyChain(spark, feeds_dir)
    return reports.supplier_fill_rate(chain.recon_lead_times, chain.fact_purchase_orders)


def recon_order_fulfillment_job(spark: SparkSession, feeds_dir: str) -> DataFrame:
    chain = SupplyChain(spark, feeds_dir)
    return followups.order_fulfillment(chain.clean_sales, chain.clean_fulfillments)


def lost_sales_by_item_job(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return followups.lost_sales_by_item(SupplyChain(spark, feeds_dir).clean_sales)


def open_purchase_orders_job(spark: SparkSession, feeds_dir: str) -> DataFrame:
    chain = SupplyChain(spark, feeds_dir)
    return followups.open_purchase_orders(chain.clean_purchase_orders, chain.clean_receipts)


def policy_reorder_plan_job(spark: SparkSession, feeds_dir: str) -> DataFrame:
    chain = SupplyChain(spark, feeds_dir)
    orders = followups.open_purchase_orders(chain.clean_purchase_orders, chain.clean_receipts)
    return purchasing.policy_reorder_plan(chain.clean_policy, chain.clean_snapshots, orders)


def unmatched_transfers_job(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return followups.unmatched_transfers(SupplyChain(spark, feeds_dir).clean_movements)


def shipment_milestones_job(spark: SparkSession, feeds_dir: str) -> DataFrame:
    chain = SupplyChain(spark, feeds_dir)
    return followups.shipment_milestones(chain.fact_telemetry, chain.fact_shipments)


def forecast_holdout_accuracy_job(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return forecast.holdout_accuracy(SupplyChain(spark, feeds_dir).daily_demand_filled)


def approx_supplier_delay_quantiles_job(spark: SparkSession, feeds_dir: str) -> DataFrame:
    chain = SupplyChain(spark, feeds_dir)
    return reports.approx_delay_quantiles(
        chain.recon_lead_times, chain.fact_purchase_orders, "supplier_id", "supplier_delay_days"
    )


def approx_carrier_delay_quantiles_job(spark: SparkSession, feeds_dir: str) -> DataFrame:
    chain = SupplyChain(spark, feeds_dir)
    return reports.approx_delay_quantiles(
        chain.recon_lead_times, chain.fact_shipments, "carrier_id", "carrier_delay_days"
    )


def approx_distinct_orders_by_item_job(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return reports.approx_distinct_orders_by_item(SupplyChain(spark, feeds_dir).clean_sales)


# ----------------------------------------------------------------------------- audits

FANOUT_FACTS = (
    ("fact_sales", "clean_sales"),
    ("fact_purchase_orders", "clean_purchase_orders"),
    ("fact_movements", "clean_movements"),
    ("fact_receipts", "clean_receipts"),
    ("fact_snapshots", "clean_snapshots"),
)
QUARANTINE_FEEDS = (
    "clean_sales", "clean_fulfillments", "clean_movements", "clean_snapshots", "clean_purchase_orders",
    "clean_receipts", "clean_shipments", "clean_telemetry", "clean_suppliers", "clean_warehouses",
)


def audit_fanout_job(spark: SparkSession, feeds_dir: str) -> DataFrame:
    chain = SupplyChain(spark, feeds_dir, share_clean=True)
    return audits.audit_fanout({f: (getattr(chain, c), getattr(chain, f)) for f, c in FANOUT_FACTS})


def audit_unmatched_keys_job(spark: SparkSession, feeds_dir: str) -> DataFrame:
    chain = SupplyChain(spark, feeds_dir)
    return audits.audit_unmatched_keys({f: getattr(chain, f) for f, _ in FANOUT_FACTS})


def audit_scd_overlaps_job(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return audits.audit_scd_overlaps(SupplyChain(spark, feeds_dir).dim_product)


def audit_quarantine_reasons_job(spark: SparkSession, feeds_dir: str) -> DataFrame:
    chain = SupplyChain(spark, feeds_dir, share_clean=True)
    return audits.audit_quarantine_reasons({f: getattr(chain, f) for f in QUARANTINE_FEEDS})


def quarantine_rate_by_feed_job(spark: SparkSession, feeds_dir: str) -> DataFrame:
    chain = SupplyChain(spark, feeds_dir)
    return audits.quarantine_rate_by_feed(chain.clean_tables())


def dedup_superseded_rows_job(spark: SparkSession, feeds_dir: str) -> DataFrame:
    chain = SupplyChain(spark, feeds_dir)
    pairs = {
        "clean_sales": (chain.raw("raw_sales_orders"), chain.clean_sales),
        "clean_purchase_orders": (chain.raw("raw_purchase_orders"), chain.clean_purchase_orders),
        "clean_receipts": (chain.raw("raw_goods_receipts"), staging.dedupe_receipts(chain.raw("raw_goods_receipts"))),
        "clean_snapshots": (chain.raw("raw_inventory_snapshots"), chain.clean_snapshots),
        "clean_telemetry": (staging.flatten_telemetry(chain.raw("raw_carrier_telemetry")), chain.clean_telemetry),
        "clean_product": (chain.raw("raw_product_master"), chain.clean_product),
        "clean_policy": (chain.raw("raw_sku_supplier_policy"), chain.clean_policy),
    }
    return audits.dedup_superseded_rows(pairs)


# ----------------------------------------------------------------------------- feed export


def csv_feed_round_trip_job(spark: SparkSession, feeds_dir: str, feed: str = "raw_carrier_telemetry") -> DataFrame:
    """Export a raw feed as a CSV folder with a header and read it back with its all-string schema."""
    raw = read_feed(configure(spark), feeds_dir, feed)
    path = os.path.join(run_dir(spark, "csv_feed_round_trip"), feed)
    write_csv(raw, path)
    return read_csv(spark, path, feed_schema(feed))


# ----------------------------------------------------------------------------- dirty stand-in feeds


def _for_valid_rows(spark: SparkSession, feeds_dir: str) -> SupplyChain:
    """For jobs that read the valid rows of each clean table once: few of the tables need storing.

    Receipts read purchase orders too. The others are not deduplicated, so Spark
    would move the test for valid rows before the typing and type every row twice.
    """
    chain = SupplyChain(spark, feeds_dir)
    for name in ("clean_purchase_orders", "clean_fulfillments", "clean_movements", "clean_shipments"):
        setattr(chain, name, cut_lineage(getattr(chain, name)))
    return chain


def dirty_columns_job(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """The valid clean rows of all feeds rendered back as messy ``_raw`` text (dates, money, ids, statuses, names, tokens)."""
    return defects.all_feeds(defects.valid_feeds(_for_valid_rows(spark, feeds_dir)))


def stamp_audit_columns_job(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """All raw feeds rebuilt from their valid clean rows with freshly stamped audit columns."""
    return defects.all_feeds(defects.stamped_feeds(_for_valid_rows(spark, feeds_dir)))


def inject_anomalies_job(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """The rebuilt feeds with planted conflicts, orphans, time travel, lost transfer legs, version overlaps and late duplicates."""
    return defects.all_feeds(defects.feeds_with_anomalies(defects.stamped_feeds(SupplyChain(spark, feeds_dir, share_clean=True))))
