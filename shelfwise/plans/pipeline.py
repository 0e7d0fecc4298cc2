"""Full refresh from raw feeds to risk tables, in dependency order.

Every run reads each raw feed once (all-string schema), writes every output
and publishes them together under their names. Each stored table is read back
before the next step uses it, which cuts the lineage and keeps the shared
tables (dimensions, facts, reconciliation, forecast) from being recomputed by
their several readers. Until a run has stored all its tables, readers see
those of the run before; a stopped run changes nothing and can be rerun.
"""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.operators.dedupe import keep_latest
from shelfwise.plans import staging
from shelfwise.plans.lineage import SupplyChain
from shelfwise.session import configure, work_dir
from shelfwise.sources.feeds import read_feed
from shelfwise.sources.tables import PublishedTables, Refresh

CLEAN_TABLES = (
    "clean_sales", "clean_fulfillments", "clean_movements", "clean_snapshots", "clean_purchase_orders",
    "clean_receipts", "clean_shipments", "clean_telemetry", "clean_suppliers", "clean_warehouses",
    "clean_product", "clean_policy",
)
#: Tables for reports and models, and the step that makes each, in order of dependency.
MARTS = {
    "dim_supplier": "dim_supplier",
    "dim_warehouse": "dim_warehouse",
    "dim_product": "dim_product",
    "fact_sales": "fact_sales",
    "fact_purchase_orders": "fact_purchase_orders",
    "fact_movements": "fact_movements",
    "fact_receipts": "fact_receipts",
    "fact_shipments": "fact_shipments",
    "fact_snapshots": "fact_snapshots",
    "fact_telemetry": "fact_telemetry",
    "recon_inventory": "recon_inventory",
    "recon_lead_times": "recon_lead_times",
    "demand_forecast_linear_weekly": "forecast",
    "replenishment_risk": "replenishment_risk",
    "daily_depletion": "daily_depletion",
}
#: The feeds that the marts are made of.
MART_FEEDS = (
    "raw_sales_orders", "raw_inventory_movements", "raw_inventory_snapshots", "raw_purchase_orders",
    "raw_inbound_shipments", "raw_carrier_telemetry", "raw_goods_receipts", "raw_product_master",
    "raw_supplier_master", "raw_warehouse_master",
)
LOAD = "ingestion_timestamp"


def _large_clean() -> dict[str, list[Column | str] | None]:
    """Clean tables that a refresh stores, so that a load only adds to them; with their key if they are deduplicated."""
    return {
        "clean_sales": list(staging.SALES_KEY),
        "clean_movements": None,
        "clean_snapshots": staging.snapshot_key(),
        "clean_purchase_orders": list(staging.PO_KEY),
    }


def _write(refresh: Refresh, chain: SupplyChain, tables: dict[str, str]) -> None:
    """Store tables in order; later ones are made from what is stored."""
    for name, step in tables.items():
        chain.__dict__[step] = refresh.write(getattr(chain, step), name)


def build_marts(spark: SparkSession, feeds_dir: str, out_dir: str, fmt: str = "parquet") -> DataFrame:
    """Rebuild every table from the raw feeds, publish them below ``out_dir`` and return the risk table."""
    configure(spark)
    tables = PublishedTables(spark, out_dir)
    refresh = tables.refresh()
    chain = SupplyChain(spark, feeds_dir, fmt=fmt, materialize=False)
    _write(refresh, chain, {name: name for name in CLEAN_TABLES} | MARTS)
    refresh.publish()
    return tables.read("replenishment_risk")


def publish_clean_views(clean: dict[str, DataFrame], out_dir: str) -> DataFrame:
    """Publish clean tables below ``out_dir``, open them as views of this session, and count their rows.

    Returns view_name and total_rows. Publishing again replaces the views.
    """
    spark = next(iter(clean.values())).sparkSession
    tables = PublishedTables(spark, out_dir)
    refresh = tables.refresh()
    for name, df in clean.items():
        refresh.write(df, name)
    refresh.publish()
    tables.open_views()
    counts = [spark.table(name).agg(F.lit(name).alias("view_name"), F.count(F.lit(1)).alias("total_rows")) for name in clean]
    return reduce(DataFrame.union, counts)


def newest_load(spark: SparkSession, feeds_dir: str) -> str | None:
    """The greatest load time over all feeds of the marts, as text."""
    loads = [read_feed(spark, feeds_dir, feed).agg(F.max(LOAD).alias(LOAD)) for feed in MART_FEEDS]
    return reduce(DataFrame.union, loads).agg(F.max(LOAD)).first()[0]


def with_load(clean: DataFrame, load: DataFrame, keys: list[Column | str] | None) -> DataFrame:
    """A clean table and the clean rows of a later load as one clean table.

    The newest state of a key among all rows is the newest of those two, so
    earlier rows need not be typed again.
    """
    rows = clean.unionByName(load)
    return keep_latest(rows, keys) if keys else rows


def _publish_marts(tables: PublishedTables, chain: SupplyChain) -> dict[str, DataFrame]:
    """Build the marts, publish them and return them as stored."""
    refresh = tables.refresh()
    _write(refresh, chain, {name: name for name in (*_large_clean(), "clean_warehouses")})
    _write(refresh, chain, MARTS)
    refresh.publish()
    return {name: tables.read(name) for name in MARTS}


def changed_rows(before: DataFrame, after: DataFrame, name: str) -> DataFrame:
    """How many rows two states of a table have, and how many only one of them has, repeats counted each time."""
    side = "__side"
    both = before.withColumn(side, F.lit(-1)).union(after.select(*before.columns).withColumn(side, F.lit(1)))
    sums = both.groupBy(*before.columns).agg(F.sum(side).alias("more"), F.count_if(F.col(side) < 0).alias("old"), F.count_if(F.col(side) > 0).alias("new"))
    return sums.agg(
        F.lit(name).alias("table_name"),
        *(F.coalesce(F.sum(c), F.lit(0)).alias(alias) for c, alias in (("old", "rows_before"), ("new", "rows_after"))),
        F.coalesce(F.sum(F.greatest("more", F.lit(0))), F.lit(0)).alias("rows_added"),
        F.coalesce(F.sum(F.greatest(-F.col("more"), F.lit(0))), F.lit(0)).alias("rows_removed"),
    )


def refresh_marts(spark: SparkSession, feeds_dir: str, out_dir: str) -> DataFrame:
    """Publish the marts as of the loads before the newest one, then with it, and report what it changed.

    A load can change old rows, as a late item version moves earlier facts to
    another version, so each mart is compared as a whole. Returns table_name,
    rows_before, rows_after, rows_added and rows_removed.
    """
    configure(spark)
    tables = PublishedTables(spark, out_dir)
    is_newest = F.col(LOAD).eqNullSafe(F.lit(newest_load(spark, feeds_dir)))
    before = _publish_marts(tables, SupplyChain(spark, feeds_dir, materialize=False, rows=~is_newest))
    load = SupplyChain(spark, feeds_dir, materialize=False, rows=is_newest)
    chain = SupplyChain(spark, feeds_dir, materialize=False)
    for name, keys in _large_clean().items():
        chain.__dict__[name] = with_load(tables.read(name), getattr(load, name), keys)
    after = _publish_marts(tables, chain)
    return reduce(DataFrame.union, [changed_rows(before[name], after[name], name) for name in MARTS])


def build_marts_job(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Full refresh of the tables published below the work folder; returns the risk table."""
    return build_marts(spark, feeds_dir, os.path.join(work_dir(spark), "shelfwise", "marts"))


def refresh_marts_job(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Bring the tables published below the work folder up to date with the newest load, and report its changes."""
    return refresh_marts(spark, feeds_dir, os.path.join(work_dir(spark), "shelfwise", "current_marts"))
