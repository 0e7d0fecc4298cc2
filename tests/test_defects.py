"""Rebuilt feeds: cleaning reads them back, and finds what was planted in them."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from shelfwise.plans import defects, staging
from shelfwise.plans.jobs import dirty_columns_job, inject_anomalies_job, stamp_audit_columns_job
from shelfwise.plans.lineage import SupplyChain
from shelfwise.session import cut_lineage, ensure_checkpoint_dir
from shelfwise.sources.feeds import AUDIT_COLUMNS, FEED_COLUMNS


@pytest.fixture(scope="module")
def stamped(spark, data_dir):
    feeds = defects.stamped_feeds(SupplyChain(spark, os.path.join(data_dir, "sf0.01")))
    return {feed: cut_lineage(df) for feed, df in feeds.items()}


@pytest.fixture(scope="module")
def planted(stamped):
    return {feed: defects.render_feed(feed, df) for feed, df in defects.feeds_with_anomalies(stamped).items()}


def test_every_feed_is_rebuilt_with_its_own_columns(spark, data_dir):
    feeds = set(FEED_COLUMNS) - {"raw_fx_rates"}
    for job in (dirty_columns_job, stamp_audit_columns_job, inject_anomalies_job):
        found = job(spark, os.path.join(data_dir, "sf0.001"))
        assert {r.feed for r in found.select("feed").distinct().collect()} == feeds
    assert all(tuple(defects.BUILT_FEEDS[f].rendering) == FEED_COLUMNS[f] for f in feeds)
    assert found.where(F.greatest(*[F.col(c).isNull() for c in AUDIT_COLUMNS])).isEmpty()


def test_tables_that_are_read_once_are_not_stored(spark, data_dir):
    folder = ensure_checkpoint_dir(spark).removeprefix("file:")
    stored = {*os.listdir(folder)}
    dirty_columns_job(spark, os.path.join(data_dir, "sf0.001"))
    assert len({*os.listdir(folder)} - stored) <= 5  # of twelve


def test_cleaning_reads_rebuilt_feeds_back(stamped):
    types = {
        "raw_sales_orders": staging.SALES_TYPES, "raw_fulfillment_events": staging.FULFILLMENT_TYPES,
        "raw_inventory_movements": staging.MOVEMENT_TYPES, "raw_inventory_snapshots": staging.SNAPSHOT_TYPES,
        "raw_purchase_orders": staging.PO_TYPES, "raw_inbound_shipments": staging.SHIPMENT_TYPES,
        "raw_goods_receipts": staging.RECEIPT_TYPES, "raw_product_master": staging.PRODUCT_TYPES, "raw_sku_supplier_policy": staging.POLICY_TYPES,
    }
    for feed, readers in types.items():
        raw = defects.render_feed(feed, stamped[feed])
        read = raw.select(*[reader(F.col(f"{c}_raw")).alias(c) for c, reader in readers.items() if c != "cancel_reason"])
        assert read.exceptAll(stamped[feed].select(read.columns)).take(1) == [], feed
    events = staging.clean_telemetry(defects.render_feed("raw_carrier_telemetry", stamped["raw_carrier_telemetry"]))
    assert events.where("is_valid_record").count() == events.count() > 0


def test_cleaning_finds_each_planted_anomaly(stamped, planted):
    def reasons(clean):
        return {r.exception_reason for r in clean.select("exception_reason").distinct().collect()}

    assert "INVALID_FULFILLED_CANCELLED_ORDER" in reasons(staging.clean_sales(planted["raw_sales_orders"]))
    orders = staging.clean_purchase_orders(planted["raw_purchase_orders"])
    assert {"ORPHAN_RECEIPT", "TIMETRAVEL_RECEIPT"} <= reasons(staging.clean_receipts(planted["raw_goods_receipts"], orders))
    assert "INVALID_TIMETRAVEL_ARRIVAL" in reasons(staging.clean_shipments(planted["raw_inbound_shipments"]))
    for clean in (staging.clean_product(planted["raw_product_master"]), staging.clean_policy(planted["raw_sku_supplier_policy"])):
        assert not clean.where("scd_status = 'OVERLAP'").isEmpty()
    legs = stamped["raw_inventory_movements"].groupBy("movement_type").count()
    left = staging.clean_movements(planted["raw_inventory_movements"]).groupBy("movement_type").count()
    lost = {r.movement_type for r in legs.exceptAll(left).collect()}
    assert lost == {"TRANSFER_IN"}
    for feed in ("raw_sales_orders", "raw_inventory_snapshots", "raw_purchase_orders"):
        assert planted[feed].where("endswith(batch_id, '_LATE')").count() == planted[feed].count() - stamped[feed].count() > 0
