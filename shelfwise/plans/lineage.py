"""The dependency graph from raw feeds to risk tables, as lazy DataFrames.

:class:`SupplyChain` wires the staging, mart, reconciliation, forecast and
risk jobs together over one folder of raw feeds. Every attribute is built
once per instance and stays lazy: nothing runs until an action, so Catalyst
sees each query whole, prunes unused columns down to the scan and reuses
identical exchanges within a plan.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession

from shelfwise.plans import forecast as fc
from shelfwise.plans import marts, reconcile, risk, staging
from shelfwise.session import configure, cut_lineage
from shelfwise.sources.feeds import read_feed


class SupplyChain:
    """Lazy tables of the whole pipeline over the raw feeds in ``feeds_dir``.

    ``materialize`` stores intermediates that several tables need. With
    ``share_clean`` that holds for the clean tables too, for jobs that read
    them and what is made of them. ``rows`` picks rows of every feed.
    """

    def __init__(
        self,
        spark: SparkSession,
        feeds_dir: str,
        fmt: str = "parquet",
        close_open: bool = False,
        dedupe_shipments: bool = False,
        forecast_model: str = "linear_weekly",
        materialize: bool = True,
        share_clean: bool = False,
        rows: Column | None = None,
    ):
        self.spark = configure(spark)
        self.feeds_dir = feeds_dir
        self.fmt = fmt
        self.close_open = close_open
        self.dedupe_shipments = dedupe_shipments
        self.forecast_model = forecast_model
        self.materialize = materialize
        self.share_clean = share_clean
        self.rows = rows

    def _shared(self, df: DataFrame) -> DataFrame:
        """Cut the lineage of an intermediate that several consumers read (see :func:`cut_lineage`)."""
        return cut_lineage(df) if self.materialize else df

    def _clean(self, df: DataFrame) -> DataFrame:
        return self._shared(df) if self.share_clean else df

    def raw(self, feed: str) -> DataFrame:
        df = read_feed(self.spark, self.feeds_dir, feed, self.fmt)
        return df if self.rows is None else df.where(self.rows)

    # -- staging
    @cached_property
    def clean_sales(self) -> DataFrame:
        return self._clean(staging.clean_sales(self.raw("raw_sales_orders")))

    @cached_property
    def clean_fulfillments(self) -> DataFrame:
        return self._clean(staging.clean_fulfillments(self.raw("raw_fulfillment_events")))

    @cached_property
    def clean_movements(self) -> DataFrame:
        return self._clean(staging.clean_movements(self.raw("raw_inventory_movements")))

    @cached_property
    def clean_snapshots(self) -> DataFrame:
        return self._clean(staging.clean_snapshots(self.raw("raw_inventory_snapshots")))

    @cached_property
    def clean_purchase_orders(self) -> DataFrame:
        return self._clean(staging.clean_purchase_orders(self.raw("raw_purchase_orders")))

    @cached_property
    def clean_receipts(self) -> DataFrame:
        return self._clean(staging.clean_receipts(self.raw("raw_goods_receipts"), self.clean_purchase_orders))

    @cached_property
    def clean_shipments(self) -> DataFrame:
        return self._clean(staging.clean_shipments(self.raw("raw_inbound_shipments"), dedupe=self.dedupe_shipments))

    @cached_property
    def clean_telemetry(self) -> DataFrame:
        return self._clean(staging.clean_telemetry(self.raw("raw_carrier_telemetry")))

    @cached_property
    def clean_suppliers(self) -> DataFrame:
        return self._clean(staging.clean_suppliers(self.raw("raw_supplier_master")))

    @cached_property
    def clean_warehouses(self) -> DataFrame:
        # stored whole, so that a malformed value fails the job whichever rows are used
        return self._shared(staging.clean_warehouses(self.raw("raw_warehouse_master")))

    @cached_property
    def clean_product(self) -> DataFrame:
        return self._clean(staging.clean_product(self.raw("raw_product_master"), close_open=self.close_open))

    @cached_property
    def clean_policy(self) -> DataFrame:
        return self._clean(staging.clean_policy(self.raw("raw_sku_supplier_policy")))

    def clean_tables(self) -> dict[str, DataFrame]:
        """The flagged clean tables (those with ``is_valid_record``)."""
        return {
            "clean_sales": self.clean_sales,
            "clean_fulfillments": self.clean_fulfillments,
            "clean_movements": self.clean_movements,
            "clean_snapshots": self.clean_snapshots,
            "clean_purchase_orders": self.clean_purchase_orders,
            "clean_receipts": self.clean_receipts,
            "clean_shipments": self.clean_shipments,
            "clean_telemetry": self.clean_telemetry,
            "clean_suppliers": self.clean_suppliers,
            "clean_warehouses": self.clean_warehouses,
            "clean_product": self.clean_product,
        }

    # -- dimensions and facts
    @cached_property
    def dim_supplier(self) -> DataFrame:
        return marts.dim_supplier(self.clean_suppliers)

    @cached_property
    def dim_warehouse(self) -> DataFrame:
        return marts.dim_warehouse(self.clean_warehouses)

    @cached_property
    def dim_product(self) -> DataFrame:
        return self._shared(marts.dim_product(self.clean_product))

    @cached_property
    def fact_sales(self) -> DataFrame:
        return marts.fact_sales(self.clean_sales, self.dim_product)

    @cached_property
    def fact_purchase_orders(self) -> DataFrame:
        return marts.fact_purchase_orders(self.clean_purchase_orders, self.dim_product)

    @cached_property
    def fact_movements(self) -> DataFrame:
        return marts.fact_movements(self.clean_movements, self.dim_product)

    @cached_property
    def fact_receipts(self) -> DataFrame:
        return marts.fact_receipts(self.clean_receipts, self.dim_product)

    @cached_property
    def fact_snapshots(self) -> DataFrame:
        return marts.fact_snapshots(self.clean_snapshots, self.dim_product)

    @cached_property
    def fact_shipments(self) -> DataFrame:
        return marts.fact_shipments(self.clean_shipments)

    @cached_property
    def fact_telemetry(self) -> DataFrame:
        return marts.fact_telemetry(self.clean_telemetry)

    # -- reconciliation
    @cached_property
    def sales_by_day(self) -> DataFrame:
        """What stock and demand both need of the sales, so that the feed is cleaned once for the two."""
        return self._shared(fc.sales_by_day(self.fact_sales))

    @cached_property
    def snapshot_stock(self) -> DataFrame:
        """Stock of every snapshot, read once for the latest date and once for its rows."""
        return self._shared(self.fact_snapshots.select(*reconcile.PAIR, "snapshot_date", "on_hand_qty"))

    @cached_property
    def recon_inventory(self) -> DataFrame:
        return self._shared(
            reconcile.recon_inventory(self.fact_receipts, self.sales_by_day, self.fact_movements, self.snapshot_stock)
        )

    @cached_property
    def recon_inventory_signed_ledger(self) -> DataFrame:
        return reconcile.recon_inventory_signed_ledger(self.fact_movements, self.snapshot_stock)

    @cached_property
    def recon_lead_times(self) -> DataFrame:
        return reconcile.recon_lead_times(self.fact_purchase_orders, self.fact_receipts, self.fact_shipments)

    # -- forecast
    @cached_property
    def daily_demand(self) -> DataFrame:
        return fc.daily_demand(self.sales_by_day)

    @cached_property
    def daily_demand_filled(self) -> DataFrame:
        return fc.fill_daily_gaps(self.daily_demand)

    @cached_property
    def forecast_calendar(self) -> DataFrame:
        return fc.forecast_calendar(self.daily_demand)

    def demand_forecast(self, model: str | None = None) -> DataFrame:
        return fc.MODELS[model or self.forecast_model](self.daily_demand_filled, self.forecast_calendar)

    @cached_property
    def forecast(self) -> DataFrame:
        """The forecast the risk model reads (``linear_weekly`` unless configured otherwise)."""
        return self._shared(self.demand_forecast())

    # -- risk
    @cached_property
    def replenishment_risk(self) -> DataFrame:
        return risk.replenishment_risk(self.recon_inventory, self.forecast)

    @cached_property
    def scenario_inbound(self) -> DataFrame:
        return risk.scenario_inbound(self.recon_inventory, self.forecast)

    @cached_property
    def daily_depletion(self) -> DataFrame:
        return risk.daily_depletion(self.recon_inventory, self.forecast, self.scenario_inbound)

    @cached_property
    def scored(self) -> DataFrame:
        return risk.score(self.replenishment_risk, self.forecast)
