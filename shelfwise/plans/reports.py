"""Report datasets over the risk model: headline figures, breakdowns and worklists.

Measures are computed per item version first and summed afterwards, so
rounding happens before aggregation, as a report filter would see them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def risk_overview(scored: DataFrame) -> DataFrame:
    """Total reorder units, total revenue at risk and distinct item versions evaluated."""
    return scored.agg(
        F.coalesce(F.sum("reorder_qty"), F.lit(0)).cast("long").alias("total_reorder_qty"),
        F.coalesce(F.sum("revenue_at_risk"), F.lit(0.0)).cast("double").alias("total_revenue_at_risk"),
        F.count_distinct("product_sk").cast("long").alias("distinct_products"),
    )


def risk_status_breakdown(risk: DataFrame) -> DataFrame:
    """Versions per risk status and their share of all versions (the total is a scalar subquery)."""
    total = risk.select(F.count(F.lit(1))).scalar()
    return risk.groupBy("risk_status").agg(F.count(F.lit(1)).cast("long").alias("products")).select(
        "risk_status", "products", (F.col("products") / total).cast("double").alias("share")
    )


def top_skus_at_risk(revenue: DataFrame, dim_product: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` SKUs with most revenue at risk over their versions, ties by SKU, with their share.

    Spark plans the ordered limit as a per-partition top-k merged once, so only
    ``k`` rows per partition move; the rank is numbered over those ``k`` rows.
    """
    total = revenue.select(F.sum("revenue_at_risk")).scalar()
    per_sku = (
        revenue.join(dim_product.select("product_sk", "sku_id"), "product_sk", "inner")
        .groupBy("sku_id")
        .agg(F.sum("revenue_at_risk").cast("double").alias("sku_revenue_at_risk"))
    )
    top = per_sku.orderBy(F.desc("sku_revenue_at_risk"), F.asc("sku_id")).limit(k)
    rank = F.row_number().over(Window.orderBy(F.desc("sku_revenue_at_risk"), F.asc("sku_id")))
    share = F.when(total != 0, F.col("sku_revenue_at_risk") / total)
    return top.select(
        rank.cast("long").alias("rank"), "sku_id", "sku_revenue_at_risk", share.cast("double").alias("share")
    )


BUYER_COLUMNS = (
    "product_sk", "brand", "category", "sku_id", "starting_stock", "projected_stockout_date",
    "days_until_stockout", "risk_status", "reorder_qty", "revenue_at_risk",
)


def buyer_action_list(
    scored: DataFrame,
    dim_product: DataFrame,
    statuses: Sequence[str] | None = None,
    max_days: int | None = None,
) -> DataFrame:
    """Buyer worklist per item version with a catalogue match, filterable by status and days left."""
    rows = scored
    if statuses is not None:
        rows = rows.where(F.col("risk_status").isin(*statuses))
    if max_days is not None:
        rows = rows.where(F.col("days_until_stockout") <= max_days)
    dim = dim_product.select("product_sk", "brand", "category", "sku_id")
    return rows.join(dim, "product_sk", "inner").select(*BUYER_COLUMNS)


def sku_deep_dive(
    depletion: DataFrame,
    scored: DataFrame,
    dim_product: DataFrame,
    sku: str | None = None,
) -> DataFrame:
    """Daily forecast demand against projected stock for one SKU's versions, or for all versions.

    The stock, forecast and reorder totals over the selected versions are
    repeated on every day.
    """
    rows = depletion
    measures = scored.select("product_sk", "forecast_qty", "reorder_qty")
    if sku is not None:
        versions = dim_product.where(F.col("sku_id") == F.lit(sku)).select("product_sk").distinct()
        rows = rows.join(versions, "product_sk", "left_semi")
        measures = measures.join(versions, "product_sk", "left_semi")
    stock_total = rows.select("product_sk", "starting_stock").distinct().select(F.sum("starting_stock")).scalar()
    forecast_total = measures.select(F.sum("forecast_qty")).scalar()
    reorder_total = measures.select(F.sum("reorder_qty")).scalar()
    return rows.groupBy("forecast_date").agg(
        F.sum("daily_burn_qty").cast("double").alias("daily_burn_qty"),
        F.sum("projected_inventory_left").cast("double").alias("projected_inventory_left"),
    ).select(
        "forecast_date",
        "daily_burn_qty",
        "projected_inventory_left",
        F.coalesce(stock_total, F.lit(0)).cast("long").alias("starting_stock_total"),
        F.coalesce(forecast_total, F.lit(0.0)).cast("double").alias("forecast_qty_total"),
        F.coalesce(reorder_total, F.lit(0)).cast("long").alias("reorder_qty_total"),
    )


def inventory_discrepancy_summary(recon: DataFrame) -> DataFrame:
    """Reconciled versions and total discrepancy per warehouse and status; a NULL warehouse is a group."""
    return recon.groupBy("warehouse_id", "discrepancy_status").agg(
        F.count(F.lit(1)).cast("long").alias("pairs"),
        F.sum("discrepancy_qty").cast("long").alias("discrepancy_qty"),
    )


def _owners(facts: DataFrame, owner: str) -> DataFrame:
    return facts.select("po_id", owner).distinct()


def lead_time_status_by_supplier(recon: DataFrame, fact_pos: DataFrame) -> DataFrame:
    """PO lines per supplier and fulfillment status with mean non-NULL delays.

    A reconciliation row counts once for each distinct supplier its PO shows.
    """
    rows = recon.join(_owners(fact_pos, "supplier_id"), "po_id", "inner")
    return rows.groupBy("supplier_id", "fulfillment_status").agg(
        F.count(F.lit(1)).cast("long").alias("lines"),
        F.avg("supplier_delay_days").cast("double").alias("avg_supplier_delay_days"),
        F.avg("carrier_delay_days").cast("double").alias("avg_carrier_delay_days"),
    )


def supplier_fill_rate(recon: DataFrame, fact_pos: DataFrame) -> DataFrame:
    """Received over ordered quantity per supplier: in total, per PO line, and without goods still under way.

    A reconciliation row counts once for each distinct supplier its PO shows.
    Rates may pass 1, and are NULL where nothing was ordered.
    """
    rows = recon.join(_owners(fact_pos, "supplier_id"), "po_id", "inner")
    ordered, received = F.col("ordered_qty"), F.col("received_qty")
    due = ~F.coalesce(F.col("fulfillment_status").isin("PENDING_SHIPMENT", "IN_TRANSIT"), F.lit(False))

    def rate(part, whole):
        return F.when(whole > 0, part.cast("double") / whole)

    return rows.groupBy("supplier_id").agg(
        F.count(F.lit(1)).cast("long").alias("lines"),
        F.sum(ordered).cast("long").alias("ordered_qty"),
        F.sum(received).cast("long").alias("received_qty"),
        rate(F.sum(received), F.sum(ordered)).alias("fill_rate"),
        F.avg(rate(received, ordered)).alias("avg_line_fill_rate"),
        rate(F.sum(F.when(due, received)), F.sum(F.when(due, ordered))).alias("delivered_fill_rate"),
    )


def approx_delay_quantiles(
    recon: DataFrame, owners: DataFrame, owner: str, delay: str, accuracy: int = 10000
) -> DataFrame:
    """Approximate median and 90th percentile of a delay per owner, from mergeable quantile sketches.

    ``percentile_approx`` aggregates partially on each task and merges the
    sketches, so no group's values are ever gathered in one place; the rank
    error is at most ``1/accuracy`` of the group size.
    """
    rows = recon.where(F.col(delay).isNotNull()).join(_owners(owners, owner), "po_id", "inner")
    q = F.percentile_approx(delay, [0.5, 0.9], accuracy)
    return rows.groupBy(owner).agg(F.count(F.lit(1)).cast("long").alias("lines"), q.alias("q")).select(
        owner,
        "lines",
        F.col("q")[0].cast("long").alias("p50_delay_days"),
        F.col("q")[1].cast("long").alias("p90_delay_days"),
    )


def approx_distinct_orders_by_item(clean_sales: DataFrame, log_entries: int = 15) -> DataFrame:
    """Order lines and distinct orders per SKU and UTC month of valid sales.

    A theta sketch counts exactly up to ``2 ** log_entries`` orders, and within
    about 1% beyond.
    """
    return (
        clean_sales.where(F.col("is_valid_record") & F.col("order_timestamp").isNotNull())
        .groupBy("sku_id", F.trunc(F.to_date("order_timestamp"), "month").alias("month"))
        .agg(
            F.count(F.lit(1)).cast("long").alias("order_lines"),
            F.theta_sketch_estimate(F.theta_sketch_agg("order_id", log_entries)).cast("double").alias("distinct_orders"),
        )
    )
