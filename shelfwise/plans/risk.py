"""Stockout projection, what-if supply and the per-version risk measures.

Stock per item version is the calculated stock of the reconciliation summed
over warehouses (a NULL version is one group). The as-of date is the day
before the first forecast day, attached as a scalar subquery. Burn-down
windows run per version over at most 30 rows, after all aggregation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

HORIZON_DAYS = 30
CRITICAL_DAYS = 14
WARNING_DAYS = 30
LEAD_DAYS = 30
SAFETY_DAYS = 14
UNIT_PRICE = 150.0
SCENARIO_BELOW = 50
SCENARIO_QTY = 500
SCENARIO_AFTER_DAYS = 7

RISK_COLUMNS = ("product_sk", "starting_stock", "projected_stockout_date", "days_until_stockout", "risk_status")
DEPLETION_COLUMNS = (
    "product_sk", "forecast_date", "starting_stock", "daily_burn_qty", "daily_inbound_qty",
    "projected_inventory_left",
)


def starting_stock(recon: DataFrame) -> DataFrame:
    """Calculated stock per item version, summed over warehouses (unfloored)."""
    return recon.groupBy("product_sk").agg(F.sum("calculated_physical_qty").cast("long").alias("stock"))


def as_of_date(forecast: DataFrame) -> Column:
    """Earliest forecast day minus one, as a scalar subquery column."""
    return forecast.select(F.date_sub(F.min("forecast_date"), 1)).scalar()


def replenishment_risk(
    recon: DataFrame,
    forecast: DataFrame,
    critical_days: int = CRITICAL_DAYS,
    warning_days: int = WARNING_DAYS,
) -> DataFrame:
    """Per item version: floored stock, first projected stockout day, days left and a status.

    The stockout day is the first forecast day on which unfloored stock minus
    cumulative forecast is at most 0; inbound supply is ignored. Days left are
    NULL with no stockout, and such versions are ``HEALTHY``.
    """
    stock = starting_stock(recon)
    w = Window.partitionBy("product_sk").orderBy("forecast_date").rangeBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    burn = (
        forecast.join(stock.where(F.col("product_sk").isNotNull()), "product_sk", "inner")
        .withColumn("cum_burn", F.sum("predicted_sales_qty").over(w))
        .groupBy("product_sk")
        .agg(
            F.min(F.when(F.col("stock") - F.col("cum_burn") <= 0, F.col("forecast_date"))).alias(
                "projected_stockout_date"
            )
        )
    )
    as_of = as_of_date(forecast)
    days = F.greatest(F.lit(0), F.datediff("projected_stockout_date", as_of)).cast("long")
    days = F.when(F.col("projected_stockout_date").isNotNull(), days)
    scored = stock.join(burn, "product_sk", "left").select(
        "product_sk",
        F.greatest(F.lit(0), F.col("stock")).cast("long").alias("starting_stock"),
        "projected_stockout_date",
        days.alias("days_until_stockout"),
        "stock",
    )
    d = F.col("days_until_stockout")
    status = (
        F.when(F.col("stock") <= 0, F.lit("OUT_OF_STOCK"))
        .when(d.isNotNull() & (d <= critical_days), F.lit("CRITICAL_REORDER"))
        .when(d.isNotNull() & (d <= warning_days), F.lit("WARNING_LOW_STOCK"))
        .otherwise(F.lit("HEALTHY"))
    )
    return scored.withColumn("risk_status", status).select(*RISK_COLUMNS)


def scenario_inbound(
    recon: DataFrame,
    forecast: DataFrame,
    below: int = SCENARIO_BELOW,
    qty: int = SCENARIO_QTY,
    after_days: int = SCENARIO_AFTER_DAYS,
) -> DataFrame:
    """What-if supply: ``qty`` units ``after_days`` after the as-of date for versions with stock below ``below``."""
    return (
        starting_stock(recon)
        .where(F.col("stock") < below)
        .select(
            "product_sk",
            F.date_add(as_of_date(forecast), after_days).alias("arrival_date"),
            F.lit(qty).cast("long").alias("inbound_qty"),
        )
    )


def daily_depletion(
    recon: DataFrame, forecast: DataFrame, inbound: DataFrame, horizon: int = HORIZON_DAYS
) -> DataFrame:
    """Projected stock per version and day: stock minus cumulative burn plus cumulative inbound.

    One row per version of the reconciliation and each day of the horizon;
    nothing is floored and a NULL version matches no forecast or inbound.
    """
    as_of = as_of_date(forecast)
    grid = starting_stock(recon).select(
        "product_sk",
        F.col("stock").alias("starting_stock"),
        F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("day_number"),
    ).withColumn("forecast_date", F.date_add(as_of, F.col("day_number")))
    burn = forecast.select("product_sk", "forecast_date", F.col("predicted_sales_qty").alias("burn"))
    supply = inbound.groupBy("product_sk", F.col("arrival_date").alias("forecast_date")).agg(
        F.sum("inbound_qty").alias("supply")
    )
    w = Window.partitionBy("product_sk").orderBy("forecast_date").rangeBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    rows = (
        grid.join(burn, ["product_sk", "forecast_date"], "left")
        .join(supply, ["product_sk", "forecast_date"], "left")
        .withColumn("daily_burn_qty", F.coalesce(F.col("burn"), F.lit(0.0)).cast("double"))
        .withColumn("daily_inbound_qty", F.coalesce(F.col("supply"), F.lit(0)).cast("long"))
    )
    projected = (
        F.col("starting_stock")
        - F.sum("daily_burn_qty").over(w)
        + F.sum("daily_inbound_qty").over(w)
    )
    return rows.withColumn("projected_inventory_left", projected.cast("double")).select(*DEPLETION_COLUMNS)


# ----------------------------------------------------------------------------- measures


def forecast_total(forecast: DataFrame) -> DataFrame:
    """Predicted units per item version over the horizon."""
    return forecast.groupBy("product_sk").agg(F.sum("predicted_sales_qty").cast("double").alias("forecast_qty"))


def _with_total(risk: DataFrame, forecast: DataFrame) -> DataFrame:
    return risk.join(forecast_total(forecast), "product_sk", "left").withColumn(
        "forecast_qty", F.coalesce(F.col("forecast_qty"), F.lit(0.0))
    )


def reorder_expr(lead_days: int = LEAD_DAYS, safety_days: int = SAFETY_DAYS, horizon: int = HORIZON_DAYS) -> Column:
    """``ceil(max(avg * (lead + safety) - stock, 0))`` over a row with ``forecast_qty`` and ``starting_stock``.

    ``avg`` is the forecast total over the horizon. Whole-unit forecasts make
    ``total * days / horizon`` exact in decimal arithmetic, so a quantity that
    is a whole number is never pushed up by floating-point noise.
    """
    dec = "decimal(38,12)"
    need = F.col("forecast_qty").cast(dec) * F.lit(lead_days + safety_days) / F.lit(horizon)
    return F.ceil(F.greatest(need - F.col("starting_stock").cast(dec), F.lit(0).cast(dec))).cast("long")


def revenue_expr(lead_days: int = LEAD_DAYS, unit_price: float = UNIT_PRICE, horizon: int = HORIZON_DAYS) -> Column:
    """0 when ``HEALTHY`` or without a stockout day, else ``max(lead - days, 0) * avg * price``."""
    days = F.col("days_until_stockout")
    lost_days = F.greatest(F.lit(lead_days) - days, F.lit(0)).cast("double")
    value = lost_days * F.col("forecast_qty") * F.lit(unit_price) / F.lit(float(horizon))
    healthy = (F.col("risk_status") == F.lit("HEALTHY")) | days.isNull()
    return F.when(healthy, F.lit(0.0)).otherwise(value).cast("double")


def reorder_quantity(risk: DataFrame, forecast: DataFrame, **params) -> DataFrame:
    """Recommended reorder units per item version, healthy ones included."""
    return _with_total(risk, forecast).select("product_sk", reorder_expr(**params).alias("reorder_qty"))


def revenue_at_risk(risk: DataFrame, forecast: DataFrame, **params) -> DataFrame:
    """Revenue lost during the lead time after a projected stockout, at a flat unit price."""
    return _with_total(risk, forecast).select("product_sk", revenue_expr(**params).alias("revenue_at_risk"))


def score(risk: DataFrame, forecast: DataFrame) -> DataFrame:
    """Risk rows with forecast total, reorder quantity and revenue at risk (one row per risk row)."""
    return _with_total(risk, forecast).select(
        *RISK_COLUMNS,
        "forecast_qty",
        reorder_expr().alias("reorder_qty"),
        revenue_expr().alias("revenue_at_risk"),
    )
