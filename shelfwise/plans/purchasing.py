"""Decisions that buyers take from clean tables: what to reorder, and what sales bring in one currency."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def policy_reorder_plan(clean_policy: DataFrame, clean_snapshots: DataFrame, open_orders: DataFrame) -> DataFrame:
    """Whether and how much to order now, per sourcing policy in force.

    An order is due once stock is at the reorder point or below and nothing is
    on its way to that warehouse. It lifts stock above the reorder point, and
    is no smaller than the policy allows. Suppliers of one item are judged
    separately; items without a snapshot count as out of stock.
    """
    place = ["warehouse_id", "sku_id"]
    newest = F.max(F.struct("snapshot_date", "on_hand_qty"))
    stock = clean_snapshots.where("is_valid_record").groupBy(*place).agg(newest["on_hand_qty"].alias("on_hand_qty"))
    coming = open_orders.groupBy(*place).agg(F.sum("open_qty").alias("open_qty"))
    policies = clean_policy.where("is_current and supplier_id is not null and sku_id is not null and warehouse_id is not null")
    rows = policies.join(stock, place, "left").join(coming, place, "left")
    rows = rows.withColumns({c: F.coalesce(c, F.lit(0)).cast("long") for c in ("on_hand_qty", "open_qty")})
    due = F.coalesce((F.col("on_hand_qty") <= F.col("reorder_point")) & (F.col("open_qty") == 0), F.lit(False))
    short = F.floor(F.col("reorder_point") - F.col("on_hand_qty")) + 1
    least = F.ceil(F.coalesce("moq", F.lit(0)))
    return rows.select(
        "supplier_id",
        "sku_id",
        "warehouse_id",
        "on_hand_qty",
        "open_qty",
        due.alias("reorder_due"),
        F.when(due, F.greatest(short, least)).otherwise(0).cast("long").alias("order_qty"),
        F.coalesce(F.col("on_hand_qty") < F.col("safety_stock"), F.lit(False)).alias("below_safety_stock"),
        "lead_time_days",
    )


def rates_in_force(days: DataFrame, rates: DataFrame) -> DataFrame:
    """The latest rate on or before each of ``days`` (currency_code, day); null if there is none yet.

    ``rates`` has currency_code, day and rate. Both are as long as the calendar, not as the sales.
    """
    both = days.distinct().withColumn("rate", F.lit(None).cast("double")).withColumn("wanted", F.lit(True))
    both = both.unionByName(rates.select("currency_code", "day", "rate").withColumn("wanted", F.lit(False)))
    so_far = Window.partitionBy("currency_code").orderBy("day", "wanted").rowsBetween(Window.unboundedPreceding, 0)
    return both.withColumn("rate", F.last("rate", ignorenulls=True).over(so_far)).where("wanted").drop("wanted")


def sales_revenue_converted(clean_sales: DataFrame, rates: DataFrame) -> DataFrame:
    """Units, revenue, discounts and average price per item and month, in the currency that ``rates`` lead to.

    Each order takes the latest rate on or before its day. Lines without one
    are only counted, in ``unconverted_lines``.
    """
    lines = clean_sales.where("is_valid_record and fulfilled_qty > 0").withColumn("day", F.to_date("order_timestamp"))
    daily = lines.groupBy("sku_id", "currency_code", "day").agg(
        F.sum("fulfilled_qty").alias("units"),
        F.sum(F.col("fulfilled_qty") * F.col("unit_price_foreign").cast("double")).alias("revenue"),
        F.sum(F.col("discount_amount_foreign").cast("double")).alias("discount"),
        F.count(F.lit(1)).alias("lines"),
    )
    in_force = rates_in_force(daily.select("currency_code", "day"), rates).toDF("of_currency", "on_day", "rate")
    rated = daily.join(in_force, F.col("currency_code").eqNullSafe(F.col("of_currency")) & F.col("day").eqNullSafe(F.col("on_day")))
    has_rate = F.col("rate").isNotNull()
    monthly = rated.groupBy("sku_id", F.trunc("day", "month").alias("month")).agg(
        F.coalesce(F.sum(F.when(has_rate, F.col("units"))), F.lit(0)).alias("units"),
        F.sum(F.col("revenue") * F.col("rate")).alias("revenue_inr"),
        F.sum(F.col("discount") * F.col("rate")).alias("discount_inr"),
        F.coalesce(F.sum(F.when(~has_rate, F.col("lines"))), F.lit(0)).alias("unconverted_lines"),
    )
    price = F.when(F.col("units") > 0, F.col("revenue_inr") / F.col("units"))
    return monthly.select("sku_id", "month", "units", "revenue_inr", "discount_inr", price.alias("avg_price_inr"), "unconverted_lines")
