"""Hand-written cases for typing, version repair and supplier rates."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from shelfwise.functions.casts import strict_whole_number
from shelfwise.functions.text import norm
from shelfwise.plans.reports import approx_distinct_orders_by_item, supplier_fill_rate


def test_all_white_space_is_trimmed(spark):
    df = spark.createDataFrame([("  a b　",)], "v string")
    assert df.select(norm("v")).first()[0] == "A B"


def test_a_number_beyond_64_bits_fails_a_strict_cast(spark):
    df = spark.createDataFrame([("99999999999999999999",)], "v string")
    with pytest.raises(Exception, match="malformed whole number in v"):
        df.select(strict_whole_number("v", "v")).collect()


def test_fill_rates_of_a_supplier(spark):
    columns = "po_id string, ordered_qty long, received_qty long, fulfillment_status string"
    recon = spark.createDataFrame([("p", 100, 100, "DONE"), ("p", 300, 150, "IN_TRANSIT"), ("q", 0, 0, "DONE")], columns)
    orders = spark.createDataFrame([("p", "s"), ("p", "s"), ("q", "t")], "po_id string, supplier_id string")
    found = {r.supplier_id: tuple(r)[1:] for r in supplier_fill_rate(recon, orders).collect()}
    assert found == {"s": (2, 400, 250, 0.625, 0.75, 1.0), "t": (1, 0, 0, None, None, None)}


def test_distinct_orders_are_exact_for_small_items(spark):
    rows = spark.range(3000).select(
        F.lit(True).alias("is_valid_record"),
        F.timestamp_seconds("id").alias("order_timestamp"),
        (F.col("id") % 7).cast("string").alias("sku_id"),
        F.concat(F.lit("SO-"), F.floor(F.col("id") / 14)).alias("order_id"),
    )
    expected = {(r[0], r[1]) for r in rows.groupBy("sku_id").agg(F.countDistinct("order_id")).collect()}
    assert {(r.sku_id, r.distinct_orders) for r in approx_distinct_orders_by_item(rows).collect()} == expected
