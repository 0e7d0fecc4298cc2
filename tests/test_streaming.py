"""Streams and loads merge: split, order, replays and restarts of the same rows give the batch result."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from shelfwise.plans.lineage import SupplyChain
from shelfwise.plans.staging import flatten_telemetry
from shelfwise.session import run_dir
from shelfwise.streaming.incremental import SalesFact, incremental_fact_sales


def rows(df, columns=None) -> list[str]:
    return sorted(map(str, df.select(*(columns or df.columns)).collect()))


@pytest.fixture(scope="module")
def chain(spark, data_dir):
    return SupplyChain(spark, os.path.join(data_dir, "sf0.001"))


def test_loads_in_any_order_and_twice(spark, chain):
    raw = chain.raw("raw_sales_orders")
    expected = rows(chain.fact_sales)
    assert rows(incremental_fact_sales(spark, raw, chain.dim_product, run_dir(spark, "fact")), chain.fact_sales.columns) == expected
    fact = SalesFact(spark, run_dir(spark, "fact"), chain.dim_product)
    assert fact.read().count() == 0
    late = F.col("batch_id").endswith("_LATE")
    for load in (raw.where(late), raw.where(~late | late.isNull()), raw.where(late)):
        fact.apply(load)
    assert rows(fact.read(), chain.fact_sales.columns) == expected
