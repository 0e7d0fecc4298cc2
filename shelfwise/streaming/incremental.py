"""Keep the sales fact current load by load.

The newest typed row of each order line is stored by key. A load is merged
into these rows, without reading any earlier raw row, and only the fact rows
of the buckets that it touches are made again. Applying a load twice changes
nothing, nor does the order of loads.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.functions.timestamps import parse_day_first
from shelfwise.plans import marts, staging
from shelfwise.session import configure
from shelfwise.streaming.keyed_table import KeyedTable


class SalesFact:
    """The sales fact below ``root``, with the order lines that it is made of."""

    def __init__(self, spark: SparkSession, root: str, dim_product: DataFrame):
        self.spark, self.dim_product = configure(spark), dim_product
        self._lines = KeyedTable(os.path.join(root, "order_lines"), staging.SALES_KEY)
        self._fact = KeyedTable(os.path.join(root, "fact_sales"), staging.SALES_KEY)

    def apply(self, raw: DataFrame) -> None:
        """Merge one load of raw sales rows."""
        touched = self._lines.merge(staging.type_sales(raw))
        if touched:
            self._fact.replace(marts.fact_sales(self._lines.read(self.spark, touched), self.dim_product), touched)

    def read(self) -> DataFrame:
        """The fact as of the loads applied so far."""
        rows = self._fact.read(self.spark)
        if rows is None:
            return marts.fact_sales(self.spark.createDataFrame([], self._line_schema()), self.dim_product)
        return rows

    def _line_schema(self):
        from shelfwise.sources.feeds import feed_schema

        return staging.type_sales(self.spark.createDataFrame([], feed_schema("raw_sales_orders"))).schema


def incremental_fact_sales(spark: SparkSession, raw: DataFrame, dim_product: DataFrame, work_dir: str) -> DataFrame:
    """Build the sales fact from the first load in ``raw``, then apply each later one.

    Only the times of the loads are gathered to go through them in order.
    """
    fact = SalesFact(spark, work_dir, dim_product)
    load = parse_day_first(F.col("ingestion_timestamp"))
    for (at,) in raw.select(load.alias("load")).distinct().orderBy(F.asc_nulls_first("load")).collect():
        fact.apply(raw.where(load.eqNullSafe(F.lit(at).cast("timestamp"))))
    return fact.read()


def incremental_fact_sales_job(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Sales fact maintained by merging later loads into the fact built from the first load."""
    from shelfwise.plans.lineage import SupplyChain
    from shelfwise.session import run_dir

    chain = SupplyChain(spark, feeds_dir)
    return incremental_fact_sales(spark, chain.raw("raw_sales_orders"), chain.dim_product, run_dir(spark, "incremental_fact_sales"))
