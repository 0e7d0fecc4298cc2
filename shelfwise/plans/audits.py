"""Data-quality audits over clean tables, dimensions and facts.

Each audit is a handful of counts. Counts over several tables are unioned
(one small row per table) rather than cross-joined.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _union_all(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def audit_fanout(pairs: Mapping[str, tuple[DataFrame, DataFrame]]) -> DataFrame:
    """Valid clean rows beside fact rows per fact; ``extra_rows`` exposes point-in-time fan-out."""
    rows = []
    for name, (clean, fact) in pairs.items():
        valid = clean.where(F.col("is_valid_record")).select(F.count(F.lit(1))).scalar()
        n = fact.select(F.count(F.lit(1))).scalar()
        rows.append(
            fact.sparkSession.range(1).select(
                F.lit(name).alias("fact_name"),
                valid.cast("long").alias("clean_valid_rows"),
                n.cast("long").alias("fact_rows"),
            )
        )
    return _union_all(rows).withColumn("extra_rows", F.col("fact_rows") - F.col("clean_valid_rows"))


def audit_unmatched_keys(facts: Mapping[str, DataFrame], key: str = "product_sk") -> DataFrame:
    """Fact rows without an item version, beside all fact rows, per fact."""
    return _union_all(
        [
            fact.agg(
                F.lit(name).alias("fact_name"),
                F.count_if(F.col(key).isNull()).cast("long").alias("unmatched_rows"),
                F.count(F.lit(1)).cast("long").alias("total_rows"),
            )
            for name, fact in facts.items()
        ]
    )


def audit_scd_overlaps(dim: DataFrame, key: str = "sku_id") -> DataFrame:
    """Versions whose successor starts while they are still open or not yet ended."""
    w = Window.partitionBy(key).orderBy(F.col("effective_from").asc_nulls_first())
    return (
        dim.select(key, "effective_from", "effective_to")
        .withColumn("next_from", F.lead("effective_from").over(w))
        .where(
            F.col("next_from").isNotNull()
            & (F.col("effective_to").isNull() | (F.col("effective_to") >= F.col("next_from")))
        )
    )


def audit_quarantine_reasons(clean: Mapping[str, DataFrame]) -> DataFrame:
    """Invalid rows per feed and reason, most common first."""
    counted = _union_all(
        [
            df.where(~F.col("is_valid_record"))
            .groupBy("exception_reason")
            .agg(F.count(F.lit(1)).cast("long").alias("rows"))
            .select(F.lit(name).alias("feed"), "exception_reason", "rows")
            for name, df in clean.items()
        ]
    )
    return counted.orderBy(F.desc("rows"), "feed", F.asc_nulls_first("exception_reason"))


def quarantine_rate_by_feed(clean: Mapping[str, DataFrame]) -> DataFrame:
    """Rows, invalid rows and the invalid share per clean feed."""
    return _union_all(
        [
            df.agg(
                F.lit(name).alias("feed"),
                F.count(F.lit(1)).cast("long").alias("total_rows"),
                F.count_if(~F.col("is_valid_record")).cast("long").alias("invalid_rows"),
            )
            for name, df in clean.items()
        ]
    ).withColumn("invalid_share", (F.col("invalid_rows") / F.col("total_rows")).cast("double"))


def dedup_superseded_rows(pairs: Mapping[str, tuple[DataFrame, DataFrame]]) -> DataFrame:
    """Rows entering and leaving each deduplication, and how many were dropped as older or repeated."""
    rows = []
    for name, (before, after) in pairs.items():
        n_in = before.select(F.count(F.lit(1))).scalar()
        n_out = after.select(F.count(F.lit(1))).scalar()
        rows.append(
            after.sparkSession.range(1).select(
                F.lit(name).alias("feed"), n_in.cast("long").alias("input_rows"), n_out.cast("long").alias("kept_rows")
            )
        )
    return _union_all(rows).withColumn("dropped_rows", F.col("input_rows") - F.col("kept_rows"))
