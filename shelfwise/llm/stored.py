"""Intermediate tables that several steps read, kept where every executor can reach them."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from shelfwise.session import run_dir


def store(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` below the shared work folder and return the stored table.

    Later steps then read files instead of repeating the work, and a lost
    executor costs no more than the tasks it was running.
    """
    path = run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def binaries(arrays: list[np.ndarray]) -> pa.Array:
    """One binary value for each array."""
    return pa.array([a.tobytes() for a in arrays], type=pa.binary())


@contextmanager
def few_rows_at_once(spark: SparkSession, rows: int = 1000) -> Iterator[None]:
    """Hand Python workers fewer rows at a time in the queries run meanwhile, as whole texts take much memory."""
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(setting)
    spark.conf.set(setting, str(rows))
    try:
        yield
    finally:
        spark.conf.set(setting, before)
