"""From raw documents to shards of a training mix, in five stages.

Each stage takes the documents that the one before kept and decides on all of
them: toxic texts go, one text of each group of near copies stays, benchmark
passages are cut out, sources are repeated or thinned to their target weights,
and the result is dealt into shards of equal size.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from shelfwise.llm.decontamination import remove_benchmark_passages
from shelfwise.llm.mixing import mixed_documents
from shelfwise.llm.near_duplicates import drop_near_duplicates
from shelfwise.llm.sharding import shard_documents
from shelfwise.llm.stored import store
from shelfwise.llm.toxicity import drop_toxic


def without_toxic_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that a classifier, trained on the labelled ones, rejects."""
    return drop_toxic(docs, spark.read.parquet(os.path.join(sf_dir, "labels.parquet")))


def without_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return drop_near_duplicates(docs)


def without_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages of benchmark items out of the texts."""
    return remove_benchmark_passages(docs, spark.read.parquet(os.path.join(sf_dir, "benchmark.parquet")))


def mixed_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or thin out sources until each has its share of all words."""
    return mixed_documents(docs)


def in_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add the shard of each document."""
    return shard_documents(docs)


STAGES = [
    ("toxicity", without_toxic_texts),
    ("near_duplicates", without_near_duplicates),
    ("benchmark_decontamination", without_benchmark_passages),
    ("source_mix", mixed_to_weights),
    ("shards", in_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``, each stored before the next begins."""
    docs = spark.read.parquet(os.path.join(sf_dir, "documents.parquet"))
    for name, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir), f"corpus_{name}")
    return docs
