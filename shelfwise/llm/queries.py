"""One function of (spark, folder of tables) per corpus job, each over its whole tables."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm.collocations import find_collocations
from shelfwise.llm.decontamination import find_benchmark_passages
from shelfwise.llm.host_rules import judge_texts
from shelfwise.llm.mixing import mix_sources
from shelfwise.llm.near_duplicates import near_duplicate_groups
from shelfwise.llm.personal_data import KINDS, find_personal_data
from shelfwise.llm.repeated_passages import remove_repeated_passages
from shelfwise.llm.sequence_packing import pack_documents
from shelfwise.llm.sharding import plan_shards
from shelfwise.llm.toxicity import toxicity_scores, train_toxicity_model
from shelfwise.llm.web_archives import archive_pages, read_packages


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(os.path.join(folder, f"{name}.parquet"))


def benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: words, words inside benchmark passages, and a digest of the items found."""
    found = find_benchmark_passages(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
    names = F.array_sort(F.col("item_ids").cast("array<string>"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join(names, ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its set of word pairs, its group of near copies, and whether it is the one to keep."""
    groups = near_duplicate_groups(_table(spark, folder, "documents"), shingle_words=2)
    return groups.withColumn("kept", F.col("doc_id") == F.col("component_id"))


def collocations(spark: SparkSession, folder: str) -> DataFrame:
    """Per language: the phrases of two and three words that stand together most of all."""
    return find_collocations(_table(spark, folder, "documents"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its words, its source's words and target, and the words that the mix takes of it."""
    mixed = mix_sources(_table(spark, folder, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "copies")


def byte_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its size, its shard of nearly equal bytes, and its place in it."""
    return plan_shards(_table(spark, folder, "documents")).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def host_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its quality measures, whether it fails them, and whether it and its host are kept."""
    return judge_texts(_table(spark, folder, "documents"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its words, those removed as repeated passages, and a digest of the words kept."""
    kept = remove_repeated_passages(_table(spark, folder, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its toxicity, and whether its language's threshold rejects it.

    The model never saw the held-out fifth of the labels.
    """
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    documents = _table(spark, folder, "documents")
    model = train_toxicity_model(documents, _table(spark, folder, "labels").where(~held_out))
    predicted = (F.col("score") >= 0.5).cast("int").alias("predicted")
    return toxicity_scores(documents, model).select("doc_id", held_out.alias("held_out"), "score", predicted, "rejected")


def web_archive_records(spark: SparkSession, folder: str) -> DataFrame:
    """Per page: what its WARC record says after all pages were archived and read back."""
    pages = _table(spark, folder, "pages")
    records = read_packages(archive_pages(pages), payloads=False)
    kind = pages.schema["page_id"].dataType
    return records.select(
        F.col("page_id").cast(kind),
        "payload_bytes",
        "payload_digest",
        "record_type",
        F.col("refers_to").cast(kind),
        "url",
    )


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Per piece of a document: its tokens' place in the document, their digest, and their place in a sequence.

    The tokenizer is read from the folder that TOKENIZER_DIR names.
    """
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack_documents(_table(spark, folder, "documents"), tokenizer)


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: how much personal data of each kind it has, and where."""

    def places(*kinds: str) -> Column:
        def written(kind: str) -> Column:
            return F.transform(kind, lambda s: F.concat_ws(":", F.lit(kind), s["start"], s["stop"]))

        return F.array_join(F.concat(*map(written, kinds)), ",")

    found = find_personal_data(_table(spark, folder, "documents"))
    counts = [F.size(kind).cast("long").alias(f"n_{kind}") for kind in KINDS]
    return found.select("doc_id", *counts, F.sha2(places(*KINDS), 256).alias("base_sha256"), places(*KINDS, "other").alias("spans"))
