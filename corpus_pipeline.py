"""From raw documents to packed training sequences: each stage works on what the one before it kept."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskmesh.llm.decontamination import without_matches
from riskmesh.llm.near_dedup import without_near_duplicates
from riskmesh.llm.packing import packed
from riskmesh.llm.personal_data import redacted
from riskmesh.llm.quality_rules import accepted
from riskmesh.llm.queries import table, tokenizer
from riskmesh.llm.storage import saved


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that read like those labelled good."""
    return accepted(docs, table(spark, folder, "labels").filter("quality = 1"))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group with 80 % of runs of five words in common."""
    return without_near_duplicates(docs)


def drop_benchmark(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without ten words in a row from the benchmark."""
    return without_matches(docs, table(spark, folder, "benchmark"))


def redact(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents with personal data replaced."""
    return redacted(docs)


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pieces of training sequences."""
    return packed(docs, tokenizer("word_bpe_49k.json"))


STAGES = [
    ("quality_rules", keep_good),
    ("near_duplicates", keep_one_of_each),
    ("decontamination", drop_benchmark),
    ("personal_data", redact),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Applies all stages to ``documents``. Documents without text are rejected by the first one.

    Rows without doc_id go through all stages; of repeated rows the second stage keeps one.
    """
    docs = table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, folder), name)
    return docs
