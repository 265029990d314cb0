"""The corpus operators applied to a folder of tables (``<folder>/<name>.parquet``)."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskmesh.llm import secret_scan
from riskmesh.llm.decontamination import benchmark_matches
from riskmesh.llm.licences import licence_notices
from riskmesh.llm.near_dedup import near_duplicates
from riskmesh.llm.packing import packed
from riskmesh.llm.personal_data import KINDS, personal_data
from riskmesh.llm.quality_classifier import quality_scores
from riskmesh.llm.quality_rules import quality_rules
from riskmesh.llm.resampling import resampled
from riskmesh.llm.secret_scan import secrets
from riskmesh.llm.substring_dedup import repeated_passages
from riskmesh.llm.token_counts import token_counts


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def tokenizer(name: str) -> str:
    """A tokenizer file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def licences_named(spark: SparkSession, folder: str) -> DataFrame:
    """The licences that documents name."""
    return licence_notices(table(spark, folder, "documents"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's group of near duplicates: 80 % of word pairs in common."""
    return near_duplicates(table(spark, folder, "documents"), percent=80, shingle_words=2)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of 4096 tokens."""
    pieces = packed(table(spark, folder, "documents"), tokenizer("word_bpe_49k.json"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def learnt_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's learnt quality; a third of the documents is held out from learning."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    scores = quality_scores(table(spark, folder, "documents"), table(spark, folder, "labels").filter(~held_out))
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def repeated_text(spark: SparkSession, folder: str) -> DataFrame:
    """Passages that documents share or repeat."""
    return repeated_passages(table(spark, folder, "documents"))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Repetition counts and the verdict on each document, against those labelled good."""
    return quality_rules(table(spark, folder, "documents"), table(spark, folder, "labels").filter("quality = 1"))


def listed(spans: str, kinds: tuple[str, ...]) -> Column:
    """The spans of a column as text, ``kind:start:end`` and so on."""
    names = F.array(*[F.lit(kind) for kind in kinds])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))), ",")


def count_of(kinds: tuple[str, ...], kind: str) -> Column:
    """How many spans of ``kind`` the patterns found."""
    return F.size(F.filter("base", lambda s: s["kind"] == kinds.index(kind))).cast("long").alias(f"n_{kind}")


def personal_data_found(spark: SparkSession, folder: str) -> DataFrame:
    """How much personal data each document has, and where."""
    found = personal_data(table(spark, folder, "documents"))
    return found.select("doc_id", *[count_of(KINDS, kind) for kind in KINDS], F.sha2(listed("base", KINDS), 256).alias("base_sha256"), listed("spans", KINDS).alias("spans"))


def secrets_found(spark: SparkSession, folder: str) -> DataFrame:
    """How many secrets each document has, and where."""
    found, kinds = secrets(table(spark, folder, "documents"), tokenizer("byte_bpe_50k.tiktoken")), secret_scan.KINDS
    return found.select("doc_id", *[count_of(kinds, kind) for kind in kinds[:3]], F.sha2(listed("base", kinds), 256).alias("base_sha256"), listed("spans", kinds).alias("spans"))


def drawn_documents(spark: SparkSession, folder: str) -> DataFrame:
    """A tenth of the documents, drawn by their likeness to the benchmark."""
    return resampled(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """What of the benchmark each document contains."""
    found = benchmark_matches(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
                        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"), "n_near")


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """How many unigram tokens each document has."""
    return token_counts(table(spark, folder, "documents"), tokenizer("piece_bpe_32k.model"))
