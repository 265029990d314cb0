"""Draws the documents of a corpus that read most like a target, at random in proportion to that.

Runs of words are counted by hashed bucket in the corpus and in the target. An array of one gain a
bucket scores each document's weight, and Gumbel noise from its id turns the highest scores into a
weighted draw without replacement. A radix sort ranks them: one stable counting pass for each digit of
the key (score, doc_id), the last digit first. In a pass, every block of rows counts its digits, running
sums over all blocks give each digit of each block its first place, and the rows move there. Blocks have
equal numbers of rows, so no score or id makes a task larger.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskmesh.llm.storage import saved
from riskmesh.llm.words import ASCII_LOWER, ASCII_NON_ALNUM, WordCache, text_slices, word_spans

BUCKETS = 10_000
DIGIT_BITS = 11
BLOCK_ROWS = 1 << 13


def _features(column: pa.Array, cache: WordCache, most_words: int) -> Iterator[tuple[int, int, np.ndarray, np.ndarray, np.ndarray]]:
    """For each slice of texts: (first row, rows, words of each, bucket and text of each run of 1 to ``most_words`` words)."""
    for row, data, offsets in text_slices(column):
        data = ASCII_LOWER[data]
        start, end, text = word_spans(data, offsets, ASCII_NON_ALNUM)
        rows = len(offsets) - 1
        n_words = np.bincount(text, minlength=rows)
        buckets, texts = [], []
        if most_words > 1 and len(start):
            # One space between the words of a text, so that a run is one span.
            lengths = end - start + 1
            after = np.cumsum(lengths)
            keep = np.arange(after[-1]) - np.repeat(after - lengths, lengths) + np.repeat(start, lengths)
            data = np.append(data, np.uint8(32))[keep]
            data[after - 1] = 32
            start, end = after - lengths, after - 1
        for n in range(1, most_words + 1):
            runs = max(0, len(start) - n + 1)
            whole = np.flatnonzero(text[:runs] == text[n - 1:])
            results, which = cache(data, start[whole], end[whole + n - 1])
            buckets.append(np.array(results, np.int64)[which])
            texts.append(text[whole])
        yield row, rows, n_words, np.concatenate(buckets), np.concatenate(texts)


def _bucket_cache(buckets: int) -> WordCache:
    return WordCache(lambda runs: [zlib.crc32(run.encode()) % buckets for run in runs])


def feature_counts(docs: DataFrame, most_words: int = 1, buckets: int = BUCKETS) -> np.ndarray:
    """How many features of all texts fall into each bucket."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cache, total = _bucket_cache(buckets), np.zeros(buckets, np.int64)
        for batch in batches:
            for *_, found, _ in _features(batch["text"], cache, most_words):
                total += np.bincount(found, minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["bucket", "n"])

    out = np.zeros(buckets, np.int64)
    counted = docs.select(F.col("text").cast("string").alias("text")).mapInArrow(run, "bucket long, n long")
    for bucket, n in counted.groupBy("bucket").agg(F.sum("n")).collect():
        out[bucket] = n
    return out


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """A thousand times the smoothed log-likelihood ratio of each bucket, target to corpus, rounded down."""
    s, t, n = float(corpus.sum()), float(target.sum()), len(corpus)
    return np.array([math.floor(1000 * math.log((b + 1.0) * (s + n) / ((a + 1.0) * (t + n)))) for a, b in zip(corpus.tolist(), target.tolist(), strict=True)], np.int64)


def target_weights(docs: DataFrame, gains: np.ndarray, most_words: int = 1) -> DataFrame:
    """(doc_id, n_words, n_features, weight) of each row of ``docs``: the summed gains of its features."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cache = _bucket_cache(len(gains))
        for batch in batches:
            for row, rows, n_words, found, text in _features(batch["text"], cache, most_words):
                weight = np.zeros(rows, np.int64)
                np.add.at(weight, text, gains[found])
                yield pa.RecordBatch.from_arrays([batch["doc_id"].slice(row, rows), pa.array(n_words), pa.array(np.bincount(text, minlength=rows)), pa.array(weight)],
                                                 ["doc_id", "n_words", "n_features", "weight"])
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return texts.mapInArrow(run, "doc_id long, n_words long, n_features long, weight long")


def gumbel_noise(doc_id: Column, seed: int) -> Column:
    """A thousand times a standard Gumbel variable that ``seed`` and the id fix, rounded down."""
    drawn = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), doc_id.cast("string")), 256), 1, 8), 16, 10).cast("long")
    return F.floor(-1000 * F.log(-F.log((drawn + 0.5) / F.lit(4294967296.0))))


def radix_ranks(rows: DataFrame, keys: list[str], block_rows: int = BLOCK_ROWS) -> DataFrame:
    """``rows`` with ``place``, from 0, in ascending order of the long columns ``keys``.

    Equal keys keep the order of ``place`` that the rows come with, or any if there is none. Keys must
    not be null. Digits that all rows share take no pass.
    """
    columns = [c for c in rows.columns if c != "place"]
    if "place" not in rows.columns:
        rows = saved(rows.withColumn("place", F.monotonically_increasing_id()), "unsorted")
    unsigned = {key: F.col(key).bitwiseXOR(F.lit(-2**63)) for key in keys}
    total, *varying = rows.agg(F.count("*"), *[F.bit_or(x).bitwiseXOR(F.bit_and(x)) for x in unsigned.values()]).first()
    if not total:
        return rows
    highest = (1 << DIGIT_BITS) - 1
    digits = [(key, shift) for key, bits in reversed(list(zip(keys, varying, strict=True))) for shift in range(0, 64, DIGIT_BITS) if (bits % 2**64) >> shift & highest]
    blocks = -(-total // block_rows)
    # Places are spread numbers until the first pass makes them dense.
    block = F.pmod(F.xxhash64("place"), F.lit(blocks))
    for key, shift in digits or [(keys[0], 0)]:
        marked = rows.select("*", block.alias("_block"), F.shiftrightunsigned(unsigned[key], shift).bitwiseAND(F.lit(highest)).alias("_digit"))
        counts = marked.groupBy("_digit", "_block").agg(F.count("*").alias("n"))
        of_digit = counts.groupBy("_digit").agg(F.sum("n").alias("n"))
        # One row a digit, so this window is small.
        before = of_digit.select("_digit", (F.sum("n").over(Window.partitionBy(F.lit(0)).orderBy("_digit")) - F.col("n")).alias("before"))
        inside = F.sum("n").over(Window.partitionBy("_digit").orderBy("_block")) - F.col("n")
        first = counts.join(F.broadcast(before), "_digit").select("_digit", "_block", (F.col("before") + inside).alias("first"))
        there = F.row_number().over(Window.partitionBy("_digit", "_block").orderBy("place")) - 1
        rows = saved(marked.withColumn("there", there).join(first, ["_digit", "_block"]).select(*columns, (F.col("first") + F.col("there")).alias("place")), "sorted_digit")
        block = F.floor(F.col("place") / block_rows)
    return rows


def resampled(docs: DataFrame, target: DataFrame, percent: int = 10, least_words: int = 20, most_words: int = 1,
              buckets: int = BUCKETS, seed: int = 2024) -> DataFrame:
    """Draws ``percent`` of the documents (doc_id, text) that have ``least_words`` words, by likeness to ``target`` (text).

    Words are runs of ASCII letters and digits and of other characters beyond ASCII, with A-Z
    lower-cased; features are all runs of 1 to ``most_words`` words. Returns one row for each row of
    ``docs``: doc_id, n_features, weight, score and rank, which is 1 for the best and null for what isn't
    drawn. Equal scores rank by doc_id. A null or empty text has no features and weight 0. Rows without
    doc_id have no score and are never drawn; repeated rows are drawn each by itself. Other columns are
    ignored.
    """
    gains = bucket_gains(feature_counts(docs, most_words, buckets), feature_counts(target, most_words, buckets))
    weighted = saved(target_weights(docs, gains, most_words).withColumn("score", F.col("weight") + gumbel_noise(F.col("doc_id"), seed)), "weights")
    entitled = F.coalesce((F.col("n_words") >= least_words) & F.col("doc_id").isNotNull(), F.lit(False))
    ranked = radix_ranks(weighted.filter(entitled).withColumn("worse", -F.col("score")), ["worse", "doc_id"])
    drawn = percent * weighted.filter(entitled).count() // 100
    rank = F.when(F.col("place") < drawn, F.col("place") + 1)
    columns = ["doc_id", "n_features", "weight", "score"]
    return ranked.select(*columns, rank.alias("rank")).union(weighted.filter(~entitled).select(*columns, F.lit(None).cast("long")))
