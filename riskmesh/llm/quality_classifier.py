"""A learnt quality score from statistics of a document's text.

The statistics pass through random Fourier features, whose dot products approximate a Gaussian kernel,
so a linear fit on them bends with the data. Each partition sums its part of the normal equations; only
these sums, of a fixed size, are gathered and solved. Isotonic regression on labelled rows that the fit
didn't see turns scores into probabilities.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskmesh.llm.storage import saved
from riskmesh.llm.words import ASCII_LOWER, ASCII_SPACE, mixed, span_hashes, text_slices, word_spans

# Bytes whose share of a text is a statistic.
CLASSES = {"upper": lambda c: c.isupper(), "digit": lambda c: c.isdigit(), "stop": lambda c: c in ".,;:?", "shout": lambda c: c == "!",
           "symbol": lambda c: c in "#*$%&|<>{}[]=_~^\\/@+", "quote": lambda c: c in "'\"`()-", "space": lambda c: c in " \t\r\v\f", "line": lambda c: c == "\n"}
_SHARES = np.array([[b < 128 and test(chr(b)) for b in range(256)] for test in CLASSES.values()])
STATISTICS = [*CLASSES, "beyond_ascii", "word_bytes", "words", "distinct", "doubled"]
FOURIER, KERNEL_WIDTH, RIDGE = 256, 3.0, 1e-3
CALIBRATION_PART = 4
SCORE_STEPS = 1000


def text_statistics(column: pa.Array) -> np.ndarray:
    """One row of ``STATISTICS`` for each text."""
    out = []
    for _, data, offsets in text_slices(column):
        n = len(offsets) - 1
        per_text = lambda flags: np.diff(np.concatenate([[0], np.cumsum(flags)])[offsets])
        size = np.maximum(np.diff(offsets), 1)
        start, end, text = word_spans(data, offsets, ASCII_SPACE)
        words = np.maximum(np.bincount(text, minlength=n), 1)
        hashes = span_hashes(ASCII_LOWER[data], start, end)
        own = mixed(hashes + text.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C13))
        distinct = text[np.unique(own, return_index=True)[1]]
        doubled = text[1:][own[1:] == own[:-1]]
        out.append(np.stack([*[per_text(share[data]) / size for share in _SHARES], per_text(data > 127) / size,
                             np.bincount(text, end - start, n) / words / 10, np.log1p(np.bincount(text, minlength=n)) / 10,
                             np.bincount(distinct, minlength=n) / words, np.bincount(doubled, minlength=n) / words], axis=1))
    return np.concatenate(out) if out else np.empty((0, len(STATISTICS)))


def _matrix(column: pa.Array) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def fourier_features(mean: np.ndarray, spread: np.ndarray, seed: int = 7) -> Callable[[np.ndarray], np.ndarray]:
    random = np.random.default_rng(seed)
    weights = random.normal(0, 1 / KERNEL_WIDTH, (len(mean), FOURIER)) / spread[:, None]
    phase = random.uniform(0, 2 * np.pi, FOURIER) - mean @ weights

    def features(x: np.ndarray) -> np.ndarray:
        return np.hstack([np.sqrt(2 / FOURIER) * np.cos(x @ weights + phase), np.ones((len(x), 1))])
    return features


def summed_equations(rows: DataFrame, features: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """Sum over (statistics, quality) of z z' for z = features and quality, as one matrix."""
    def part(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            z = np.hstack([features(_matrix(batch["statistics"])), batch["quality"].to_numpy()[:, None]])
            total = z.T @ z if total is None else total + z.T @ z
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()])], ["total"])

    def fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            for x in batch["total"]:
                x = np.frombuffer(x.as_buffer())
                total = x if total is None else total + x
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()])], ["total"])

    # Sums of partitions meet in few tasks, and theirs on the driver.
    sums = rows.select("statistics", F.col("quality").cast("double").alias("quality")).mapInArrow(part, "total binary").repartition(8).mapInArrow(fold, "total binary")
    return sum(np.frombuffer(row[0]) for row in sums.collect()).reshape(FOURIER + 2, FOURIER + 2)


def isotonic(score: np.ndarray, mean: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """The non-decreasing fit to ``mean`` at ascending scores (pool adjacent violators)."""
    pools: list[list[float]] = []
    for m, w in zip(mean, weight, strict=True):
        pools.append([m, w, 1])
        while len(pools) > 1 and pools[-2][0] >= pools[-1][0]:
            m2, w2, n2 = pools.pop()
            m1, w1, n1 = pools[-1]
            pools[-1] = [(m1 * w1 + m2 * w2) / (w1 + w2), w1 + w2, n1 + n2]
    return np.repeat([p[0] for p in pools], [p[2] for p in pools])


def quality_scores(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The quality of each row of ``docs`` (doc_id, text): doc_id and score, 0 to 1.

    ``labels`` (doc_id, quality 0 or 1) are learnt from; the score estimates how likely 1 is. Only the text
    enters a score. A null or empty text has statistics of 0 and is scored like any other. Labels without
    document or quality are ignored, and repeated ones count as often as they occur. Without labels of
    either kind every score is the share of 1, or 0.5. Repeated rows get equal scores.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = text_statistics(batch["text"])
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(list(x), pa.list_(pa.float64()))], ["doc_id", "statistics"])

    measured = saved(docs.select("doc_id", F.col("text").cast("string").alias("text")).mapInArrow(measure, f"doc_id {kind}, statistics array<double>"), "text_statistics")
    known = saved(measured.join(labels.filter("quality IN (0, 1)").select("doc_id", "quality"), "doc_id")
                  .withColumn("part", F.pmod(F.xxhash64("doc_id"), F.lit(CALIBRATION_PART))), "labelled")
    column = [F.col("statistics")[i] for i in range(len(STATISTICS))]
    n, good, *moments = known.agg(F.count("*"), F.sum("quality"), *[F.avg(c) for c in column], *[F.stddev_pop(c) for c in column]).first()
    if not n or good in (0, n):
        return measured.select("doc_id", F.lit(good / n if n else 0.5).alias("score"))
    mean, spread = np.array(moments, float).reshape(2, -1)
    features = fourier_features(mean, np.maximum(spread, 1e-6))
    sums = summed_equations(known.filter("part > 0"), features)
    weights = np.linalg.solve(sums[:-1, :-1] + RIDGE * np.eye(FOURIER + 1) * max(sums[-2, -2], 1), sums[:-1, -1])

    def raw(rows: DataFrame, curve: tuple[np.ndarray, np.ndarray] | None) -> DataFrame:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                score = np.clip(features(_matrix(batch["statistics"])) @ weights, -1, 2)
                score = np.interp(score, *curve) if curve else np.round(score * SCORE_STEPS) / SCORE_STEPS
                yield pa.RecordBatch.from_arrays([batch[0], pa.array(score)], [batch.schema.names[0], "score"])
        first = rows.columns[0]
        return rows.mapInArrow(run, f"{first} {rows.schema[first].dataType.simpleString()}, score double")

    held = raw(known.filter("part = 0").select("quality", "statistics"), None)
    steps = held.groupBy("score").agg(F.avg("quality"), F.count("*")).orderBy("score").collect()
    score, share, weight = np.array([tuple(s) for s in steps] or [(0, 0, 1), (1, 1, 1)], float).T
    return raw(measured, (score, isotonic(score, share, weight)))
