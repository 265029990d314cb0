"""Quality rules for web text: repetition counts, and a likelihood ratio against trusted documents.

Word endings keep the style of a text (ordinary prose, shouting, tables, symbol noise) and few
enough distinct values to count. Pairs of neighbouring endings are hashed into buckets.
Two multinomials over the buckets, one of trusted documents and one of the whole corpus, give each
bucket a log-likelihood ratio. A document's score is its mean ratio, so length doesn't matter, and
one fixed threshold decides about every document. All of it is built-in Spark expressions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskmesh.llm.storage import saved, small_side

BUCKETS = 1 << 14
ENDING_CHARS = 2
REPEAT_WINDOW = 8
PRIOR = 1000
# Mean log-likelihood ratio of an n-gram below which a document reads unlike the trusted ones.
THRESHOLD = -0.8
SPACE = r"[ \t-\r]"


def bound(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, which is computed once however often ``body`` uses it."""
    return F.transform(F.array(value), body)[0]


def words_of(text: Column) -> Column:
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), SPACE + "+"), "")


def window_hashes(words: Column, window: int = REPEAT_WINDOW) -> Column:
    """A hash of each ``window`` consecutive words."""
    def joined(hashes: Column) -> Column:
        windows = F.transform(hashes, lambda h, i: F.xxhash64(h, *[F.get(hashes, i + k) for k in range(1, window)]))
        return F.slice(windows, 1, F.greatest(F.size(hashes) - window + 1, F.lit(0)))
    return bound(F.transform(words, lambda w: F.xxhash64(w)), joined)


def repeated_words(windows: Column, window: int = REPEAT_WINDOW) -> Column:
    """How many words lie in windows that a text holds twice or more."""
    def covered(starts: Column) -> Column:
        steps = F.transform(starts, lambda s, i: F.when(i == 0, window).otherwise(F.least(F.lit(window), s - starts[i - 1])))
        return F.aggregate(steps, F.lit(0), lambda total, n: total + n)

    def repeats(ordered: Column) -> Column:
        same = lambda x, i: F.coalesce(F.get(ordered, i)["hash"] == x["hash"], F.lit(False))
        again = F.filter(ordered, lambda x, i: same(x, i - 1) | same(x, i + 1))
        return bound(F.sort_array(F.transform(again, lambda x: x["at"])), covered)

    at = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("hash"), i.alias("at"))))
    return F.when(F.size(F.array_distinct(windows)) == F.size(windows), 0).otherwise(bound(at, repeats)).cast("long")


def ngram_buckets(words: Column) -> Column:
    """The bucket of each pair of neighbouring word endings; the last word's neighbour is null.

    A word that is said again at once has the last bucket, whatever the word.
    """
    ending = lambda w: F.substring(w, -ENDING_CHARS, ENDING_CHARS)
    return F.transform(words, lambda w, i: F.when(w == F.get(words, i + 1), F.lit(BUCKETS - 1).cast("long"))
                       .otherwise(F.pmod(F.xxhash64(ending(w), ending(F.get(words, i + 1))), F.lit(BUCKETS - 1))))


def ngram_weights(docs: DataFrame, trusted: DataFrame) -> Column:
    """Each bucket's log-likelihood ratio, trusted documents to all, as a constant array.

    Without any trusted document every weight is 0.
    """
    marked = docs.select("doc_id", "text").join(small_side(saved(trusted.select("doc_id").distinct().withColumn("target", F.lit(1)), "trusted")), "doc_id", "left")
    counts = (marked.withColumn("words", words_of(F.col("text")))
              .select(F.coalesce("target", F.lit(0)).alias("target"), F.explode(ngram_buckets(F.col("words"))).alias("bucket"))
              .groupBy("bucket").agg(F.count("*").alias("raw"), F.sum("target").alias("target")))
    counts = counts.union(docs.sparkSession.range(BUCKETS).select("id", F.lit(0).alias("raw"), F.lit(0).alias("target")))
    counts = saved(counts.groupBy("bucket").agg(F.sum("raw").alias("raw"), F.sum("target").alias("target")), "ngram_counts")
    raw, target = counts.agg(F.sum("raw"), F.sum("target")).first()
    # Trusted counts start from PRIOR n-grams spread as in the corpus, so few of them don't look like a difference.
    share = (F.col("raw") + 1) / F.lit(raw + BUCKETS)
    ratio = F.log((F.col("target") + PRIOR * share) / F.lit(target + PRIOR) / share)
    weights = [row[0] for row in counts.orderBy("bucket").select(ratio if target else F.lit(0.0)).collect()]
    return F.split(F.lit(",".join(f"{w:.4f}" for w in weights)), ",").cast("array<double>")


def verdict(text: Column, weights: Column, threshold: float) -> Column:
    """A struct of what ``quality_rules`` returns for a text; each part is computed once."""
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike("[^ \t-\r]"))

    def counted(words: Column) -> Column:
        return F.struct(
            F.size(words).cast("long").alias("n_words"),
            F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
            F.regexp_count(text, F.lit("[#*$%&|<>]")).cast("long").alias("n_symbols"),
            bound(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
            bound(window_hashes(words), lambda w: repeated_words(w)).alias("n_repeat_words"),
            bound(ngram_buckets(words), lambda b: F.aggregate(b, F.lit(0.0), lambda total, i: total + F.get(weights, i.cast("int")))
                  / F.greatest(F.size(b), F.lit(1))).alias("score"))

    def judged(q: Column) -> Column:
        failed = (q["n_words"] < 20) | (100 * q["n_repeat_words"] > 30 * q["n_words"])
        counts = [q[name].alias(name) for name in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "score")]
        return F.struct(*counts, failed.alias("base_failed"), (~failed & (q["score"] >= threshold)).alias("kept"))
    return bound(bound(words_of(text), counted), judged)


def quality_rules(docs: DataFrame, trusted: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Counts, score and verdict for each row of ``docs`` (doc_id, text).

    ``trusted`` (doc_id) names the documents that the corpus should read like. Words are runs of
    anything but ASCII white space. Returns doc_id, n_words, word_chars, n_symbols, n_dup_lines,
    n_repeat_words, base_failed (under 20 words, or over 30 % of them in repeated windows), score and
    kept. A null or empty text has no words, score 0, and fails. Repeated rows get equal results;
    other columns are ignored.
    """
    found = docs.select("doc_id", verdict(F.coalesce(F.col("text").cast("string"), F.lit("")), ngram_weights(docs, trusted), threshold).alias("verdict"))
    return found.select("doc_id", "verdict.*")


def accepted(docs: DataFrame, trusted: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """The rows of ``docs`` that the rules keep, unchanged, repeated ones too; a null or empty text is never kept."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    return docs.filter(verdict(text, ngram_weights(docs, trusted), threshold)["kept"])
