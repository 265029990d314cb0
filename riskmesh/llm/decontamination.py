"""Benchmark passages inside a training corpus, found through a positional inverted index.

The corpus is counted once for the words of the benchmark. Each window of an item then has a rarest
and a second rarest word, and only those words' postings are stored: for each document, where they
occur. A posting minus the word's place in the item is the place where the item would have to start;
where the lists of several rare words agree on it, the passage is compared word by word. Postings
that agree nearly are proximity matches: the passage with words put in or left out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskmesh.llm.storage import saved, small_side
from riskmesh.llm.words import ASCII_LOWER, ASCII_NON_ALNUM, span_hashes, text_slices, word_spans

# So many of the benchmark's distinct words go to every task (8 bytes each). The postings of a larger
# benchmark are made for every word instead of for these.
TASK_TERMS = 1_000_000


def word_hashes(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(hashes of all words, where each text's begin and end among them) for slices of a column."""
    for _, data, offsets in text_slices(column):
        data = ASCII_LOWER[data]
        start, end, text = word_spans(data, offsets, ASCII_NON_ALNUM)
        yield span_hashes(data, start, end).view(np.int64), np.searchsorted(text, np.arange(len(offsets)))


def _among(words: np.ndarray, terms: np.ndarray | None) -> np.ndarray:
    """The places of ``words`` that are in the ascending ``terms``; all of them for None."""
    if terms is None:
        return np.arange(len(words))
    at = np.minimum(np.searchsorted(terms, words), len(terms) - 1)
    return np.flatnonzero(terms[at] == words)


def _known(terms: DataFrame) -> np.ndarray | None:
    """The sorted values of one column, if there are few enough for every task."""
    rows = terms.limit(TASK_TERMS + 1).toArrow()[0].to_numpy()
    return np.sort(rows) if 0 < len(rows) <= TASK_TERMS else None


def item_words(items: DataFrame) -> DataFrame:
    """(item_id, item, words) with each item's word hashes; ``item`` tells rows of one id apart."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = [h[a:b] for h, at in word_hashes(batch["text"]) for a, b in zip(at[:-1], at[1:], strict=True)]
            yield pa.RecordBatch.from_arrays([batch["item_id"], batch["item"], pa.array(words, pa.list_(pa.int64()))], ["item_id", "item", "words"])
    texts = items.select(F.col("item_id").cast("string").alias("item_id"), F.col("text").cast("string").alias("text"))
    keyed = texts.withColumn("item", F.md5(F.concat_ws("\n", F.coalesce("item_id", F.lit("\t")), "text"))).dropDuplicates(["item"])
    return keyed.mapInArrow(run, "item_id string, item string, words array<long>").filter(F.size("words") > 0)


def term_counts(docs: DataFrame, terms: np.ndarray | None) -> DataFrame:
    """(term, n): how often each of ``terms`` occurs in all texts."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [h[_among(h, terms)] for h, _ in word_hashes(batch["text"])]
            if found:
                term, n = np.unique(np.concatenate(found), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(term), pa.array(n)], ["term", "n"])
    return docs.select("text").mapInArrow(run, "term long, n long").groupBy("term").agg(F.sum("n").alias("n"))


def rare_places(items: DataFrame, counts: DataFrame, window: int) -> DataFrame:
    """(item, term, place) of the rarest and the second rarest word of each window of the items."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for item, terms, n in zip(batch["item"].to_pylist(), batch["words"].to_pylist(), batch["counts"].to_pylist(), strict=True):
                size = min(window, len(terms))
                order = np.argsort(np.lib.stride_tricks.sliding_window_view(np.array(n), size), axis=1, kind="stable")[:, :2]
                places = np.unique(order + np.arange(len(order))[:, None])
                out += [(item, terms[p], int(p)) for p in places]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out, strict=True), (pa.string(), pa.int64(), pa.int64()), strict=True)], ["item", "term", "place"])
    counted = (items.select("item", "words", F.posexplode("words").alias("place", "term")).join(counts, "term", "left")
               .groupBy("item", "words").agg(F.sort_array(F.collect_list(F.struct("place", F.coalesce("n", F.lit(0)).alias("n")))).alias("counts"))
               .select("item", "words", F.col("counts.n").alias("counts")))
    return counted.mapInArrow(run, "item string, term long, place long")


def postings(docs: DataFrame, terms: np.ndarray | None) -> DataFrame:
    """(doc_id, text_key, n_words, terms, places): the positional index, one row for each document."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, found, places = [], [], []
            for h, at in word_hashes(batch["text"]):
                hit = _among(h, terms)
                cuts = np.searchsorted(hit, at)
                sizes += np.diff(at).tolist()
                found += [h[hit[a:b]] for a, b in zip(cuts[:-1], cuts[1:], strict=True)]
                places += [hit[a:b] - first for a, b, first in zip(cuts[:-1], cuts[1:], at[:-1], strict=True)]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["text_key"], pa.array(sizes, pa.int64()), pa.array(found, pa.list_(pa.int64())), pa.array(places, pa.list_(pa.int64()))],
                ["doc_id", "text_key", "n_words", "terms", "places"])
    return docs.mapInArrow(run, "doc_id long, text_key string, n_words long, terms array<long>, places array<long>")


def aligned(index: DataFrame, places: DataFrame) -> DataFrame:
    """(text_key, item, start, place): a rare word's posting, and where the item would start there."""
    postings_ = (index.filter(F.size("terms") > 0).dropDuplicates(["text_key"])
                 .select("text_key", F.explode(F.arrays_zip("terms", "places")).alias("p")).select("text_key", F.col("p.terms").alias("term"), F.col("p.places").alias("at")))
    return postings_.join(small_side(places), "term").select("text_key", "item", (F.col("at") - F.col("place")).alias("start"), "place")


def exact_matches(docs: DataFrame, starts: DataFrame, items: DataFrame, window: int) -> DataFrame:
    """(text_key, n_hit, item_ids): words inside occurring windows, and the items they are from."""
    def words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            of_text = [h[a:b] for h, at in word_hashes(batch["text"]) for a, b in zip(at[:-1], at[1:], strict=True)]
            yield pa.RecordBatch.from_arrays([batch["text_key"], pa.array(of_text, pa.list_(pa.int64()))], ["text_key", "of_text"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hits, ids = [], []
            for text, tries in zip(batch["of_text"], batch["tries"], strict=True):
                text = text.values.to_numpy()
                hit, found = np.zeros(len(text), bool), set()
                for item_id, start, item in zip(*[tries.values.field(i) for i in range(3)], strict=True):
                    item, start = item.values.to_numpy(), start.as_py()
                    size = min(window, len(item))
                    a, b = max(0, -start), min(len(item), len(text) - start)
                    if b - a < size:
                        continue
                    same = np.concatenate([[False], item[a:b] == text[start + a:start + b], [False]])
                    edges = np.flatnonzero(same[1:] != same[:-1])
                    for x, y in zip(edges[::2], edges[1::2], strict=True):
                        if y - x >= size:
                            hit[start + a + x:start + a + y] = True
                            found.add(item_id.as_py())
                hits.append(int(hit.sum()))
                ids.append(sorted(found - {None}))
            yield pa.RecordBatch.from_arrays([batch["text_key"], pa.array(hits, pa.int64()), pa.array(ids, pa.list_(pa.string()))], ["text_key", "n_hit", "item_ids"])

    tries = starts.join(items, "item").groupBy("text_key").agg(F.collect_list(F.struct("item_id", "start", "words")).alias("tries"))
    texts = docs.join(small_side(saved(starts.select("text_key").distinct(), "matched_texts")), "text_key", "left_semi").dropDuplicates(["text_key"])
    return texts.select("text_key", "text").mapInArrow(words, "text_key string, of_text array<long>").join(tries, "text_key").mapInArrow(
        compare, "text_key string, n_hit long, item_ids array<string>")


def _near(found: Column, slack: int) -> Column:
    """Whether different words of an item ask for starts at most ``slack`` words apart."""
    ordered = F.sort_array(found)
    return F.exists(F.zip_with(F.slice(ordered, 2, F.greatest(F.size(ordered) - 1, F.lit(0))), F.slice(ordered, 1, F.greatest(F.size(ordered) - 1, F.lit(0))),
                               lambda b, a: (b["place"] != a["place"]) & (b["start"] - a["start"] <= slack)), lambda x: x)


def _keyed(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), _text().alias("text"), F.md5(_text()).alias("text_key"))


def _text() -> Column:
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def _searched(docs: DataFrame, items: DataFrame, window: int) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The index of keyed ``docs``, the alignments in it, and the exact matches."""
    items = saved(item_words(items), "benchmark_words")
    counts = term_counts(docs, _known(items.select(F.explode("words")).distinct()))
    places = saved(rare_places(items, counts, window), "rare_places")
    index = saved(postings(docs, _known(places.select("term").distinct())), "postings")
    found = saved(aligned(index, places), "alignments")

    # One rare word is enough where an item has no second one.
    needed = places.groupBy("item").agg(F.least(F.countDistinct("place"), F.lit(2)).alias("needed"))
    starts = (found.groupBy("text_key", "item", "start").agg(F.count("*").alias("n")).join(small_side(needed), "item")
              .filter("n >= needed").select("text_key", "item", "start"))
    return index, found, exact_matches(docs, saved(starts, "starts"), items, window)


def benchmark_matches(docs: DataFrame, items: DataFrame, window: int = 10, slack: int = 3) -> DataFrame:
    """What of a benchmark (item_id, text) each of ``docs`` (doc_id, text) contains.

    Words are runs of ASCII letters, digits and anything beyond ASCII, with A-Z lower-cased. A passage
    matches where ``window`` consecutive words of an item occur; a shorter item must occur whole.
    Returns one row for each row of ``docs``: doc_id, n_words, n_hit (words inside matches), item_ids
    (matched items, sorted as strings) and n_near (items that match at least by proximity: two rare
    words at their distance in the item, give or take ``slack``).

    Null or empty texts have no words and match nothing, on either side. Items without item_id count
    in n_hit only. Repeated rows get equal results; other columns are ignored.
    """
    index, found, exact = _searched(_keyed(docs), items, window)
    near = (found.groupBy("text_key", "item").agg(F.collect_set(F.struct("start", "place")).alias("found"))
            .filter(_near(F.col("found"), slack)).groupBy("text_key").agg(F.count("*").alias("n_near")))
    return (index.select("doc_id", "text_key", "n_words").join(exact, "text_key", "left").join(near, "text_key", "left")
            .select("doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
                    F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids"), F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near")))


def without_matches(docs: DataFrame, items: DataFrame, window: int = 10) -> DataFrame:
    """The rows of ``docs`` that contain no window of ``items``, unchanged, repeated ones and those without text too."""
    exact = _searched(_keyed(docs), items, window)[2]
    found = saved(exact.filter("n_hit > 0").select("text_key"), "contaminated_texts")
    return docs.select(F.struct("*").alias("row"), F.md5(_text()).alias("text_key")).join(small_side(found), "text_key", "left_anti").select("row.*")
