"""Near-duplicate documents by one-permutation MinHash, linked and grouped at any scale.

Each document's set of word shingles is hashed once. The hash range is cut into bins, the least
hash of a bin is its value, and an empty bin borrows from a bin that a fixed random order picks
(optimal densification), so sets with Jaccard similarity J agree in a bin with probability J.
Bands of bins are bucket keys. With 36 bands of 6 bins, a pair at similarity 0.8 shares no bucket
once in 50,000 times; more similar pairs practically always share one.

A bucket never emits all of its pairs. One hub, the member that shares most buckets, is compared
with the rest (a star), which settles nearly all buckets. Members of those that still hold several
components are compared in blocks: a task takes two blocks, counts what all of their sets have in
common as products of matrices, and emits no more links than connect them. Comparison is exact, on
full sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskmesh.llm.storage import saved, small_side
from riskmesh.llm.words import ASCII_LOWER, ASCII_SPACE, mixed, run_hashes, span_hashes, text_slices, word_spans

BANDS, BAND_BINS = 36, 6
_BINS = BANDS * BAND_BINS
_BORROW_TRIES = 32
# So many members of an open bucket are compared with each other, or with as many others, in one go.
BLOCK_NODES = 256
_COLUMNS = 4096


def shingle_sets(column: pa.Array, shingle_words: int) -> Iterator[np.ndarray]:
    """Each text's distinct shingle hashes, ascending.

    A text with fewer words than a shingle has its whole word sequence as its only one; a text
    without words has none.
    """
    for _, data, offsets in text_slices(column):
        data = ASCII_LOWER[data]
        start, end, text = word_spans(data, offsets, ASCII_SPACE)
        words = span_hashes(data, start, end)
        shingles = run_hashes(words, shingle_words)
        bounds = np.searchsorted(text, np.arange(len(offsets)))
        for a, b in zip(bounds[:-1], bounds[1:], strict=True):
            if b - a >= shingle_words:
                yield np.unique(shingles[a:b - shingle_words + 1])
            else:
                yield run_hashes(words[a:b], b - a) if b > a else shingles[:0]


def _borrowing(block: int) -> np.ndarray:
    """For each try and bin, the bin to borrow from."""
    tries = np.arange(block * _BORROW_TRIES, (block + 1) * _BORROW_TRIES, dtype=np.uint64)[:, None]
    return (mixed(tries * np.uint64(_BINS) + np.arange(_BINS, dtype=np.uint64) + np.uint64(1)) % np.uint64(_BINS)).astype(np.int64)


def band_keys(shingles: np.ndarray, borrow: list[np.ndarray]) -> np.ndarray:
    """The bucket keys of a non-empty ascending set. ``borrow`` keeps the orders used so far."""
    bins = ((shingles >> np.uint64(32)) * np.uint64(_BINS) >> np.uint64(32)).astype(np.int64)
    first = np.flatnonzero(np.diff(bins, prepend=-1))
    least = np.zeros(_BINS, np.uint64)
    least[bins[first]] = shingles[first]
    full = np.zeros(_BINS, bool)
    full[bins[first]] = True
    empty, block = np.flatnonzero(~full), 0
    while len(empty):
        if block == len(borrow):
            borrow.append(_borrowing(block))
        source = borrow[block][:, empty]
        hit = full[source]
        found = hit.any(axis=0)
        least[empty[found]] = least[source[hit.argmax(axis=0)[found], np.flatnonzero(found)]]
        empty, block = empty[~found], block + 1
    keys = np.arange(1, BANDS + 1, dtype=np.uint64)
    for column in least.reshape(BANDS, BAND_BINS).T:
        keys = mixed(keys * np.uint64(0x9E3779B97F4A7C13) + column)
    return keys.view(np.int64)


def _signatures(shingle_words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        borrow: list[np.ndarray] = []
        for batch in batches:
            sizes, digests, keys = [], [], []
            for s in shingle_sets(batch["text"], shingle_words):
                sizes.append(len(s))
                digests.append(xxhash.xxh3_128_digest(s.tobytes()) if len(s) else None)
                keys.append(band_keys(s, borrow) if len(s) else None)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()), pa.array(keys, pa.list_(pa.int64()))],
                ["doc_id", "n_shingles", "digest", "keys"])
    return run


def _sets(shingle_words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [s.view(np.int64) for s in shingle_sets(batch["text"], shingle_words)]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(sets, pa.list_(pa.int64()))], ["node", "shingles"])
    return run


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for each node of ``links`` (a, b): the smallest node it is connected with.

    Alternates between tying larger and smaller neighbours to each node's least neighbour, until
    every component is a star around its least node. Takes a logarithmic number of passes.
    """
    edges = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a != b")
    while True:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        large = both.filter("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").filter("b != m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        edges = saved(small.union(least.select("a", F.col("m").alias("b"))).distinct(), "component_edges")
        roots = edges.select(F.col("b").alias("a"), F.col("b").alias("component")).distinct()
        # Done when every node hangs on one root, and no root hangs on another.
        seen = edges.withColumnRenamed("b", "component").union(roots)
        if seen.groupBy("a").agg(F.count("*").alias("n")).filter("n > 1").isEmpty():
            return seen.withColumnRenamed("a", "node")


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) of nodes whose full sets are similar enough."""
    a = sets.select(F.col("node").alias("a"), F.col("shingles").alias("of_a"))
    b = sets.select(F.col("node").alias("b"), F.col("shingles").alias("of_b"))
    common = F.size(F.array_intersect("of_a", "of_b"))
    return (pairs.join(a, "a").join(b, "b")
            .filter(100 * common >= percent * (F.size("of_a") + F.size("of_b") - common)).select("a", "b"))


def _linked_within(percent: int):
    """Links of one block of a bucket: as few as connect all that is similar there and isn't connected yet."""
    def run(block: pa.Table) -> pa.Table:
        nodes, rows = block["node"].to_numpy(), block["shingles"].combine_chunks()
        sizes = rows.value_lengths().to_numpy().astype(np.int64)
        _, column = np.unique(rows.flatten().to_numpy(), return_inverse=True)
        owner = np.repeat(np.arange(len(nodes)), sizes)
        order = np.argsort(column, kind="stable")
        column, owner = column[order], owner[order]
        common = np.zeros((len(nodes), len(nodes)), np.float32)
        # Shingles are taken some at a time, so the memory doesn't depend on their number.
        for first in range(0, int(column[-1]) + 1, _COLUMNS):
            part = slice(*np.searchsorted(column, [first, first + _COLUMNS]))
            has = np.zeros((len(nodes), _COLUMNS), np.float32)
            has[owner[part], column[part] - first] = 1
            common += has @ has.T
        similar = 100 * common.astype(np.int64) >= percent * (sizes[:, None] + sizes - common.astype(np.int64))
        component = block["component"].to_numpy()
        similar |= component[:, None] == component
        a, b, new = [], [], np.ones(len(nodes), bool)
        for root in range(len(nodes)):
            reached, new[root] = [root] if new[root] else [], False
            while reached:
                at = reached.pop()
                found = np.flatnonzero(similar[at] & new)
                new[found] = False
                reached += found.tolist()
                joined = nodes[found[component[found] != component[at]]]
                a += [nodes[at]] * len(joined)
                b += joined.tolist()
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})
    return run


def _links(members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links that connect all that is similar among the members (key, node, size, rank) of buckets."""
    hubs = saved(members.groupBy("key").agg(F.max(F.struct("rank", "node", "size")).alias("hub")).select("key", F.col("hub.node").alias("hub"), F.col("hub.size").alias("hub_size")), "hubs")
    rest = members.join(hubs, "key").filter("node != hub")
    pairs = (rest.filter(100 * F.least("size", "hub_size") >= percent * F.greatest("size", "hub_size"))
             .select(F.greatest("node", "hub").alias("a"), F.least("node", "hub").alias("b")).distinct())
    stars = saved(_confirmed(pairs, sets, percent), "stars")

    labelled = saved(rest.select("key", "node").join(connected_components(stars), "node", "left").select("key", "node", F.coalesce("component", "node").alias("component")), "labelled")
    # Of buckets with the same members one is enough.
    unsettled = (labelled.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high"), F.count("*").alias("crowd"), F.bit_xor(F.xxhash64("node")).alias("members"))
                 .filter("low != high").groupBy("crowd", "members").agg(F.min("key").alias("key")))
    blocks = F.ceil(F.col("crowd") / BLOCK_NODES).cast("int")
    own = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    others = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda i: F.struct(F.least(i, "own").alias("one"), F.greatest(i, "own").alias("other")))
    # Blocks meet in pairs; one alone meets itself.
    meetings = F.filter(others, lambda m: (m["one"] != m["other"]) | (F.col("blocks") == 1))
    open_members = labelled.join(unsettled.select("key", blocks.alias("blocks")), "key").select("key", "node", "component", "blocks").withColumn("own", own)
    placed = open_members.join(sets, "node").select("key", "node", "component", "shingles", F.explode(meetings).alias("m")).select("key", "node", "component", "shingles", "m.*")
    return stars.union(saved(placed.groupBy("key", "one", "other").applyInArrow(_linked_within(percent), "a long, b long"), "block_links"))


def near_duplicates(docs: DataFrame, percent: int = 80, shingle_words: int = 5) -> DataFrame:
    """The group of near duplicates that each document (doc_id, text) belongs to.

    Words are runs of anything but ASCII white space, with A-Z lower-cased. Documents are linked if
    their shingle sets have at least ``percent`` in common (Jaccard). Returns one row for each row of
    ``docs``: doc_id, n_shingles, component_id (the smallest doc_id that links reach, itself
    included) and kept (whether it is that one).

    A null text or one without words is linked with nothing. Rows without doc_id can't be named as
    part of a group: component_id is null and kept true. Repeated rows share their component. Other
    columns are ignored.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    signed = saved(docs.mapInArrow(_signatures(shingle_words), "doc_id long, n_shingles long, digest binary, keys array<long>"), "signatures")

    # Equal sets are one node, named by its smallest document, however many copies there are.
    named = signed.filter("doc_id IS NOT NULL AND digest IS NOT NULL")
    nodes = saved(named.groupBy("digest").agg(F.min("doc_id").alias("node")), "nodes")
    in_buckets = (named.join(nodes.withColumnRenamed("node", "doc_id"), ["digest", "doc_id"])
                  .select(F.explode("keys").alias("key"), F.col("doc_id").alias("node"), F.col("n_shingles").alias("size")))
    shared = in_buckets.groupBy("key").agg(F.count("*").alias("crowd")).filter("crowd > 1")
    crowded = saved(in_buckets.join(shared, "key"), "shared_buckets")
    ranks = saved(crowded.groupBy("node").agg(F.sum("crowd").alias("rank")), "ranks")
    members = crowded.drop("crowd").join(ranks, "node").dropDuplicates(["key", "node"])

    candidates = docs.join(small_side(ranks.select(F.col("node").alias("doc_id"))), "doc_id", "left_semi")
    sets = saved(candidates.mapInArrow(_sets(shingle_words), "node long, shingles array<long>").dropDuplicates(["node"]), "shingle_sets")
    nodes = nodes.join(connected_components(_links(members, sets, percent)), "node", "left").select("digest", F.coalesce("component", "node").alias("node"))
    return (signed.drop("keys").join(nodes, "digest", "left")
            .select("doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("node", "doc_id")).alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True))))


def without_near_duplicates(docs: DataFrame, percent: int = 80, shingle_words: int = 5) -> DataFrame:
    """``docs`` with one document of each group of near duplicates; rows without doc_id all stay.

    Of rows that repeat both doc_id and text, one stays.
    """
    groups = saved(near_duplicates(docs, percent, shingle_words), "groups")
    rest = docs.join(small_side(groups.filter("NOT kept").select("doc_id").distinct()), "doc_id", "left_anti").select(docs.columns)
    repeated = groups.filter("kept AND doc_id IS NOT NULL").groupBy("doc_id").count().filter("count > 1").select("doc_id")
    repeated = saved(repeated, "repeated_ids")
    if repeated.isEmpty():
        return rest
    single = rest.join(small_side(repeated), "doc_id", "left_anti").select(docs.columns)
    return single.union(rest.join(small_side(repeated), "doc_id", "left_semi").select(docs.columns).dropDuplicates(["doc_id", "text"]))
