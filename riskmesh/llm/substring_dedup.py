"""Passages that occur more than once in a corpus, with their true edges.

A gear hash rolls over each text, and the text is cut where the hash is least among its neighbours. Equal
passages are so cut into equal chunks wherever they stand and whatever was inserted before them, and one of
the least length holds a whole chunk. Chunks whose digest occurs again make up a passage; beyond its outer
ones, the text next to them is compared with that at their other places, sorted, so that each meets the one
it has most in common with.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskmesh.llm.storage import saved, small_side
from riskmesh.llm.words import mixed, span_hashes, text_slices

LEAST_PASSAGE = 100
# Each byte moves the gear hash on by 4 of its 64 bits, so it knows the last 16 bytes.
GEAR_BITS, GEAR_BYTES = 4, 16
_GEAR = np.random.default_rng(20250117).integers(0, 2**64 - 1, 256, np.uint64)
_PLACE = "doc_id:bigint,start:int,length:int"
_MARK = "start:int,end:int,again:boolean,first_doc_id:bigint,copies:bigint"
_SIDE = "chunk:bigint,context:binary,again:boolean,edge:int,gap:int"


def _sliding(best: np.ufunc, x: np.ndarray, n: int) -> np.ndarray:
    """``best`` of each ``n`` consecutive values."""
    width = 1
    while width < n:
        step = min(width, n - width)
        x, width = best(x[:-step], x[step:]), width + step
    return x


def gear_hashes(data: np.ndarray) -> np.ndarray:
    """The rolling hash after each byte: the one before, shifted, plus the byte's own number."""
    hashes, known = _GEAR[data], 1
    while known < GEAR_BYTES:
        hashes[known:] += hashes[:-known] << np.uint64(GEAR_BITS * known)
        known *= 2
    return mixed(hashes)


def chunks(data: np.ndarray, offsets: np.ndarray, near: int) -> tuple[np.ndarray, np.ndarray]:
    """(start, end) of the chunks between cuts, where the gear hash is the least of ``near`` consecutive ones.

    A chunk begins with the bytes that its first cut depends on, so neighbouring chunks overlap by these.
    """
    hashes, none = gear_hashes(data), np.uint64(2**64 - 1)
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    known = np.arange(len(data)) - offsets[text] >= GEAR_BYTES - 1
    hashes[~known] = none
    around = np.full(near - 1, none)
    least = _sliding(np.minimum, np.concatenate([around, hashes, around]), near)
    cuts = np.flatnonzero(known & (_sliding(np.maximum, least, near) == hashes)) if len(data) else np.arange(0)
    within = text[cuts[1:]] == text[cuts[:-1]]
    return cuts[:-1][within] - GEAR_BYTES + 1, cuts[1:][within] + 1


def _chunks(near: int):
    """The chunks of a batch, one row for each digest: its first place, and any others as a list.

    So a passage that fills the corpus has a row for each batch, not for each document. Rows keep the order of the
    text, and their columns put digest and length together: that makes them small when they are shuffled.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            doc_ids, parts = batch["doc_id"].to_numpy(), []
            for row, data, offsets in text_slices(batch["text"]):
                start, end = chunks(data, offsets, near)
                text = np.searchsorted(offsets, start, "right") - 1
                parts.append((span_hashes(data, start, end).view(np.int64), doc_ids[row + text], start - offsets[text], end - start))
            if not parts:
                continue
            digest, doc_id, start, length = [np.concatenate(p) for p in zip(*parts, strict=True)]
            order = np.lexsort((start, doc_id, digest))
            digest, doc_id, start, length = digest[order], doc_id[order], start[order].astype(np.int32), length[order].astype(np.int32)
            new = np.diff(digest, prepend=~digest[:1]) != 0
            first, rest = np.flatnonzero(new), np.flatnonzero(~new)
            bounds = np.searchsorted(rest, np.append(first, len(digest))).astype(np.int32)
            others = pa.ListArray.from_arrays(pa.array(bounds), pa.StructArray.from_arrays([pa.array(c[rest]) for c in (doc_id, start, length)], ["doc_id", "start", "length"]),
                                              mask=pa.array(np.diff(bounds) == 0))
            found = pa.RecordBatch.from_arrays([*[pa.array(c[first]) for c in (doc_id, start, digest, length)], others], ["doc_id", "start", "digest", "length", "others"])
            yield found.take(pa.array(np.argsort(order[first])))
    return run


def _marked(near: int):
    """The parts that chunks make up, in code points, and the text on both sides of each chunk.

    Chunks that touch make one part if all are first copies or none is. edge is where touching parts begin, as
    twice the number of the first, or end, as twice that of the last plus 1.
    All chunks near an edge tell how far the passage reaches, as a copy may end between the cuts of others; gap is
    how many code points there are from a chunk to the edge. Chunks farther inside have edge -1.
    Rows with the same doc_id get each other's chunks; those that a text doesn't have are left out.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bounds = np.concatenate([[0], np.cumsum(batch["chunks"].value_lengths().to_numpy(zero_copy_only=False))])
            flat = batch["chunks"].flatten()
            for row, data, offsets in text_slices(batch["text"]):
                rows = len(offsets) - 1
                own = bounds[row:row + rows + 1]
                part = flat.slice(own[0], own[-1] - own[0])
                text = np.repeat(np.arange(rows), np.diff(own))
                start = part.field(0).to_numpy() + offsets[text]
                end = start + part.field(2).to_numpy()
                digest, inside = part.field(1).to_numpy().view(np.uint64), end <= offsets[text + 1]
                own_chunk = inside & (span_hashes(data, np.where(inside, start, 0), np.where(inside, end, 0)) == digest)
                text, start, end, digest, part = text[own_chunk], start[own_chunk], end[own_chunk], digest[own_chunk], part.filter(pa.array(own_chunk))
                if not len(text):
                    continue
                of_row = np.searchsorted(text, np.arange(rows + 1))
                chars = np.concatenate([[0], np.cumsum(data & 0xC0 != 0x80)])
                apart = np.concatenate([[True], (text[1:] != text[:-1]) | (start[1:] > end[:-1]), [True]])
                group, ends = np.cumsum(apart[:-1]) - 1, np.flatnonzero(apart)
                outer = ends[group], ends[group + 1] - 1
                again, first, copies = [part.field(i).to_numpy(zero_copy_only=False) for i in (5, 3, 4)]
                new = np.flatnonzero(apart[:-1] | (np.diff(again, prepend=again[:1])))
                number = np.searchsorted(new, np.arange(len(text)), "right") - 1
                own = np.searchsorted(text[new], np.arange(rows + 1))
                raw, sides = data.tobytes(), []
                for after in (0, 1):
                    a, b = (end, np.minimum(end + near, offsets[text + 1])) if after else (np.maximum(start - near, offsets[text]), start)
                    context = [raw[i:j][::1 if after else -1] for i, j in zip(a.tolist(), b.tolist(), strict=True)]
                    inner, border = (end, end[outer[1]]) if after else (start, start[outer[0]])
                    edge = np.where(abs(border - inner) < near, 2 * (number[outer[after]] - own[text]) + after, -1)
                    gap = abs(chars[border] - chars[inner])
                    sides.append([pa.array(digest.view(np.int64)), pa.array(context, pa.binary()), part.field(5), pa.array(edge, pa.int32()), pa.array(gap, pa.int32())])
                sides = pa.StructArray.from_arrays([pa.concat_arrays(c) for c in zip(*sides, strict=True)], ["chunk", "context", "again", "edge", "gap"])
                sides = sides.take(pa.array(np.arange(2 * len(text)).reshape(2, -1).T.ravel()))
                places = [(chars[at] - chars[offsets[text[new]]]).astype(np.int32) for at in (start[new], end[np.append(new[1:], len(text)) - 1])]
                marks = pa.StructArray.from_arrays([pa.array(c) for c in (*places, again[new], np.minimum.reduceat(first, new), np.maximum.reduceat(copies, new))],
                                                   ["start", "end", "again", "first_doc_id", "copies"])
                lists = [pa.ListArray.from_arrays(pa.array(x.astype(np.int32)), y) for x, y in ((own, marks), (2 * of_row, sides))]
                yield pa.RecordBatch.from_arrays([batch["doc_id"].slice(row, rows), batch["text_id"].slice(row, rows), *lists], ["doc_id", "text_id", "marks", "sides"])
    return run


def _shared(a: bytes, b: bytes) -> int:
    """How many bytes ``a`` and ``b`` have in common at their beginning."""
    n = min(len(a), len(b))
    return n - ((int.from_bytes(a[:n]) ^ int.from_bytes(b[:n])).bit_length() + 7) // 8


def _chars(context: bytes, n: int, side: int) -> int:
    """Code points in the first ``n`` bytes; after a chunk, one that isn't whole doesn't count."""
    return sum(c & 0xC0 != 0x80 for c in context[:n]) - (side and n < len(context) and context[n] & 0xC0 == 0x80)


def _common(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What each context has in common with any other of its chunk, and with that of the first copy.

    Contexts come sorted, so the most similar one is next to each; the first copy's comes once more before all others.
    """
    def row(chunk: int, key: int, context: bytes, side: int, most: int, first: int) -> tuple[int, int, int]:
        return key, _chars(context, max(most, first), side), _chars(context, first, side)

    last, head, done = None, (None, b""), []
    for batch in batches:
        for chunk, key, context, side, copies, rank in zip(*[batch[c].to_pylist() for c in ("chunk", "key", "context", "side", "copies", "rank")], strict=True):
            if rank == 0:
                head = chunk, context
                continue
            shared = _shared(context, last[2]) if last and last[0] == chunk else 0
            if last:
                done.append(row(*last[:4], max(last[4], shared), last[5]))
            # The first copy has no earlier one; all that it shares is its own.
            first = _shared(context, head[1]) if head[0] == chunk and (copies > 1 or context != head[1]) else 0
            last = chunk, key, context, side, len(context) if copies > 1 else shared, first
        if done:
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*done, strict=True)], ["key", "common", "common_first"])
            done = []
    if last:
        yield pa.RecordBatch.from_arrays([pa.array([c], pa.int64()) for c in row(*last)], ["key", "common", "common_first"])


def _pieces(runs: list[tuple]) -> list[list]:
    """[start, end, first_doc_id, copies, again] of the parts of a passage that are first copies or not.

    ``runs`` are chunks that touch, and how far they reach: (chunks, start, end, and both as the first copy has them).
    Text that a first copy's chunk covers stays with it, as does text which the first copy of a later chunk lacks.
    """
    parts = []
    for marks, low, high, first_low, first_high in runs:
        start, end, again, first, copies = marks
        new = np.flatnonzero(np.diff(again, prepend=~again[:1]))
        own = [list(x) for x in zip(start[new].tolist(), end[np.append(new[1:], len(end)) - 1].tolist(), np.minimum.reduceat(first, new).tolist(),
                                    np.maximum.reduceat(copies, new).tolist(), again[new].tolist(), strict=True)]
        own[0][0], own[-1][1] = first_low if own[0][4] else low, first_high if own[-1][4] else high
        before = [[low, own[0][0], *own[0][2:4], False]] if low < own[0][0] else []
        parts += before + own + ([[own[-1][1], high, *own[-1][2:4], False]] if own[-1][1] < high else [])
    for i, part in enumerate(parts):
        if part[4]:
            part[0] = max([part[0]] + [p[1] for p in parts[max(0, i - 1):i] if not p[4]])
            part[1] = min([part[1]] + [p[0] for p in parts[i + 1:i + 2] if not p[4]])
    out = []
    for part in parts:
        if part[0] < part[1]:
            if out and out[-1][4] == part[4]:
                out[-1][1:4] = max(out[-1][1], part[1]), min(out[-1][2], part[2]), max(out[-1][3], part[3])
            else:
                out.append(part)
    return out


def _passages(least: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, edges, chunks_found in zip(batch["doc_id"].to_pylist(), batch["edges"].to_pylist(), batch["marks"], strict=True):
                marks = [chunks_found.values.field(i).to_numpy(zero_copy_only=False) for i in range(5)]
                reach = {e["edge"]: (e["common"], e["common_first"]) for e in edges}
                passages, bounds = [], sorted(reach)
                for a, b in zip(bounds[::2], bounds[1::2], strict=True):
                    own, (before, first_before), (after, first_after) = [m[a // 2:b // 2 + 1] for m in marks], reach[a], reach[b]
                    start, end = int(own[0][0]), int(own[1][-1])
                    found = own, start - before, end + after, start - first_before, end + first_after
                    if passages and found[1] <= passages[-1][-1][2]:
                        passages[-1].append(found)
                    else:
                        passages.append([found])
                for runs in passages:
                    if runs[-1][2] - runs[0][1] >= least:
                        rows += [(doc_id, *part[:4], not part[4]) for part in _pieces(runs)]
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.bool_() if i == 5 else pa.int64()) for i, c in enumerate(zip(*rows, strict=True))],
                                                 ["doc_id", "start", "end", "first_doc_id", "n_copies", "kept"])
    return run


def repeated_passages(docs: DataFrame, least_chars: int = LEAST_PASSAGE) -> DataFrame:
    """Passages of ``docs`` (doc_id, text) that occur again, in the same document or another one.

    Returns doc_id, start and end (code points), first_doc_id (the smallest document that has a part of
    it), n_copies (of its most frequent part) and kept: whether these are the first copies, which stay
    when all others are cut out. A passage that is partly a first copy has a row for each part. Passages
    shorter than ``least_chars`` have no row, nor do null or empty texts and rows without doc_id. A
    repeated row repeats its whole text. Other columns are ignored.
    """
    if least_chars < GEAR_BYTES + 1:
        raise ValueError(f"a passage needs more than {GEAR_BYTES} characters")
    # The least hash of the first places that know 16 bytes of a passage is a cut, and as many further on is the next.
    near = (least_chars - GEAR_BYTES + 1) // 2
    texts = docs.filter("doc_id IS NOT NULL").select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    same = Window.partitionBy("digest")
    # Saved, so that the shuffle of all chunks is over and its files can go before texts are moved.
    repeated = saved(texts.mapInArrow(_chunks(near), f"doc_id long, start int, digest long, length int, others array<struct<{_PLACE}>>")
                .withColumns({"copies": F.sum(F.when(F.col("others").isNull(), 1).otherwise(1 + F.size("others"))).over(same), "first": F.min(F.struct("doc_id", "start")).over(same)})
                .filter("copies > 1"), "repeated_chunks", compression="zstd")
    places = repeated.select("digest", "copies", "first", F.explode(F.concat(F.array(F.struct("doc_id", "start", "length")), F.coalesce("others", F.array().cast(f"array<struct<{_PLACE}>>")))).alias("place"))
    again = F.struct("place.doc_id", "place.start") != F.col("first")
    found = places.groupBy("place.doc_id").agg(F.sort_array(F.collect_set(F.struct(
        "place.start", "digest", "place.length", F.col("first.doc_id").alias("first_doc_id"), "copies", again.alias("again")))).alias("chunks"))
    marked = saved(texts.withColumn("text_id", F.xxhash64("text")).join(found, "doc_id")
                   .mapInArrow(_marked(near), f"doc_id long, text_id long, marks array<struct<{_MARK}>>, sides array<struct<{_SIDE}>>"), "marked_chunks", compression="zstd")

    sides = marked.select("doc_id", "text_id", F.posexplode("sides").alias("i", "s")).select("doc_id", "text_id", (F.col("i") % 2).alias("side"), "s.*")
    # The text before a chunk and that after it are compared apart, so each side is a chunk of its own from here on.
    sides = sides.withColumn("chunk", F.xxhash64("chunk", "side")).withColumn("key", F.xxhash64("chunk", "context"))
    edges = sides.filter("edge >= 0")
    open_chunks = small_side(saved(edges.select("chunk").distinct(), "open_chunks"))
    contexts = (sides.join(open_chunks, "chunk", "left_semi").groupBy("chunk", "key", "context", "side").agg(F.count("*").alias("copies"), F.min("again").alias("later"))
                .withColumn("rank", F.explode(F.when(F.col("later"), F.array(F.lit(1))).otherwise(F.array(F.lit(0), F.lit(1))))))
    # Contexts that begin differently have nothing in common, so a frequent chunk's can be spread.
    common = saved(contexts.repartition("chunk", F.substring("context", 1, 1)).sortWithinPartitions("chunk", "rank", "context").mapInArrow(_common, "key long, common long, common_first long"), "common_text")
    beyond = [F.greatest(F.lit(0), F.max(F.col(c) - F.col("gap"))).alias(c) for c in ("common", "common_first")]
    reach = (edges.join(common, "key").groupBy("doc_id", "text_id", "edge").agg(*beyond)
             .groupBy("doc_id", "text_id").agg(F.collect_list(F.struct("edge", "common", "common_first")).alias("edges")))
    return (marked.select("doc_id", "text_id", "marks").dropDuplicates(["doc_id", "text_id"]).join(reach, ["doc_id", "text_id"]).select("doc_id", "marks", "edges")
            .mapInArrow(_passages(least_chars), "doc_id long, start long, end long, first_doc_id long, n_copies long, kept boolean"))
