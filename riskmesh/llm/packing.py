"""Token sequences of one length for training, packed from texts with next to no padding.

Examples are packed where they lie: each task fills its sequences from a window of waiting examples
and nothing is shuffled. An example is a vector (tokens, one segment, tokens that bear loss), and so is
the room that a sequence has left. The waiting example with the largest dot product with that room
comes next, as long as it fits in every respect. If none does, one is cut to fill the sequence.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskmesh.llm.words import ASCII_LOWER, ASCII_SPACE, WordCache, text_slices, word_spans

SEQUENCE_TOKENS = 4096
END_OF_TEXT = 2
WAITING = 256
# A sequence that lacks fewer tokens than this is padded instead of getting a cut piece.
LEAST_PIECE = 8

_LETTER, _DIGIT, _SIGN, _OTHER = 1, 2, 3, 4
_KIND = np.array([_OTHER if b < 33 or b >= 127 or chr(b) in "'<" else _LETTER if chr(b).isalpha() else _DIGIT if chr(b).isdigit() else _SIGN
                  for b in range(256)], np.uint8)


def token_units(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(bytes, start, end, text) of parts that a lower-casing word tokenizer encodes by themselves.

    Between white space these are runs of letters, single digits and runs of signs. What holds an
    apostrophe, a ``<`` (special tokens) or characters beyond Latin-1 letters stays in one part.
    """
    data = ASCII_LOWER[data]
    kind = _KIND[data]
    lead = np.flatnonzero(data[:-1] == 0xC3)
    lead = lead[(data[lead + 1] != 0x97) & (data[lead + 1] != 0xB7)]
    kind[lead] = kind[lead + 1] = _LETTER
    capital = lead[data[lead + 1] < 0x9F] + 1
    data[capital] += 0x20
    start, end, _ = word_spans(data, offsets, ASCII_SPACE)
    others = np.concatenate([[0], np.cumsum(kind == _OTHER)])
    for a, b in zip(*[x[others[end] > others[start]] for x in (start, end)], strict=True):
        kind[a:b] = _OTHER
    new = np.zeros(len(data) + 1, bool)
    new[1:-1] = kind[1:] != kind[:-1]
    new[:-1] |= kind == _DIGIT
    new[start] = new[end] = True
    inside = ~ASCII_SPACE[data]
    start = np.flatnonzero(new[:-1] & inside)
    end = np.flatnonzero(new[1:] & inside) + 1
    return data, start, end, np.searchsorted(offsets, start, "right") - 1


@lru_cache(1)
def _encoder(tokenizer_file: str) -> WordCache:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_file(tokenizer_file)
    return WordCache(lambda words: [np.array(e.ids, np.uint32).tobytes() for e in tokenizer.encode_batch_fast(words, add_special_tokens=False)])


def token_ids(column: pa.Array, tokenizer_file: str) -> Iterator[np.ndarray]:
    """The token ids of each text, then the id that ends it."""
    encoder = _encoder(tokenizer_file)
    for _, data, offsets in text_slices(column):
        data, start, end, text = token_units(data, offsets)
        units, which = encoder(data, start, end)
        pool, size = np.frombuffer(b"".join(units), np.uint32), np.array([len(u) // 4 for u in units], np.int64)
        first, length = (np.cumsum(size) - size)[which], size[which]
        ends = np.cumsum(length)
        ids = pool[np.repeat(first - (ends - length), length) + np.arange(ends[-1] if len(ends) else 0)]
        cuts = np.concatenate([[0], ends])[np.searchsorted(text, np.arange(len(offsets)))]
        for a, b in zip(cuts[:-1], cuts[1:], strict=True):
            yield np.append(ids[a:b], np.uint32(END_OF_TEXT))


class Packer:
    """Fills sequences one after another; ``pieces`` are (example, start, length, sequence, offset)."""

    def __init__(self, tokens: int, segments: int, loss_tokens: int):
        self.limits = np.array([tokens, segments, loss_tokens], float)
        self.waiting: list[tuple] = []
        self.need = np.zeros((WAITING, 3))
        self.sequence, self.room = 0, self.limits.copy()

    def _place(self, i: int, length: int) -> tuple:
        example, start, free, total = self.waiting[i]
        piece = (example, start, length, self.sequence, int(self.limits[0] - self.room[0]))
        self.room -= [length, 1, max(0, start + length - max(start, free))]
        if start + length == total:
            last = self.waiting.pop()
            if i < len(self.waiting):
                self.waiting[i], self.need[i] = last, self.need[len(self.waiting)]
        else:
            self._wait(i, example, start + length, free, total)
        return piece

    def _wait(self, i: int, example: object, start: int, free: int, total: int) -> None:
        self.waiting[i] = (example, start, free, total)
        self.need[i] = total - start, 1, total - max(start, free)

    def _fill(self) -> Iterator[tuple]:
        """Pieces until one of the waiting examples is gone."""
        before = len(self.waiting)
        while len(self.waiting) == before:
            need = self.need[:before]
            fits = (need <= self.room).all(axis=1)
            if fits.any():
                best = int(np.argmax(np.where(fits, need / self.limits**2 @ self.room, -1)))
                yield self._place(best, int(need[best, 0]))
                continue
            longest = int(np.argmax(need[:, 0]))
            _, start, free, _ = self.waiting[longest]
            length = int(min(self.room[0], need[longest, 0], max(0, free - start) + self.room[2]))
            if self.room[1] >= 1 and length >= min(LEAST_PIECE, self.limits[0]):
                yield self._place(longest, length)
            else:
                self.sequence, self.room = self.sequence + 1, self.limits.copy()

    def add(self, example: object, free: int, total: int) -> Iterator[tuple]:
        """Takes an example of ``total`` tokens, the first ``free`` of which bear no loss."""
        self.waiting.append(None)
        self._wait(len(self.waiting) - 1, example, 0, free, total)
        if len(self.waiting) == WAITING:
            yield from self._fill()

    def rest(self) -> Iterator[tuple]:
        while self.waiting:
            yield from self._fill()


def packed(docs: DataFrame, tokenizer_file: str, tokens: int = SEQUENCE_TOKENS, segments: int = 256, loss_tokens: int | None = None) -> DataFrame:
    """The pieces of the texts of ``docs`` (doc_id, text), packed into sequences.

    Each text's tokens are followed by the id 2. A sequence has at most ``tokens`` tokens, ``segments``
    pieces and ``loss_tokens`` tokens that bear loss (no limit by default). An integer column
    ``prompt_tokens``, if there is one, says how many tokens at the start of a text bear none.

    Returns doc_id, start (in its text's tokens), length, ids (binary, little-endian unsigned 32-bit),
    doc_tokens, sequence_id and offset (in the sequence). Every token is in exactly one piece. A null or
    empty text is the id 2 alone. Repeated rows are packed as often as they occur, a null doc_id stays
    null, and other columns are ignored.
    """
    limits = tokens, segments, tokens if loss_tokens is None else loss_tokens
    if min(limits) < 1:
        raise ValueError("a sequence must have room for a token, a segment and a token that bears loss")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer, first = Packer(*limits), TaskContext.get().partitionId() << 33

        def batch_of(pieces: list[tuple]) -> pa.RecordBatch:
            doc, start, length, sequence, offset = zip(*pieces, strict=True)
            ids = [d[1][s:s + n].tobytes() for d, s, n in zip(doc, start, length, strict=True)]
            columns = ([d[0] for d in doc], start, length, ids, [len(d[1]) for d in doc], [first + s for s in sequence], offset)
            types = [pa.binary() if i == 3 else pa.int64() for i in range(7)]
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"])

        pieces: list[tuple] = []
        for batch in batches:
            for doc_id, free, ids in zip(batch["doc_id"].to_pylist(), batch["prompt_tokens"].to_pylist(), token_ids(batch["text"], tokenizer_file), strict=True):
                pieces += packer.add((doc_id, ids), min(free, len(ids)), len(ids))
                if len(pieces) >= 1000:
                    yield batch_of(pieces)
                    pieces = []
        pieces += packer.rest()
        if pieces:
            yield batch_of(pieces)

    free = F.greatest(F.coalesce(F.col("prompt_tokens"), F.lit(0)), F.lit(0)) if "prompt_tokens" in docs.columns else F.lit(0)
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"), free.cast("long").alias("prompt_tokens")).mapInArrow(
        run, "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long")
