"""Token counts of a unigram tokenizer, without making the tokens.

For each distinct word, Aho-Corasick lists the vocabulary pieces that end at each character. Dynamic
programming keeps the best score and its number of pieces for each place; of equal scores the piece
that begins first wins, as in the tokenizer. Vocabulary pieces don't reach over the space before a
word, so words are counted by themselves.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskmesh.llm.words import WordCache, text_slices

SPACE = "▁"
# A character that no piece covers scores so much less than the worst piece.
UNKNOWN_PENALTY = 10.0


def read_vocabulary(model_file: str) -> tuple[list[tuple[str, float]], bool]:
    """The pieces and scores of a sentencepiece model, and whether it has a piece for each byte."""
    from sentencepiece import SentencePieceProcessor
    model = SentencePieceProcessor(model_file=model_file)
    ids = range(model.get_piece_size())
    pieces = [(model.id_to_piece(i), model.get_score(i)) for i in ids if not (model.is_unknown(i) or model.is_control(i) or model.is_byte(i) or model.is_unused(i))]
    return pieces, any(model.is_byte(i) for i in ids)


def piece_counter(pieces: list[tuple[str, float]], byte_fallback: bool) -> Callable[[str], int]:
    """Counts the pieces of a word, its space included. What no piece covers counts as its UTF-8
    bytes, or without ``byte_fallback`` as one piece for each stretch."""
    if any(SPACE in piece.lstrip(SPACE) for piece, _ in pieces):
        raise ValueError("a piece reaches over the space before a word")
    automaton = ahocorasick.Automaton()
    for piece, score in pieces:
        automaton.add_word(piece, (len(piece), score))
    automaton.make_automaton()
    unknown = min(score for _, score in pieces) - UNKNOWN_PENALTY

    def count(word: str) -> int:
        ending: list[list] = [[] for _ in word]
        for end, match in automaton.iter(word):
            ending[end].append(match)
        best, pieces_to, open_end = [0.0], [0], [False]
        for end, found in enumerate(ending):
            top = None
            for length, score in sorted(found, reverse=True):
                score += best[end + 1 - length]
                if top is None or score > top:
                    top, n, is_open = score, pieces_to[end + 1 - length] + 1, False
            if not found or min(found)[0] > 1:
                score = best[end] + unknown
                if top is None or score > top:
                    more = len(word[end].encode()) if byte_fallback else int(not open_end[end])
                    top, n, is_open = score, pieces_to[end] + more, True
            best.append(top)
            pieces_to.append(n)
            open_end.append(is_open)
        return pieces_to[-1]
    return count


@lru_cache(1)
def _counter(model_file: str) -> WordCache:
    count = piece_counter(*read_vocabulary(model_file))
    return WordCache(lambda words: [count(word.replace(" ", SPACE)) for word in words])


def text_token_counts(column: pa.Array, counter: WordCache) -> list[int]:
    column = pc.fill_null(column.cast(pa.large_string()), "")
    spaced = pc.if_else(pc.equal(pc.binary_length(column), 0), "", pc.binary_join_element_wise(pa.scalar(" ", pa.large_string()), column, pa.scalar("", pa.large_string())))
    counts: list[int] = []
    for _, data, offsets in text_slices(spaced):
        space = data == 32
        begins = space.copy()
        begins[1:] &= ~space[:-1]
        begins[offsets[:-1][offsets[:-1] < len(data)]] = True
        start = np.flatnonzero(begins)
        found, which = counter(data, start, np.append(start[1:], len(data)))
        total = np.concatenate([[0], np.cumsum(np.array(found, np.int64)[which])])
        counts += np.diff(total[np.searchsorted(start, offsets)]).tolist()
    return counts


def token_counts(docs: DataFrame, model_file: str) -> DataFrame:
    """How many tokens each row of ``docs`` (doc_id, text) has: doc_id, n_chars, n_tokens.

    ``model_file`` is a sentencepiece model, whose pieces and scores serve as a unigram vocabulary. Texts
    are taken as they are, after one space. A null or empty text has no tokens; repeated rows are counted
    each; other columns are ignored.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = text_token_counts(batch["text"], _counter(model_file))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["n_chars"], pa.array(counts, pa.int64())], ["doc_id", "n_chars", "n_tokens"])
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    return docs.select("doc_id", F.length(text).cast("long").alias("n_chars"), text.alias("text")).mapInArrow(
        run, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_chars long, n_tokens long")
