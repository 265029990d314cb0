"""Secrets in texts: fixed patterns, and strings that a tokenizer finds as costly as random ones.

Patterns for assigned passwords, access keys and long hexadecimal strings decide by themselves. Beyond
them, every long unbroken string is put through a byte-pair vocabulary. Words and names cost a token for
several characters, random characters one for each or two, so few characters a token give a secret away.
Digests, random ids and other strings that are made of known parts are left out first.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KINDS = ("assign", "access", "hex", "random")
ASSIGNED = re.compile(r"""(?ai:(?:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
ACCESS_KEY = re.compile("AKIA[A-Z0-9]{12,}")
LONG_HEX = re.compile("[0-9a-f]{32,}")

CANDIDATE = re.compile("[A-Za-z0-9_/+=-]{20,}")
# What stands next to a part of an address or of a word in other letters.
BESIDE = re.compile(r"[\w.@:]")
# Dates, digests with their name, ids in the 8-4-4-4-12 form, and plain hexadecimal digests.
KNOWN = re.compile("[0-9]{4}-[0-9]{2}-[0-9]{2}.*|(?:md5|sha(?:1|224|256|384|512))[-:=_].*|(?i:[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12})|(?i:[0-9a-f]{32}|[0-9a-f]{40}|[0-9a-f]{56}|[0-9a-f]{64}|[0-9a-f]{96}|[0-9a-f]{128})")
# Words and numbers in a row, such as step1/part-2 or x86_64-linux.
IDENTIFIER = re.compile("(?:(?:[A-Za-z]*[0-9]*|[0-9]+[A-Za-z]{1,2})[-_/+=])*(?:[A-Za-z]*[0-9]*|[0-9]+[A-Za-z]{1,2})")
CHARS_A_TOKEN = 2.1
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
_SPANS = pa.list_(pa.struct([("start", pa.int32()), ("kind", pa.int32()), ("end", pa.int32())]))
_SPANS_SQL = "array<struct<start:int,kind:int,end:int>>"


@lru_cache(2)
def _encoding(ranks_file: str) -> tiktoken.Encoding:
    with open(ranks_file, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})


def pattern_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, kind, end) of what the patterns find, by start and then in the order of ``KINDS``."""
    assigned = [(m.start(), 0, m.end()) for m in ASSIGNED.finditer(text) if m.end(1) - m.start(1) >= 8]
    return sorted(assigned + [(m.start(), kind, m.end()) for kind, pattern in ((1, ACCESS_KEY), (2, LONG_HEX)) for m in pattern.finditer(text)])


def random_spans(text: str, known: list[tuple[int, int, int]], encoding: tiktoken.Encoding, chars_a_token: float) -> list[tuple[int, int, int]]:
    """Further strings with at most ``chars_a_token``; those that meet a ``known`` span are left to it."""
    found = []
    for m in CANDIDATE.finditer(text):
        value = m[0].strip("=-_/+")
        if (not BESIDE.match(text[m.start() - 1:m.start()]) and not BESIDE.match(text, m.end())
                and not KNOWN.fullmatch(value) and not IDENTIFIER.fullmatch(value) and len(value) <= chars_a_token * len(encoding.encode_ordinary(value))
                and not any(start < m.end() and m.start() < end for start, _, end in known)):
            found.append((m.start(), 3, m.end()))
    return found


def _scanned(docs: DataFrame, ranks_file: str, chars_a_token: float, names: list[str], schema: str, row) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = _encoding(ranks_file)
        for batch in batches:
            rows = []
            for text in batch["text"].to_pylist():
                base = pattern_spans(text or "")
                rows.append(row(text, base, sorted(base + random_spans(text or "", base, encoding, chars_a_token))))
            columns = [pa.array(c, _SPANS if name in ("base", "spans") else pa.string()) for name, c in zip(names, zip(*rows, strict=True), strict=True)] if rows else []
            if rows:
                kept = {name: batch[name] for name in batch.schema.names} | dict(zip(names, columns, strict=True))
                yield pa.RecordBatch.from_arrays(list(kept.values()), list(kept))
    return docs.mapInArrow(run, schema)


def secrets(docs: DataFrame, ranks_file: str, chars_a_token: float = CHARS_A_TOKEN) -> DataFrame:
    """The secrets in each row of ``docs`` (doc_id, text).

    Returns doc_id, base (found by the patterns) and spans (with the random strings): arrays of (start,
    kind, end), in code points, end exclusive, kind an index into ``KINDS``. ``ranks_file`` is a tiktoken
    vocabulary that the executors can read. A null or empty text has no secrets. Repeated rows get equal
    results; other columns are ignored.
    """
    texts = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    found = _scanned(texts, ranks_file, chars_a_token, ["text", "base", "spans"], f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, text string, base {_SPANS_SQL}, spans {_SPANS_SQL}",
                     lambda text, base, spans: (None, *[[dict(zip(("start", "kind", "end"), s, strict=True)) for s in x] for x in (base, spans)]))
    return found.drop("text")


def without_secrets(docs: DataFrame, ranks_file: str, chars_a_token: float = CHARS_A_TOKEN) -> DataFrame:
    """``docs`` with each secret in text replaced by its kind in brackets; a null text stays."""
    def row(text: str | None, _, spans: list[tuple[int, int, int]]) -> tuple[str | None]:
        parts, done = [], 0
        for start, kind, end in spans:
            if start >= done:
                parts += [text[done:start], f"[{KINDS[kind].upper()}]"]
            done = max(done, end)
        return (text if text is None else "".join(parts) + text[done:],)
    texts = docs.withColumn("text", F.col("text").cast("string"))
    return _scanned(texts, ranks_file, chars_a_token, ["text"], texts.schema, row)
