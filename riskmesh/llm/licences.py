"""Licence notices inside documents, compared to templates by shared word pairs.

Each line, each paragraph and the whole text are compared with each template by the Dice coefficient of
their sets of word pairs. The coefficient can't reach the threshold if the sizes differ too much, nor
without a common pair, so most parts of a text are compared with nothing. Notices inside other text are
found by windows: of a template's length, where one of its word pairs has its place in the template, and
from its first pair to its last.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskmesh.llm.words import ASCII_LOWER, ASCII_NON_ALNUM, run_hashes, span_hashes, text_slices, word_spans

# Common notices and short licence texts, without names and years.
TEMPLATES = [
    ("MIT", "Released under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0"),
    ("BSD", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:"),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies."),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC0-1.0", "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work."),
    ("proprietary", "All rights reserved."),
]
THRESHOLD = 0.85


def _pairs(words: np.ndarray) -> np.ndarray:
    return np.unique(run_hashes(words, 2)) if len(words) > 1 else words


class Scanner:
    def __init__(self, templates: list[tuple[str, str]], threshold: float):
        self.names, self.threshold, self.pairs, self.orders = [name for name, _ in templates], threshold, [], []
        for _, text in templates:
            data = ASCII_LOWER[np.frombuffer(text.encode(), np.uint8)]
            start, end, _ = word_spans(data, np.array([0, len(data)]), ASCII_NON_ALNUM)
            words = span_hashes(data, start, end)
            self.pairs.append(_pairs(words))
            self.orders.append((run_hashes(words, 2), 2) if len(words) > 1 else (words, 1))
        self.sizes, self.known = np.array([len(p) for p in self.pairs]), np.unique(np.concatenate(self.pairs))

    def best(self, words: np.ndarray) -> Iterator[tuple[str, float]]:
        """(name, coefficient) of the most similar template, if it is similar enough."""
        pairs = _pairs(words)
        # Dice = 2 * common / (a + b) is at most 2 * min(a, b) / (a + b).
        near = np.flatnonzero(2 * np.minimum(self.sizes, len(pairs)) >= self.threshold * (self.sizes + len(pairs)))
        scores = [2 * len(np.intersect1d(pairs, self.pairs[i], assume_unique=True)) / (self.sizes[i] + len(pairs)) for i in near]
        if scores and max(scores) >= self.threshold:
            top = int(np.argmax(scores))
            yield self.names[near[top]], scores[top]

    def windows(self, words: np.ndarray, pair: np.ndarray, text: np.ndarray, hits: np.ndarray) -> Iterator[tuple[int, int]]:
        """Word ranges inside one text that have enough of a template's pairs to be like it."""
        bounds = np.searchsorted(text, np.arange(text[-1] + 2))
        for order, width in self.orders:
            values = (pair if width > 1 else words)[hits]
            at = hits[np.isin(values, order)]
            # Dice can't reach the threshold with fewer common pairs, nor in a longer window.
            least = max(1, int(np.ceil(self.threshold / (2 - self.threshold) * len(np.unique(order)) - 1e-9)))
            most = int((2 - self.threshold) / self.threshold * len(order))
            if len(at) < least or (at[least - 1:] - at[:len(at) - least + 1]).min() >= most:
                continue
            placed = [(hits[values == value], i) for i, value in enumerate(order)]
            hit = np.concatenate([h for h, _ in placed])
            start = np.concatenate([h - i for h, i in placed])
            first, last = placed[0][0], placed[-1][0]
            ends = [last[i:j] for i, j in zip(np.searchsorted(last, first), np.searchsorted(last, first + most), strict=True)]
            whole = np.repeat(first, [len(e) for e in ends])
            end = np.concatenate([start + len(order), *[e + 1 for e in ends]]) + (width - 1)
            hit, start = np.concatenate([hit, whole]), np.concatenate([start, whole])
            start, end = np.maximum(start, bounds[text[hit]]), np.minimum(end, bounds[text[hit] + 1])
            near = np.searchsorted(at, end) - np.searchsorted(at, start) >= least
            yield from zip(start[near].tolist(), end[near].tolist(), strict=True)

    def scan(self, column: pa.Array) -> Iterator[tuple[int, str, float]]:
        """(row, licence, coefficient) of each line, paragraph, text or window that is like a template."""
        for row, data, offsets in text_slices(column):
            lower = ASCII_LOWER[data]
            start, end, text = word_spans(lower, offsets, ASCII_NON_ALNUM)
            if not len(start):
                continue
            words = span_hashes(lower, start, end)
            # Words that begin a template's pair; a part without any is like no template.
            pair = np.append(run_hashes(words, 2), np.uint64(0))
            hits = np.flatnonzero(np.isin(pair, self.known) | np.isin(words, self.known))
            if not len(hits):
                continue
            feeds = np.flatnonzero(data == 10)
            blank = feeds[np.append(np.diff(feeds) == 1, False)] if len(feeds) else feeds
            parts = set()
            for cuts in (feeds, blank, offsets[:0]):
                border = np.unique(np.concatenate([offsets, cuts]))
                bounds = np.searchsorted(start, border)
                part = np.unique(np.searchsorted(bounds, hits, "right") - 1)
                parts |= set(zip(bounds[part].tolist(), bounds[part + 1].tolist(), strict=True))
            found: list[tuple[int, int]] = []
            for a, b in sorted(parts, key=lambda part: part[1] - part[0]):
                # A part around a notice that was found would count it again.
                if any(a <= x and y <= b for x, y in found):
                    continue
                for name, score in self.best(words[a:b]):
                    found.append((a, b))
                    yield row + int(text[a]), name, score
            taken = np.zeros(len(words), bool)
            for a, b in found:
                taken[a:b] = True
            inside = [(b - a, score, -a, name) for a, b in set(self.windows(words, pair, text, hits)) if not taken[a:b].any() for name, score in self.best(words[a:b])]
            # Of windows that overlap, the longest says most.
            for size, score, a, name in sorted(inside, reverse=True):
                if not taken[-a:size - a].any():
                    taken[-a:size - a] = True
                    yield row + int(text[-a]), name, score


def licence_notices(docs: DataFrame, templates: list[tuple[str, str]] = TEMPLATES, threshold: float = THRESHOLD) -> DataFrame:
    """The licences that ``docs`` (doc_id, text) name: doc_id, licence, n_notices, similarity (the best).

    Words are runs of ASCII letters, digits and anything beyond ASCII, in lower case. A document without
    a notice, as a null or empty text, has no row; among equally similar templates the first counts.
    Repeated rows give one row with the sum of their notices; other columns are ignored.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = Scanner(templates, threshold)
        for batch in batches:
            found = list(scanner.scan(batch["text"]))
            if found:
                row, name, score = zip(*found, strict=True)
                yield pa.RecordBatch.from_arrays([batch["doc_id"].take(pa.array(row)), pa.array(name), pa.array(score, pa.float64())], ["doc_id", "licence", "similarity"])
    found = docs.select("doc_id", F.col("text").cast("string").alias("text")).mapInArrow(
        run, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, licence string, similarity double")
    return found.groupBy("doc_id", "licence").agg(F.count("*").alias("n_notices"), F.max("similarity").alias("similarity"))
