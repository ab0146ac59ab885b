"""License scan: find license notices inside texts.

Texts are read through overlapping windows of several sizes. MinHash values of a window, each a band of its own,
are looked up among those of the license templates of that size; a window that holds a template shares at least
two fifths of its shingles with it, so 32 bands miss it less than once in ten million. A retrieved template
counts where at least four fifths of its five-word shingles stand in the window and its surroundings. Templates
of fewer than five words count where all their words follow each other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from ledgerline.llm.columnar import PLAIN, chunks, column_bytes, scramble, starts_of, word_hashes

# usual wordings of license notices
TEMPLATES = (
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "you may not use this file except in compliance with the License. You may obtain a copy of the License at"),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL", "it under the terms of the GNU General Public License as published by the Free Software Foundation"),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC-BY-SA-4.0", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."),
    ("BSD", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("proprietary", "All rights reserved. No part of this publication may be reproduced"),
    ("proprietary", "All rights reserved."),
)
BANDS = 32
SHINGLE = 5
_SEEDS = np.random.default_rng(3).integers(1, 2**63, BANDS, np.uint64) | np.uint64(1)

# words are runs of letters and digits, in lower case
LETTERS = PLAIN.copy()
LETTERS[[b for b in range(128) if not chr(b).isalnum()]] = 0


def _sequences(words: np.ndarray, size: int) -> np.ndarray:
    """Hashes of all sequences of ``size`` words."""
    n = max(len(words) - size + 1, 0)
    rolled = np.zeros(n, np.uint64)
    for k in range(size):
        rolled = scramble(rolled + words[k : k + n])
    return rolled


def _templates(
    templates: tuple[tuple[str, str], ...],
) -> tuple[dict[int, list[tuple[int, np.ndarray, np.ndarray]]], list[tuple[int, int, np.uint64]]]:
    """By window size: number, distinct shingles and MinHash values of each template; number, words and hash of short ones.

    A window of that size holds one and a quarter to two and a half times as many shingles as the template.
    Templates without words match nothing.
    """
    sizes, short = {}, []
    for i, (_, text) in enumerate(templates):
        words = word_hashes(*column_bytes(pa.array([text])), LETTERS)[0]
        if len(words) < SHINGLE:
            short += [(i, len(words), _sequences(words, len(words))[0])] if len(words) else []
            continue
        shingles = np.unique(_sequences(words, SHINGLE))
        size = 4 << max(int(np.ceil(np.log2(len(shingles) / 3))), 0)
        sizes.setdefault(size, []).append((i, shingles, np.array([(shingles * s).min() for s in _SEEDS])))
    return sizes, short


def scan_licenses(docs: DataFrame, templates: tuple[tuple[str, str], ...] = TEMPLATES, containment: float = 0.8) -> DataFrame:
    """License notices in ``docs`` (doc_id, text): doc_id, license, template, first_word, containment.

    One row per document and template, for the place that holds most of it; ``first_word`` counts words from 0.
    Null, empty and unlicensed texts have no row; repeated rows are reported each.
    """
    sizes, short = _templates(templates)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, row0 = [], 0
            ids = batch["doc_id"].to_pylist()
            for part in chunks(batch["text"]):
                found += [(ids[row0 + row], *rest) for row, *rest in _matches(part, sizes, short, containment)]
                row0 += len(part)
            rows = [dict(doc_id=d, license=templates[i][0], template=i, first_word=at, containment=c) for d, i, at, c in found]
            yield pa.RecordBatch.from_pylist(rows, pa.schema([("doc_id", pa.int64()), ("license", pa.string()), ("template", pa.int32()), ("first_word", pa.int64()), ("containment", pa.float64())]))

    return docs.selectExpr("cast(doc_id as long) doc_id", "cast(text as string) text").mapInArrow(
        scan, "doc_id long, license string, template int, first_word long, containment double"
    )


def _matches(part: pa.Array, sizes: dict, short: list, containment: float) -> list[tuple[int, int, int, float]]:
    words, counts = word_hashes(*column_bytes(part), LETTERS)
    shingles, starts, best = _sequences(words, SHINGLE), starts_of(counts), {}
    for number, length, wanted in short:
        for at in np.flatnonzero(_sequences(words, length) == wanted):
            row = int(np.searchsorted(starts, at, "right")) - 1
            if at + length <= starts[row] + counts[row]:
                best.setdefault((row, number), (int(at - starts[row]), 1.0))
    for size, templates in sizes.items() if len(shingles) else ():
        step = max(size // 4, 1)
        blocks = np.arange(0, len(shingles), step)
        retrieved = np.zeros((len(templates), len(blocks)), bool)
        for band, seed in enumerate(_SEEDS):
            least = np.minimum.reduceat(shingles * seed, blocks)
            window = least.copy()
            for k in range(1, size // step):
                window[:-k] = np.minimum(window[:-k], least[k:]) if k < len(least) else window[:-k]
            for t, (_, _, values) in enumerate(templates):
                retrieved[t] |= window == values[band]
        for t, (number, wanted, _) in enumerate(templates):
            for block in np.flatnonzero(retrieved[t]):
                middle = int(blocks[block])
                for row in range(*np.searchsorted(starts, [middle, middle + size], "right") - [1, 0]):
                    low = max(middle - size, int(starts[row]))
                    high = min(middle + 2 * size, int(starts[row] + counts[row]) - SHINGLE + 1)
                    inside = np.isin(shingles[low:high], wanted) if high > low else np.zeros(0, bool)
                    share = len(np.unique(shingles[low:high][inside])) / len(wanted) if inside.any() else 0.0
                    if share >= containment and share > best.get((row, number), (0, 0.0))[1]:
                        best[row, number] = (low + int(inside.argmax()) - int(starts[row]), share)
    return [(row, number, at, share) for (row, number), (at, share) in sorted(best.items())]
