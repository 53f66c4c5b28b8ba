"""Word shingles of whole texts as 64-bit hashes."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from lineworks.llm.batches import maybe_repeated, words_of
from lineworks.llm.textfeatures import mixed, word_parts

WORDS = 5


def text_shingles(texts: pa.Array, words: int = WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Row and hash of every distinct shingle of ``words`` neighbouring words, in the order of rows.

    A to Z are lower-cased.  A text with fewer words has one shingle, all its words; one
    without words has none.
    """
    rows, ids, distinct = words_of(pc.ascii_lower(texts))
    if not len(rows):
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    hashes = word_parts(distinct)[0][ids]
    counts = np.bincount(rows, minlength=len(texts))
    size = np.minimum(counts, words)[rows]
    last = np.cumsum(counts)[rows]
    start = np.flatnonzero(np.arange(len(rows)) + size <= last)
    found, size = np.zeros(len(start), np.uint64), size[start]
    for step in range(words):
        inside = size > step
        if inside.all():
            found = mixed(found + hashes[start + step])
        else:
            found[inside] = mixed(found[inside] + hashes[start[inside] + step])
    rows = rows[start]
    maybe = np.flatnonzero(maybe_repeated(mixed(found + rows.astype(np.uint64))))
    order = maybe[np.lexsort((found[maybe], rows[maybe]))]
    repeated = order[1:][(found[order[1:]] == found[order[:-1]]) & (rows[order[1:]] == rows[order[:-1]])]
    keep = np.ones(len(rows), bool)
    keep[repeated] = False
    return rows[keep], found[keep]
