"""Vectorised reading of texts in Arrow batches: words, letters, bounded slices."""

from __future__ import annotations

import ctypes
import gc
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Texts are worked on in runs of about this many bytes, which bounds a task's memory.
SLICE_BYTES = 8 << 20
SMALL_SLICE = 1 << 20  # for steps that need many times as much memory as they read


def free_earlier_tasks() -> None:
    """Give back what earlier tasks, or fits, left in this process; call it before loading or fitting a large model.

    A task's code and models come in reference cycles, which Python frees late, and the C
    library keeps freed memory for itself until told to trim it.
    """
    gc.collect()
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # glibc only
    if trim:
        trim(0)


def text_slices(batches, column: str = "text", limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut record batches into runs of rows whose ``column`` holds about ``limit`` bytes.

    Rows stay whole: a single text over the limit forms a run of its own.
    Small batches are joined up to the limit, so that words met again and again are
    looked up once.
    """
    free_earlier_tasks()
    held, size = [], 0
    for batch in batches:
        lengths = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        start = 0
        for end in range(1, batch.num_rows + 1):
            size += int(lengths[end - 1])
            if size >= limit:
                held.append(batch.slice(start, end - start))
                yield _joined(held)
                held, size, start = [], 0, end
        if start < batch.num_rows:
            held.append(batch.slice(start))
    if held:
        yield _joined(held)


def _joined(parts: list[pa.RecordBatch]) -> pa.RecordBatch:
    if len(parts) == 1:
        return parts[0]
    return pa.Table.from_batches(parts).combine_chunks().to_batches()[0]


def texts_of(batch: pa.RecordBatch, column: str = "text") -> pa.Array:
    """The texts as large strings; NULL reads as empty.

    They are copied to the start of a buffer of their own, as ``ascii_lower`` misreads slices of large strings.
    """
    texts = pc.fill_null(batch.column(column).cast(pa.large_string()), "")
    return texts if isinstance(texts, pa.ChunkedArray) else pa.concat_arrays([texts, texts.slice(0, 0)])


def words_of(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Words between ASCII white space: row of each word, its id, and the distinct words."""
    lists = pc.ascii_split_whitespace(texts)
    rows, words = pc.list_parent_indices(lists), pc.list_flatten(lists)
    filled = pc.greater(pc.binary_length(words), 0)
    if not pc.all(filled, min_count=0).as_py():
        rows, words = rows.filter(filled), words.filter(filled)
    coded = words.dictionary_encode()
    return rows.to_numpy(), coded.indices.to_numpy(), coded.dictionary


def code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All code points of the texts in a row, and where each text starts (one entry more than texts)."""
    lengths = pc.utf8_length(texts).to_numpy(zero_copy_only=False)
    starts = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int64)
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    raw = data[int(offsets[0]) : int(offsets[-1])].to_pybytes() if data is not None and len(texts) else b""
    return np.frombuffer(raw.decode("utf-8").encode("utf-32-le"), np.uint32), starts


def letter_stream(texts: pa.Array, table: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Texts as symbols of ``table`` (code point -> symbol), runs of symbol 0 shortened to one.

    Every text starts with one symbol 0.  Returns the symbols of all texts and
    where each text starts (one entry more than texts).
    """
    points, starts = code_points(texts)
    symbols = np.zeros(len(points) + len(texts), table.dtype)
    starts = starts + np.arange(len(texts) + 1)
    read = np.ones(len(symbols), bool)
    read[starts[:-1]] = False
    symbols[read] = table[points]
    keep = symbols != 0
    keep[1:] |= symbols[:-1] != 0
    keep[starts[:-1]] = True
    dropped = np.flatnonzero(~keep)
    return symbols[keep], starts - np.searchsorted(dropped, starts)


def maybe_repeated(codes: np.ndarray, bits: int = 22) -> np.ndarray:
    """Marks hash codes that may occur more than once; unmarked ones surely don't."""
    slots = (codes >> np.uint64(64 - bits)).astype(np.int32)
    last = np.empty(1 << bits, np.int32)
    last[slots] = np.arange(len(slots), dtype=np.int32)
    crowded = np.zeros(1 << bits, bool)
    crowded[slots[last[slots] != np.arange(len(slots), dtype=np.int32)]] = True
    return crowded[slots]
