"""Quality rules: fixed limits on a text's statistics, then a calibrated classifier.

The classifier is a logistic regression on hashed word and character n-grams, fitted
on labelled rows and scored in Arrow batches over whole texts.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lineworks.llm.batches import maybe_repeated, text_slices, texts_of, words_of
from lineworks.llm.sampling import bounded_sample
from lineworks.llm.textfeatures import (
    LinearModel,
    calibration,
    fit_linear,
    hashed_features,
    linear_scores,
    mixed,
    probability,
)

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
KEEP_FROM = 0.5
SYMBOL_PATTERN = r"[#*$%&|<>]"

RESULT = T.StructType(
    [T.StructField(name, T.LongType()) for name in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")]
    + [T.StructField("base_failed", T.BooleanType()), T.StructField("kept", T.BooleanType()), T.StructField("quality_score", T.DoubleType())]
)


@dataclass
class QualityModel:
    linear: LinearModel
    slope: float
    offset: float


def fit(labelled: DataFrame, per_class: int = 2_000) -> QualityModel:
    """Learn from ``doc_id, text, quality`` rows (quality 1 is good; NULL labels are left out).

    The sample is bounded to about ``per_class`` rows per class, whole texts.  Three
    quarters of them train the classifier, the rest calibrate its probabilities.
    """
    sample = bounded_sample(labelled.select("doc_id", "text", "quality"), "quality", per_class, "doc_id")
    rows = hashed_features(sample.withColumn("part", F.pmod(F.xxhash64("doc_id", F.lit(3)), F.lit(4)))).persist()
    linear = fit_linear(rows.where("part > 0"), "quality")
    back = rows.where("part = 0").select("text", "quality").toArrow().combine_chunks()
    rows.unpersist()
    slope, offset = 1.0, 0.0
    if back.num_rows:
        texts = texts_of(back)
        texts = texts.combine_chunks() if isinstance(texts, pa.ChunkedArray) else texts
        slope, offset = calibration(linear_scores(len(texts), words_of(texts), linear), back["quality"].to_numpy())
    return QualityModel(linear, slope, offset)


def repeated_words(n: int, rows: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """Words of each text that lie in a three-word window found at least twice in the text."""
    start = np.flatnonzero(rows[2:] == rows[:-2]) if len(rows) > 2 else np.zeros(0, np.int64)
    a, b, c, text = ids[start], ids[start + 1], ids[start + 2], rows[start]
    code = mixed(a.astype(np.uint64) + (b.astype(np.uint64) << np.uint64(32))) + c.astype(np.uint64)
    maybe = maybe_repeated(mixed(code + (text.astype(np.uint64) << np.uint64(40))))
    start, a, b, c, text = (x[maybe].astype(np.int64) for x in (start, a, b, c, text))
    width = int(ids.max()) + 1 if len(ids) else 1
    pairs = np.unique(a * width + b, return_inverse=True)[1]
    triples = np.unique(pairs * width + c, return_inverse=True)[1]
    _, which, times = np.unique(text * (len(triples) + 1) + triples, return_inverse=True, return_counts=True)
    start = start[times[which] > 1]
    covered = np.zeros(len(rows), bool)
    for step in range(3):
        covered[start + step] = True
    return np.bincount(rows[covered], minlength=n)


def repeated_lines(texts: pa.Array) -> np.ndarray:
    """Lines of each text that hold a word and equal an earlier line of it."""
    lists = pc.split_pattern(texts, "\n")
    rows, lines = pc.list_parent_indices(lists), pc.list_flatten(lists)
    filled = pc.greater(pc.binary_length(pc.ascii_trim_whitespace(lines)), 0)
    rows, lines = rows.filter(filled).to_numpy(), lines.filter(filled).dictionary_encode()
    kinds = np.unique(rows * (len(lines.dictionary) + 1) + lines.indices.to_numpy()) // (len(lines.dictionary) + 1)
    return np.bincount(rows, minlength=len(texts)) - np.bincount(kinds, minlength=len(texts))


def judge(docs: DataFrame, model: QualityModel, keep_from: float = KEEP_FROM) -> DataFrame:
    """Add the statistics of the whole ``text`` and the verdict to ``docs``.

    ``base_failed``: under 50 words, or over half of them in repeated three-word
    windows.  ``kept``: not failed, and good with probability ``keep_from`` at
    least (``quality_score``).  A NULL or empty text has no words and fails.
    Columns of ``docs`` with the new names are replaced.
    """
    docs = docs.drop(*RESULT.fieldNames())
    schema = T.StructType(docs.schema.fields + RESULT.fields)

    def run(batches):
        for batch in text_slices(batches):
            texts, n = texts_of(batch), batch.num_rows
            words = rows, ids, distinct = words_of(texts)
            n_words = np.bincount(rows, minlength=n)
            chars = pc.utf8_length(distinct).to_numpy(zero_copy_only=False)
            repeated = repeated_words(n, rows, ids)
            failed = (n_words < MIN_WORDS) | (100 * repeated > MAX_REPEATED_PERCENT * n_words)
            score = probability(model.slope * linear_scores(n, words, model.linear) + model.offset)
            counts = [n_words, np.bincount(rows, chars[ids], n), pc.count_substring_regex(texts, SYMBOL_PATTERN), repeated_lines(texts), repeated]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, *(pa.array(np.asarray(c).astype(np.int64)) for c in counts),
                 pa.array(failed), pa.array(~failed & (score >= keep_from)), pa.array(score)],
                names=schema.fieldNames(),
            )

    return docs.mapInArrow(run, schema)
