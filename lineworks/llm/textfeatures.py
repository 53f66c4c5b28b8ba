"""Hashed word and character n-gram features of whole texts, and linear scores over them.

A text's features are the counts of its words, word pairs and byte trigrams in
``SLOTS`` hash slots each, divided by its number of words.  Such features add up over
words, so a linear model is applied to each distinct word of a batch only once.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lineworks.llm.batches import text_slices, texts_of, words_of

SLOTS = 1024
MIX = np.uint64(0x9E3779B97F4A7C15)


@dataclass
class LinearModel:
    """Weights on the trigram, word and pair slots, in this order, and the intercept."""

    weights: np.ndarray
    intercept: float


def mixed(codes: np.ndarray) -> np.ndarray:
    codes = (codes ^ (codes >> np.uint64(31))) * MIX
    return codes ^ (codes >> np.uint64(29))


def word_parts(words: pa.Array, portion: int = 1 << 18) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Of distinct words: a hash of each, and the (word, trigram slot) pairs of their bytes.

    Words are taken in portions of about so many bytes, as the work needs many times their size.
    """
    offsets = np.frombuffer(words.buffers()[1], np.int64)[words.offset : words.offset + len(words) + 1]
    data = np.frombuffer(words.buffers()[2], np.uint8)
    cuts = np.unique(np.searchsorted(offsets, np.arange(offsets[0], offsets[-1] + portion, portion)).clip(0, len(words)))
    hashes, owners, slots = np.zeros(len(words), np.uint64), [], []
    for first, end in zip(cuts[:-1], cuts[1:], strict=True):
        sizes = np.diff(offsets[first : end + 1])
        part = data[offsets[first] : offsets[end]].astype(np.uint64)
        word = np.repeat(np.arange(first, end, dtype=np.int32), sizes)
        starts = offsets[first:end] - offsets[first]
        place = np.arange(len(part)) - np.repeat(starts, sizes)
        before, after = np.roll(part, 1), np.roll(part, -1)
        before[starts] = after[starts + sizes - 1] = 32
        grams = before | part << np.uint64(8) | after << np.uint64(16)
        hashes[first:end] = mixed(np.add.reduceat(mixed(grams + (place.astype(np.uint64) << np.uint64(24))), starts))
        owners.append(word)
        slots.append((mixed(grams) % np.uint64(SLOTS)).astype(np.int16))
    return hashes, np.concatenate(owners), np.concatenate(slots)


def pair_slots(rows: np.ndarray, ids: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Text and slot of every two neighbouring words."""
    inside = rows[1:] == rows[:-1]
    h = hashes[ids]
    slots = (mixed(h[:-1] + (h[1:] << np.uint64(1))) % np.uint64(SLOTS)).astype(np.int64)
    return rows[1:][inside], slots[inside]


def linear_scores(n: int, words: tuple[np.ndarray, np.ndarray, pa.Array], model: LinearModel) -> np.ndarray:
    """The model's log-odds for each of ``n`` texts; a text without words gets the intercept."""
    rows, ids, distinct = words
    if not len(rows):
        return np.full(n, model.intercept)
    hashes, word, gram = word_parts(distinct)
    trigrams, single, pairs = model.weights.reshape(3, SLOTS)
    worth = np.bincount(word, trigrams[gram], len(distinct)) + single[(hashes % np.uint64(SLOTS)).astype(np.int64)]
    total = np.bincount(rows, worth[ids], n)
    at, slots = pair_slots(rows, ids, hashes)
    total += np.bincount(at, pairs[slots], n)
    return model.intercept + total / np.maximum(np.bincount(rows, minlength=n), 1)


def feature_matrix(texts: pa.Array) -> np.ndarray:
    """The features of each text in a row."""
    rows, ids, distinct = words_of(texts)
    found = np.zeros((len(texts), 3, SLOTS), np.float32)
    if not len(rows):
        return found.reshape(len(texts), -1)
    hashes, word, gram = word_parts(distinct)
    first = np.searchsorted(word, np.arange(len(distinct) + 1))
    spread = np.diff(first)[ids]
    index = np.arange(spread.sum()) + np.repeat(first[ids] - np.cumsum(spread) + spread, spread)
    single = (hashes % np.uint64(SLOTS)).astype(np.int64)[ids]
    for part, (text, slot) in enumerate([(np.repeat(rows, spread), gram[index]), (rows, single), pair_slots(rows, ids, hashes)]):
        found[:, part] = np.bincount(text * SLOTS + slot, minlength=len(texts) * SLOTS).reshape(-1, SLOTS)
    found /= np.maximum(np.bincount(rows, minlength=len(texts)), 1)[:, None, None]
    return found.reshape(len(texts), -1)


def hashed_features(docs: DataFrame, column: str = "text", name: str = "features") -> DataFrame:
    """Add the features of ``column`` as an array of ``3 * SLOTS`` floats (for bounded training sets)."""
    schema = T.StructType([f for f in docs.schema.fields if f.name != name] + [T.StructField(name, T.ArrayType(T.FloatType()))])
    kept = docs.select(*schema.fieldNames()[:-1])

    def run(batches):
        for batch in text_slices(batches, column, 4 << 20):
            for start in range(0, batch.num_rows, 256):
                part = batch.slice(start, 256)
                values = pa.array(feature_matrix(texts_of(part, column)).ravel())
                lists = pa.ListArray.from_arrays(np.arange(part.num_rows + 1, dtype=np.int32) * 3 * SLOTS, values)
                yield pa.RecordBatch.from_arrays([*part.columns, lists], names=schema.fieldNames())

    return kept.mapInArrow(run, schema)


def fit_linear(rows: DataFrame, label: str, features: str = "features", penalty: float = 0.002, steps: int = 40) -> LinearModel:
    """Logistic regression of a 0/1 ``label`` on an array column, its classes weighing alike."""
    counts = {row[0]: row[1] for row in rows.groupBy(F.col(label).cast("int")).count().collect()}
    if len(counts) < 2:
        width = 3 * SLOTS
        return LinearModel(np.zeros(width), 20.0 if counts.get(1) else -20.0 if counts.get(0) else 0.0)
    total = sum(counts.values())
    weight = F.when(F.col(label) == 1, total / 2 / counts[1]).otherwise(total / 2 / counts[0])
    trained = rows.select(array_to_vector(features).alias("x"), F.col(label).cast("double").alias("y"), weight.alias("w"))
    model = LogisticRegression(featuresCol="x", labelCol="y", weightCol="w", regParam=penalty, maxIter=steps).fit(trained)
    return LinearModel(model.coefficients.toArray(), float(model.intercept))


def calibration(scores: np.ndarray, truth: np.ndarray) -> tuple[float, float]:
    """Slope and offset that turn scores into log-odds of ``truth`` (Platt scaling with smoothed targets)."""
    good, bad = truth.sum(), len(truth) - truth.sum()
    if not good or not bad:
        return 1.0, 0.0
    target = np.where(truth == 1, (good + 1) / (good + 2), 1 / (bad + 2))
    spread, middle = scores.std() or 1.0, scores.mean()
    x = np.stack([(scores - middle) / spread, np.ones(len(scores))])

    def loss(fit: np.ndarray) -> float:
        return float((np.logaddexp(0, fit @ x) - target * (fit @ x)).sum())

    fit = np.zeros(2)
    for _ in range(100):
        p = 1 / (1 + np.exp(-np.clip(fit @ x, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))) @ x.T + 1e-9 * np.eye(2), x @ (target - p))
        while np.abs(step).max() > 1e-6 and loss(fit + step) > loss(fit):
            step = step / 2
        fit = fit + step
        if np.abs(step).max() <= 1e-6:
            break
    return float(fit[0] / spread), float(fit[1] - fit[0] * middle / spread)


def probability(log_odds: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(log_odds, -30, 30)))
