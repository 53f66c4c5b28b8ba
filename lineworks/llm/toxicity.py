"""Toxicity by class-conditional Kneser-Ney letter models.

Two models, of toxic and of ordinary texts, give the probability of each letter
after the three before it.  Both are discounted and back off to one model counted over
both classes, so an expression that is rare in one class doesn't look telling.  A text's
score is the difference of the two log-likelihoods per letter, turned into a probability.
"""

from __future__ import annotations

import unicodedata
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lineworks.llm.batches import letter_stream, text_slices, texts_of
from lineworks.llm.textfeatures import calibration, probability
from lineworks.session import stored

BITS = 5  # 0 anything between words, 1..26 a to z, 27 other letters, 28 digits
ORDER = 4  # letters of an expression; the tables have 32 ** ORDER entries, whatever the corpus
DISCOUNT = 0.75
TELLING = 1.0
FLAG_FROM = 0.3


@dataclass
class ToxicityModel:
    symbols: np.ndarray  # code point -> symbol
    telling: np.ndarray  # expression -> evidence for toxic text
    slope: float
    offset: float


def plain_letters() -> np.ndarray:
    """Code point -> symbol; accents and case are dropped."""
    table = np.fromiter((27 * chr(i).isalpha() for i in range(0x110000)), np.uint8, 0x110000)
    for i in range(0x250):
        base = unicodedata.normalize("NFKD", chr(i))[0].lower()
        if "a" <= base <= "z":
            table[i] = ord(base) - 96
        elif base.isdigit():
            table[i] = 28
    return table


def expressions(stream: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """The last ``ORDER`` symbols at every place of the stream as one number; texts begin with gaps."""
    codes = stream.astype(np.int32)
    place = np.arange(len(stream)) - np.repeat(starts[:-1], np.diff(starts))
    for back in range(1, ORDER):
        earlier = np.zeros(len(stream), np.int32)
        earlier[back:] = stream[:-back]
        earlier[place < back] = 0
        codes += earlier << (BITS * back)
    return codes


def kneser_ney(counts: np.ndarray) -> np.ndarray:
    """Interpolated Kneser-Ney probability of the last letter of every expression.

    ``counts`` has an axis of 32 symbols for each letter.  Below the top level, an
    expression counts once for each letter found before it.
    """
    tables = [counts]
    while tables[0].ndim > 1:
        tables.insert(0, (tables[0] > 0).sum(axis=0))
    lower = np.full(1 << BITS, 1.0 / (1 << BITS))
    for table in tables:
        total, kinds = table.sum(axis=-1, keepdims=True), (table > 0).sum(axis=-1, keepdims=True)
        kept = np.maximum(table - DISCOUNT, 0) + DISCOUNT * kinds * lower
        lower = np.where(total > 0, kept / np.maximum(total, 1), np.broadcast_to(lower, table.shape))
    return lower


def evidence(ordinary: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """How much likelier each expression's last letter is in toxic text, as a difference of logarithms.

    Both classes are discounted and back off, with the same share, to the model counted
    over both.  Differences under ``TELLING`` are what chance makes and read as 0.
    """
    shared = kneser_ney(ordinary + toxic)
    backoff, own = [], []
    for counts in (ordinary, toxic):
        total = counts.sum(axis=-1, keepdims=True)
        backoff.append(np.where(total > 0, np.minimum(counts, DISCOUNT).sum(axis=-1, keepdims=True) / np.maximum(total, 1), 1.0))
        kept = np.maximum(counts - DISCOUNT, 0)
        own.append(kept / np.maximum(kept.sum(axis=-1, keepdims=True), 1e-9))
    share = np.maximum(*backoff)
    ordinary, toxic = ((1 - share) * part + share * shared for part in own)
    found = np.log(toxic) - np.log(ordinary)
    return np.where(found > TELLING, found, 0.0)


def count_expressions(docs: DataFrame, label: str, symbols: np.ndarray) -> DataFrame:
    """``label, expression, n`` over all rows: each task adds up its own counts before the shuffle."""

    def run(batches):
        totals = np.zeros((2, 1 << BITS * ORDER), np.int64)
        for batch in text_slices(batches):
            stream, starts = letter_stream(texts_of(batch), symbols)
            codes = expressions(stream, starts)
            toxic = np.repeat(batch.column(label).to_numpy(zero_copy_only=False) == 1, np.diff(starts))
            for kind in (0, 1):
                totals[kind] += np.bincount(codes[toxic == kind], minlength=totals.shape[1])
        for kind in (0, 1):
            at = np.flatnonzero(totals[kind])
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(at), kind, np.int32)), pa.array(at), pa.array(totals[kind][at])], names=["kind", "expression", "n"])

    counted = docs.select("text", label).mapInArrow(run, "kind int, expression long, n long")
    return counted.groupBy("kind", "expression").agg(F.sum("n").alias("n"))


def fit(labelled: DataFrame, bins: int = 4_000) -> ToxicityModel:
    """Learn from all ``text, toxic`` rows (toxic 1 or 0; NULL labels are left out).

    Every labelled text is counted; what reaches Spark's driver is bounded by the number of
    possible expressions.  A second pass over the labelled texts sorts their scores into
    ``bins``, from which the probabilities are calibrated.
    """
    labelled = stored(labelled.where("toxic is not null").select("text", F.col("toxic").cast("int").alias("toxic")), "labelled")
    symbols = plain_letters()
    found = count_expressions(labelled, "toxic", symbols).toPandas()
    counts = np.zeros((2, 1 << BITS * ORDER), np.int64)
    counts[found.kind, found.expression] = found.n
    counts = counts.reshape(2, *[1 << BITS] * ORDER)
    telling = evidence(counts[0], counts[1]).astype(np.float32).ravel()
    model = ToxicityModel(symbols, telling, 1.0, 0.0)
    binned = (
        score(labelled, model)
        .groupBy("toxic", F.round(F.col("difference") * bins).alias("bin"))
        .agg(F.count("*").alias("n"))
        .toPandas()
    )
    if len(binned):
        model.slope, model.offset = calibration(np.repeat(binned.bin.to_numpy() / bins, binned.n), np.repeat(binned.toxic.to_numpy(), binned.n))
    return model


def score(docs: DataFrame, model: ToxicityModel, flag_from: float = FLAG_FROM) -> DataFrame:
    """Add ``difference`` (log-likelihoods per letter), ``score`` (0 to 1) and ``predicted`` to ``docs``.

    Whole texts are read.  A NULL or empty text has difference 0 and gets the
    score that belongs to it.  Columns of ``docs`` with the new names are replaced.
    """
    docs = docs.drop("difference", "score", "predicted")
    schema = T.StructType(docs.schema.fields + [T.StructField("difference", T.DoubleType()), T.StructField("score", T.DoubleType()), T.StructField("predicted", T.IntegerType())])

    def run(batches):
        for batch in text_slices(batches):
            stream, starts = letter_stream(texts_of(batch), model.symbols)
            sums = np.add.reduceat(model.telling[expressions(stream, starts)], starts[:-1], dtype=np.float64) if batch.num_rows else np.zeros(0)
            difference = np.where(np.diff(starts) > 1, sums / np.diff(starts), 0.0)
            likely = probability(model.slope * difference + model.offset)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(difference), pa.array(likely), pa.array((likely >= flag_from).astype(np.int32))], names=schema.fieldNames())

    return docs.mapInArrow(run, schema)
