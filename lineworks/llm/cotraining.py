"""Quality classification by co-training.

Two classifiers see a document from different sides: one its text, the other what is known
about it (source, language, length).  In each round, either labels the documents of which it is
sure for the other.  Their log-odds are then combined and calibrated on labelled rows kept back.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lineworks.llm.batches import SMALL_SLICE, text_slices, texts_of, words_of
from lineworks.llm.sampling import bounded_sample
from lineworks.llm.textfeatures import LinearModel, hashed_features, linear_scores, probability
from lineworks.session import stored

LISTED = 256  # sources, and languages, with a slot of their own
SURE = 0.95
KEEP_FROM = 0.5
TRAINING_PARTS = 4  # some thousand rows; every step of a regression starts a task for each part


@dataclass
class Facts:
    """Slots for what is known of a document: one for each listed source and language, and for lengths by power of two."""

    sources: list[str]
    langs: list[str]

    @property
    def width(self) -> int:
        return len(self.sources) + len(self.langs) + 2 + 32

    def slots(self, batch: pa.RecordBatch) -> np.ndarray:
        """Three slots for every row; NULL and unlisted values share the last slot of their kind."""
        found, start = [], 0
        for name, listed in (("source", self.sources), ("lang", self.langs)):
            place = pc.index_in(batch.column(name).cast(pa.string()), value_set=pa.array(listed, pa.string()))
            found.append(start + place.fill_null(len(listed)).to_numpy(zero_copy_only=False))
            start += len(listed) + 1
        length = pc.utf8_length(texts_of(batch)).to_numpy(zero_copy_only=False) + 1
        return np.column_stack([*found, start + np.minimum(np.log2(length).astype(np.int64), 31)])


@dataclass
class CoTrainedModel:
    text: LinearModel
    about: Facts
    facts: LinearModel
    weights: np.ndarray  # of the two log-odds
    offset: float


def _commonest(rows: DataFrame, name: str) -> list[str]:
    counts = rows.where(F.col(name).isNotNull()).groupBy(F.col(name).cast("string").alias("value")).count()
    return sorted(r.value for r in counts.orderBy(F.desc("count"), "value").limit(LISTED).collect())


def _with_facts(rows: DataFrame, about: Facts) -> DataFrame:
    schema = T.StructType([*rows.schema.fields, T.StructField("facts", T.ArrayType(T.DoubleType()))])

    def run(batches):
        for batch in batches:
            marks = np.zeros((batch.num_rows, about.width))
            np.put_along_axis(marks, about.slots(batch), 1.0, axis=1)
            lists = pa.ListArray.from_arrays(np.arange(batch.num_rows + 1, dtype=np.int32) * about.width, marks.ravel())
            yield pa.RecordBatch.from_arrays([*batch.columns, lists], names=schema.fieldNames())

    return rows.mapInArrow(run, schema)


def training_documents(docs: DataFrame, labels: DataFrame, per_class: int, unlabelled: int) -> DataFrame:
    """About ``per_class`` documents of either quality and ``unlabelled`` without a label, with their texts.

    The ids are chosen first.  They are few enough to broadcast, so texts are read once and never shuffled.
    """
    known = bounded_sample(labels, "quality", per_class, "doc_id")
    spare = bounded_sample(docs.select("doc_id", F.lit(1).alias("kind")), "kind", 2 * unlabelled, "doc_id").select("doc_id").distinct()
    labelled = labels.join(F.broadcast(spare), "doc_id").select("doc_id")
    spare = spare.join(F.broadcast(labelled), "doc_id", "left_anti").orderBy(F.xxhash64("doc_id"), "doc_id").limit(unlabelled)
    ids = known.select("doc_id", "quality").unionByName(spare.withColumn("quality", F.lit(None).cast("double")))
    return docs.select("doc_id", "text", "lang", "source").join(F.broadcast(ids), "doc_id")


def training_rows(chosen: DataFrame, about: Facts) -> DataFrame:
    """``quality, part`` and the two views, ``text`` and ``facts``, of the chosen documents.

    They are read from files of their own: the regressions start hundreds of jobs, and Spark's driver would
    otherwise plan and remember the whole search for the documents with each of them.
    """
    rows = stored(_with_facts(chosen, about).select("quality", "part", "words", "facts"), "training").coalesce(TRAINING_PARTS)
    return rows.select("quality", "part", array_to_vector("words").alias("text"), array_to_vector("facts").alias("facts"))


def _trained(rows: DataFrame, view: str, label: str) -> tuple[DataFrame, LinearModel]:
    """Fit on the rows with a label; return all rows with the view's log-odds, and the model."""
    model = LogisticRegression(featuresCol=view, labelCol=label, regParam=0.002, maxIter=25, rawPredictionCol="_raw", probabilityCol="_p", predictionCol="_y")
    model = model.fit(rows.where(F.col(label).isNotNull()))
    scored = model.transform(rows).withColumn(f"{view}_odds", vector_to_array("_raw")[1]).drop("_raw", "_p", "_y")
    return scored, LinearModel(model.coefficients.toArray(), float(model.intercept))


def _taught(view: str) -> Column:
    """The true label, or else what the other view is sure of."""
    limit = float(np.log(SURE / (1 - SURE)))
    odds = F.col(f"{view}_odds")
    return F.coalesce(F.when(F.col("part") > 0, F.col("quality")), F.when((F.col("part") > 0) & (F.abs(odds) > limit), (odds > 0).cast("double")))


def fit(docs: DataFrame, labels: DataFrame, per_class: int = 1_500, unlabelled: int = 1_500, rounds: int = 3) -> CoTrainedModel | None:
    """Learn from ``doc_id, quality`` labels and the documents they belong to.

    The training rows are bounded: about ``per_class`` documents of either quality and
    ``unlabelled`` without a label, whole texts.  A quarter of the labelled ones is kept back to
    calibrate the combination.  Between two of the ``rounds``, either classifier hands the labels of which it
    is sure to the other.  Without labels of both kinds there is nothing to learn: None.
    """
    labels = labels.where("quality in (0, 1)").groupBy("doc_id").agg(F.max("quality").cast("double").alias("quality"))
    chosen = training_documents(docs, labels, per_class, unlabelled)
    part = F.when(F.col("quality").isNull(), 1).otherwise(F.pmod(F.xxhash64("doc_id", F.lit(5)), F.lit(4)))
    chosen = hashed_features(chosen.select("quality", part.alias("part"), "text", "lang", "source"), name="words").persist()
    about = Facts(_commonest(chosen, "source"), _commonest(chosen, "lang"))
    rows = training_rows(chosen, about).persist()
    counts = {tuple(r) for r in rows.select("quality", F.col("part") > 0).distinct().collect()}
    chosen.unpersist()
    if not {(0.0, True), (1.0, True)} <= counts:
        rows.unpersist()
        return None
    known = F.when(F.col("part") > 0, F.col("quality"))
    taught = rows.withColumns({"text_label": known, "facts_label": known})
    for _ in range(rounds):
        scored, text = _trained(taught, "text", "text_label")
        scored, facts_model = _trained(scored, "facts", "facts_label")
        taught = scored.withColumns({"text_label": _taught("facts"), "facts_label": _taught("text")}).drop("text_odds", "facts_odds")
    back = scored.where("quality is not null and part = 0").select("quality", F.array("text_odds", "facts_odds").alias("odds"))
    if {(0.0, False), (1.0, False)} <= counts:
        joint = LogisticRegression(featuresCol="odds", labelCol="quality", regParam=0.01, maxIter=25).fit(back.withColumn("odds", array_to_vector("odds")))
        weights, offset = joint.coefficients.toArray(), float(joint.intercept)
    else:
        weights, offset = np.array([0.5, 0.5]), 0.0
    rows.unpersist()
    return CoTrainedModel(text, about, facts_model, weights, offset)


def classify(docs: DataFrame, model: CoTrainedModel | None, keep_from: float = KEEP_FROM) -> DataFrame:
    """Add ``quality_score`` (0 to 1) and ``accepted`` to ``docs`` with ``text, lang, source``.

    Whole texts are read.  A document without words scores 0 and is rejected; without a model
    all others score 1.  Columns of ``docs`` with the new names are replaced.
    """
    docs = docs.drop("quality_score", "accepted")
    schema = T.StructType(docs.schema.fields + [T.StructField("quality_score", T.DoubleType()), T.StructField("accepted", T.BooleanType())])

    def run(batches):
        for batch in text_slices(batches, limit=SMALL_SLICE):
            words = words_of(texts_of(batch))
            score = np.ones(batch.num_rows)
            if model:
                facts = model.facts.intercept + model.facts.weights[model.about.slots(batch)].sum(axis=1)
                odds = np.stack([linear_scores(batch.num_rows, words, model.text), facts], axis=1)
                score = probability(odds @ model.weights + model.offset)
            score[np.bincount(words[0], minlength=batch.num_rows) == 0] = 0.0
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(score), pa.array(score >= keep_from)], names=schema.fieldNames())

    return docs.mapInArrow(run, schema)
