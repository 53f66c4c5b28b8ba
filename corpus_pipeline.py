"""From raw documents to training sequences, stage by stage.

Each stage reads what the one before it wrote.  All but the last return documents with the
columns they came with.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lineworks.llm import cotraining, jaccard, language, mixing, packing, queries
from lineworks.llm.batches import free_earlier_tasks
from lineworks.session import bound_python_batches, bound_scan_batches, scratch_path
from lineworks.sources import read_table

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]
STRANGE_FROM = 4.0  # ordinary texts lie near 1


def bound_batches(spark: SparkSession) -> None:
    """Keep few texts at a time in memory, in scans and on their way to Python, and nothing that an earlier stage left."""
    free_earlier_tasks()
    bound_scan_batches(spark)
    bound_python_batches(spark)


def known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without letters and those unlike every learned language."""
    bound_batches(spark)
    found = language.identify(docs, language.fit(docs))
    return found.where((F.col("lang_pred") != language.UNDETERMINED) & (F.col("strangeness") < STRANGE_FROM)).select(*COLUMNS)


def good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the co-trained classifiers reject."""
    bound_batches(spark)
    model = cotraining.fit(docs, read_table(spark, sf_dir, "labels"))
    return cotraining.classify(docs, model).where("accepted").select(*COLUMNS)


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row of every group of near duplicates: that with the smallest id, if any has one.

    Rows are told apart by a number of their own, as ids may repeat or be NULL.
    """
    bound_batches(spark)
    path = scratch_path(spark, "numbered")
    docs.withColumn("row", F.monotonically_increasing_id()).write.parquet(path)
    rows = spark.read.parquet(path)
    groups = jaccard.similar_groups(rows.select(F.col("row").alias("doc_id"), "text")).select(F.col("doc_id").alias("row"), "component_id")
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "row")
    kept = groups.join(rows.select("row", "doc_id"), "row").groupBy("component_id").agg(F.min(order)["row"].alias("row"))
    return rows.join(kept, "row", "left_semi").select(*COLUMNS)


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat and leave out documents so that sources meet their target weights."""
    bound_batches(spark)
    sized = docs.withColumns({"sources": F.array(F.col("source").cast("string")), "size": mixing.word_count(F.col("text"))})
    mixed = mixing.mix(sized, queries.one_two_three)
    return mixed.where("copies > 0").withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int")))).select(*COLUMNS)


def training_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents' tokens into sequences of up to 2,048 tokens, with a steady mix of sources."""
    bound_batches(spark)
    return packing.pack(docs, queries.tokenizer_spec(), queries.END_OF_DOCUMENT)


STAGES = [
    ("language identification", known_languages),
    ("quality classifier", good_quality),
    ("near duplicates", one_of_each_group),
    ("source mix", mixed_sources),
    ("packing", training_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table ``documents``; each one's result is kept under ``spark.checkpoint.dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        path = scratch_path(spark, "stage")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
