"""The operators of this subpackage applied to whole tables: functions ``(spark, tables_dir) -> DataFrame``."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lineworks.llm import bytepairs, centroids, cotraining, hosts, jaccard, language, licenses, mixing, neighbours, packing, quality_rules, toxicity
from lineworks.llm.sampling import bounded_sample
from lineworks.sources import read_table

PAGE_RULES = [
    hosts.UrlRule("com/", "allow"),
    hosts.UrlRule("example.com/en/", "block"),
    hosts.UrlRule("www.example.com/en/", "allow"),
    hosts.UrlRule("net/es/", "block"),
    hosts.UrlRule("net/fr/", "block"),
]
END_OF_DOCUMENT = 1
TRAINING_ROWS = 2_000  # of either quality, for the quality rules


def _held_out(parts: int, part: int) -> Column:
    """Documents kept out of training: those whose id's checksum leaves ``part``."""
    return F.coalesce(F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(parts)) == part, F.lit(False))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``doc_id, held_out, lang_pred, score`` for every document; a third is held out of training."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text", "lang", _held_out(3, 1).alias("held_out"))
    model = language.fit(docs.where("not held_out"))
    return language.identify(docs.select("doc_id", "held_out", "text"), model).drop("text")


def document_quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text statistics and the keep-or-drop verdict for every document."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, tables_dir, "labels").where("quality in (0, 1)").groupBy("doc_id").agg(F.max("quality").alias("quality"))
    labels = bounded_sample(labels, "quality", TRAINING_ROWS, "doc_id")  # few enough to go to the texts
    return quality_rules.judge(docs, quality_rules.fit(docs.join(F.broadcast(labels), "doc_id"), TRAINING_ROWS)).drop("text")


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``page_id, host, path, rule, verdict, reputation`` for every page."""
    return hosts.judge_urls(read_table(spark, tables_dir, "pages").select("page_id", "url", "html"), PAGE_RULES).drop("url", "html")


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``doc_id, held_out, score, predicted`` for every document; a quarter is held out of training."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text", _held_out(4, 2).alias("held_out"))
    labels = read_table(spark, tables_dir, "labels").where("toxic in (0, 1)").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    # All labelled texts are counted.  Labels grow with the texts, so they are hashed, not broadcast.
    model = toxicity.fit(docs.where("not held_out").join(labels.hint("shuffle_hash"), "doc_id"))
    return toxicity.score(docs, model).select("doc_id", "held_out", "score", "predicted")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``doc_id, quality_score, accepted`` for every document, by co-trained classifiers."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text", "lang", "source")
    model = cotraining.fit(docs, read_table(spark, tables_dir, "labels"))
    return cotraining.classify(docs, model).select("doc_id", "quality_score", "accepted")


def tokenizer_spec(path: str | None = None) -> str:
    """Content of a tokenizer file; by default ``word_bpe_49k.json`` in the folder that TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        return file.read()


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's pieces in training sequences of up to 2,048 tokens."""
    return packing.pack(read_table(spark, tables_dir, "documents"), tokenizer_spec(), END_OF_DOCUMENT)


def one_two_three(sources: list) -> list[int]:
    """Weights 1, 2, 3, 1, 2, 3 and so on."""
    return [i % 3 + 1 for i in range(len(sources))]


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``doc_id, size, source_size, target, taken``: words that a mix of sources takes of every document."""
    docs = read_table(spark, tables_dir, "documents")
    docs = docs.select("doc_id", F.array(F.col("source").cast("string")).alias("sources"), mixing.word_count(F.col("text")).alias("size"))
    docs = mixing.materialize(docs)
    mixed = mixing.mix(docs, one_two_three)
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``doc_id, n_shingles, component_id``: documents linked by three quarters of shared shingles."""
    return jaccard.similar_groups(read_table(spark, tables_dir, "documents"))


def similar_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``query_id, rank, vec_id, score``: ten nearest vectors to every hundredth one."""
    vectors = read_table(spark, tables_dir, "embeddings")
    return neighbours.nearest_neighbours(vectors, F.coalesce(F.col("vec_id") % 100 == 0, F.lit(False)))


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``doc_id, license, coverage, licenses``: the best license notice of every document, and all of them."""
    found = licenses.find_licenses(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    best = F.get("licenses", F.lit(0))
    return found.select("doc_id", best["license"].alias("license"), best["coverage"].alias("coverage"), "licenses")


def vector_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``vec_id, cluster, distance, cluster_inertia, inertia, centroid_sha256``: 40 clusters after five rounds."""
    return centroids.cluster(read_table(spark, tables_dir, "embeddings"))


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``doc_id, n_tokens, ids_sha256, decoded_sha256``: digests of every text's byte-level token ids and of what they decode to."""
    vocabulary = bytepairs.read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    coded = bytepairs.decode(bytepairs.encode(read_table(spark, tables_dir, "documents").select("doc_id", "text"), vocabulary), vocabulary)
    return coded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
