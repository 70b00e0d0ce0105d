"""Clean a text corpus for training: quality, near duplicates, benchmark leaks, secrets, then encoding.

Each stage takes the documents that the one before kept and returns documents with the same columns; the
last one returns their piece ids. ``run`` writes the result of each stage below the shared checkpoint folder
and reads it back, so a lost executor costs no more than one stage.

Null and empty texts are scored by the classifier like any other text. If they pass, they are nobody's duplicate and hold
no leak or secret; a null text is encoded as null and an empty one as an empty list. Columns besides ``doc_id`` and
``text`` go through unchanged, but for ``n_chars``, which follows the text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import benchmark_leaks, quality, secret_scan, shingle_join, subwords
from tidemark.session import stage
from tidemark.sources.tables import read_table

LEAST_QUALITY = 0.7


def keep_good(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents whose quality score is high enough; the classifier learns from the labelled ones."""
    labelled = read_table(spark, tables_dir, "labels").where(~quality.held_out(2, 4))
    model = quality.fit_quality(docs, labelled)
    return docs.where(model.score("text") >= LEAST_QUALITY)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Of each group of near duplicates, the document with the smallest id; of equal rows one stays."""
    groups = stage(shingle_join.near_duplicates(docs).groupBy("doc_id").agg(
        F.count(F.lit(1)).alias("rows"), F.coalesce(F.bool_or(F.col("doc_id") != F.col("component_id")), F.lit(False)).alias("copy"))
        .where("copy or rows > 1 or doc_id is null"), "corpus-pipeline")
    # Only rows that share their id are compared in full, so most texts stay where they are.
    marked = docs.select("doc_id", F.struct("*").alias("doc")).join(shingle_join.bounded(groups), "doc_id", "left")
    single = marked.where("copy is null and doc_id is not null").select("doc.*")
    repeated = marked.where("not copy or doc_id is null").select("doc.*")
    return single.unionByName(repeated.dropDuplicates(["doc_id", "text"]))


def drop_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without benchmark items."""
    return benchmark_leaks.without_leaks(docs, read_table(spark, tables_dir, "benchmark"))


def redact_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, with secrets in their text replaced by a mark."""
    clean = docs.withColumn("text", secret_scan.redact("text", secret_scan.secret_spans("text")))
    return clean.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Piece ids of every document under merge dropout."""
    return subwords.encode_documents(docs)


STAGES = [
    ("quality", keep_good),
    ("near duplicates", keep_one_of_each_group),
    ("benchmark leaks", drop_leaks),
    ("secrets", redact_secrets),
    ("encoding", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the ``documents`` table; the piece ids of what is left."""
    docs = read_table(spark, tables_dir, "documents")
    for _, step in STAGES:
        docs = stage(step(spark, docs, tables_dir), "corpus-pipeline")
    return docs
