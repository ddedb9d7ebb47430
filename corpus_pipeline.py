"""Clean a document table and encode it for training a language model.

``run`` applies the stages in order.  Each stage works on the documents that the
stage before it kept, as written to the shared folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelcraft.llm import bpe, contamination, secrets, simhash, toxicity
from reelcraft.llm.jobs import table, tokenizer_path
from reelcraft.session import run_folder


def _without(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """``docs`` without the given ``doc_id`` values; rows without an id stay."""
    return docs.join(ids.select("doc_id").distinct(), "doc_id", "left_anti").select(*docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are scored toxic; the machine learns from ``labels``."""
    machine = toxicity.train_on(table(spark, sf_dir, "documents"), table(spark, sf_dir, "labels"))
    return toxicity.score_toxicity(docs, machine).where("predicted = 0").select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each near-duplicate group.

    Of rows that repeat both id and text, one stays."""
    groups = simhash.near_duplicates(docs, keep=["doc_id"])
    return _without(docs, groups.where("doc_id != component_id")).dropDuplicates(["doc_id", "text"])


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item of three words or more; shorter ones stand in clean texts by chance."""
    leaks = contamination.find_contamination(docs, table(spark, sf_dir, "benchmark"))
    return _without(docs, leaks.where("item_words > 2"))


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials in the texts by a mark; every document stays."""
    clean = secrets.redact_secrets(docs, secrets.train_on(docs))
    return clean.withColumn("n_chars", F.length("text").cast("bigint")).select(*docs.columns)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document."""
    encoded = bpe.encode_documents(docs, tokenizer_path(), keep=["doc_id", "lang", "source"])
    return encoded.withColumn("n_tokens", F.size("token_ids").cast("bigint"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("benchmark_leaks", drop_benchmark_leaks),
    ("secrets", redact_secrets),
    ("tokens", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The encoded documents that pass all stages."""
    docs = table(spark, sf_dir, "documents")
    folder = run_folder(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
