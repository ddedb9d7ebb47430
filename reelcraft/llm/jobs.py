"""Corpus jobs over a folder of tables.

Each function takes the session and the folder, which holds ``documents``
(doc_id, text, lang, source, n_chars), ``labels`` (doc_id, quality, toxic),
``benchmark`` (item_id, text) and ``embeddings`` (vec_id, embedding, label) as
Parquet.  Vocabulary files are read from the folder named by TOKENIZER_DIR.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from . import (bpe, contamination, language, licenses, minhash, quality, secrets, sharding, simhash, spelling, token_counts,
               toxicity, vector_codes)


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def tokenizer_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def predict_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, by a byte-level recurrent network."""
    return language.predicted_languages(table(spark, tables_dir, "documents"))


def score_toxic_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The toxicity of every document, by a subsequence string kernel."""
    return toxicity.document_toxicity(table(spark, tables_dir, "documents"), table(spark, tables_dir, "labels"))


def group_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SimHash fingerprints and the groups of near-duplicate documents."""
    return simhash.simhash_groups(table(spark, tables_dir, "documents"))


def find_benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark items contained in documents."""
    return contamination.find_contamination(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"))


def digest_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number and digest of every document's BPE tokens, and a digest of the decoded text."""
    return bpe.token_digests(table(spark, tables_dir, "documents"), tokenizer_path())


def find_license_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence notices among the lines of all documents."""
    return licenses.license_notices(table(spark, tables_dir, "documents"))


def balance_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into eight shards of near-equal bytes."""
    return sharding.balanced_shards(table(spark, tables_dir, "documents"))


def judge_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text statistics of every document and the verdict of rules learned from labels."""
    return quality.document_quality(table(spark, tables_dir, "documents"), table(spark, tables_dir, "labels"))


def count_tokens_by_section(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens of every section of every document."""
    return token_counts.count_section_tokens(table(spark, tables_dir, "documents"), tokenizer_path())


def scan_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Credentials in every document, by rules and by a character network."""
    return secrets.secret_spans(table(spark, tables_dir, "documents"))


def group_similar_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share most of their word shingles, by a MinHash forest."""
    return minhash.shingle_groups(table(spark, tables_dir, "documents"))


def group_spelling_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The words of all documents with their near words and common forms."""
    return spelling.spelling_variants(table(spark, tables_dir, "documents"))


def compress_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Codes of all embeddings from learned codebooks."""
    return vector_codes.compressed_vectors(table(spark, tables_dir, "embeddings"))
