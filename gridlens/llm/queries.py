"""The corpus operators over the tables of a data folder, with production settings."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlens.llm import alignment, packing, token_counts
from gridlens.llm.backoff import backoff_scores
from gridlens.llm.exact_dedup import exact_duplicates
from gridlens.llm.line_dedup import remove_shared_lines
from gridlens.llm.mixing import mix_sources
from gridlens.llm.quality import judge_documents
from gridlens.llm.simhash import near_duplicates
from gridlens.llm.substrings import remove_repeated_passages
from gridlens.llm.surrogates import replace_personal_data
from gridlens.llm.url_filter import filter_urls

URL_RULES = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"), ("org", "/fr/", "allow")]


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How usual each document's wording is in the rest of the corpus, each word judged by the two before it."""
    return backoff_scores(_table(spark, data_dir, "documents"), order=3)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents pass the quality rules, with the counts behind the verdict."""
    return judge_documents(_table(spark, data_dir, "documents"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate group of each document."""
    return near_duplicates(_table(spark, data_dir, "documents"))


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which crawled pages the URL rules allow."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return filter_urls(_table(spark, data_dir, "pages"), rules)


def pseudonymised_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents with personal data replaced; the key comes from ``SURROGATE_KEY``."""
    return replace_personal_data(_table(spark, data_dir, "documents"), os.environ.get("SURROGATE_KEY", "unset"))


def unrepeated_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document earlier ones already hold, and a digest of the rest."""
    kept = remove_repeated_passages(_table(spark, data_dir, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each document enters the training mix."""
    return mix_sources(_table(spark, data_dir, "documents"))


def unigram_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of each document under the unigram vocabulary."""
    return token_counts.count_tokens(_table(spark, data_dir, "documents"), token_counts.default_unigrams())


def training_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each document's tokens stand in the packed training sequences."""
    return packing.pack_documents(_table(spark, data_dir, "documents"), packing.default_vocabulary())


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The exact-duplicate group of each document and which copy stays."""
    return exact_duplicates(_table(spark, data_dir, "documents"))


def text_without_shared_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many lines of each document are common to many, and a digest of the rest."""
    kept = remove_shared_lines(_table(spark, data_dir, "documents"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("kept_text", 256).alias("kept_sha256"))


def tokenizer_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where the tokens of two vocabularies meet in each document, and how usual their pairs are."""
    tokenizers = packing.default_vocabulary(), alignment.default_model()
    aligned = alignment.align_documents(_table(spark, data_dir, "documents"), *tokenizers)
    counts = alignment.pair_counts(aligned, *tokenizers)
    groups = alignment.token_groups(aligned, *tokenizers).select(
        "row", "n_groups", F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256)).alias("groups_sha256"))
    return (aligned.select("row", "doc_id", "n_a", "n_b").join(groups, "row").join(alignment.link_strength(aligned, counts, *tokenizers), "row")
            .select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"))
