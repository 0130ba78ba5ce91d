"""From raw documents to packed training sequences.

Documents that fail the quality rules go, then exact and near copies, then the rest is
mixed to the sources' target weights and packed. ``run`` applies all stages; each writes
its result to shared storage, from which the next one reads.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlens.llm import packing
from gridlens.llm.exact_dedup import exact_duplicates
from gridlens.llm.mixing import mix_sources
from gridlens.llm.quality import judge_documents
from gridlens.llm.simhash import near_duplicates
from gridlens.llm.storage import id_in, settle


def _free(docs: DataFrame, name: str) -> str:
    """A column name that the documents don't use yet, in any case."""
    taken = {c.lower() for c in docs.columns}
    while name in taken:
        name = f"_{name}"
    return name


def _chosen(docs: DataFrame, ids: DataFrame, key: str) -> DataFrame:
    """The rows of the documents with the given ids, which ``key`` holds too; a null id is an id too."""
    return docs.withColumn(key, id_in("doc_id")).join(ids.select(id_in("doc_id").alias(key)), key, "left_semi")


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep what the quality rules accept."""
    key = _free(docs, "_document")
    return _chosen(docs, judge_documents(docs).where("kept"), key).drop(key)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group with equal texts."""
    key = _free(docs, "_document")
    return _chosen(docs, exact_duplicates(docs).where("kept"), key).dropDuplicates([key, "text"]).drop(key)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each group of near copies."""
    key = _free(docs, "_document")
    return _chosen(docs, near_duplicates(docs).where("doc_id <=> component_id"), key).drop(key)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that sources reach their target weights."""
    key, copies, copy = (_free(docs, name) for name in ("_mixed", "_copies", "_copy"))
    mix = mix_sources(docs).where("copies > 0").groupBy(F.col("doc_id").alias(key)).agg(F.max("copies").alias(copies))
    return (docs.join(mix, docs["doc_id"].eqNullSafe(mix[key]))
            .withColumn(copy, F.explode(F.sequence(F.lit(1), F.col(copies)))).select(docs.columns))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place the documents' tokens in training sequences."""
    return packing.pack_documents(docs, packing.default_vocabulary())


STAGES = [
    ("quality rules", quality_rules),
    ("exact dedup", drop_exact_copies),
    ("near dedup", drop_near_copies),
    ("source mix", mix_to_weights),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder."""
    docs = spark.read.parquet(f"{sf_dir.rstrip('/')}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = settle(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)
