"""From raw documents to a training mix: five stages, each of which works on what the one before kept.

Every stage takes the session, the documents so far and the folder of tables, and returns documents.
All but the last keep the columns of the `documents` table; the last adds `copies`, the number of
times to train on each document. What a stage returns is written to the cluster's shared folder and
read again by the next, so that a failure costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderlens.llm import decontaminate, exact_dedup, jaccard_join, language_id, mixing
from orderlens.llm.store import stored


def known_language(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop documents without letters or whose language can't be told."""
    return language_id.with_known_language(docs)


def distinct_texts(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keep one of the documents that are equal but for white space."""
    return exact_dedup.without_repeats(docs)


def distinct_contents(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keep one of each group of near copies."""
    return jaccard_join.one_of_each_group(docs)


def free_of_benchmarks(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop documents that hold an item of the `benchmark` table."""
    return decontaminate.without_passages(docs, spark.read.parquet(f"{tables}/benchmark.parquet"))


def mixed(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Take the documents so often that their sources reach the target weights."""
    return mixing.mixed_documents(docs)


STAGES = [
    ("language", known_language),
    ("exact copies", distinct_texts),
    ("near copies", distinct_contents),
    ("benchmarks", free_of_benchmarks),
    ("mix", mixed),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """The training mix of the `documents` table in the folder `tables`."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables), name.replace(" ", "-"))
    return docs
