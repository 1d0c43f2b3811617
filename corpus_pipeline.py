"""Prepares a corpus of documents for training in five stages.

Toxic documents go, one document of each group of near duplicates stays, documents that hold benchmark
passages go, the sources are mixed to their target weights, and the result is shuffled into shards.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.llm import jobs
from skyledger.llm.decontamination import without_benchmark
from skyledger.llm.mixing import mixed_documents
from skyledger.llm.sharding import shard_rows
from skyledger.llm.simhash import one_of_each
from skyledger.llm.toxicity import toxicity, train
from skyledger.session import materialize


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the classifier, trained on the labelled ones among them, doesn't reject."""
    labels = jobs.table(spark, sf_dir, "labels").where(~jobs.held_out(F.col("doc_id")))
    return docs.where(toxicity(docs["text"], train(docs, labels)) < jobs.TOXIC_FROM)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The first document of each group of near duplicates."""
    return one_of_each(docs, jobs.SHINGLE_WORDS, jobs.MAX_DISTANCE)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages of the benchmark."""
    return without_benchmark(docs, jobs.table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents of all sources by target weight; those taken more than once are repeated."""
    return mixed_documents(docs, jobs.SOURCE_WEIGHTS, jobs.MIX_SHARE, jobs.MAX_COPIES, jobs.SEED)


def assign_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents with their place in the shuffled shards."""
    return shard_rows(docs, jobs.SHARDS, jobs.SEED)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark passages", drop_benchmark_passages),
    ("source mix", mix_sources),
    ("shards", assign_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table `documents`; each one's result is written before the next reads it."""
    docs = jobs.table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
