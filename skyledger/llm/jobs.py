"""The operators over a folder of tables: `documents`, `labels`, `benchmark` and `embeddings`, one Parquet table each.

Every job takes a session and the folder, works on the whole table and returns its result.
"""

from __future__ import annotations

import hashlib
import os
import uuid
import zlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.llm.decontamination import benchmark_overlaps
from skyledger.llm.exact_dedup import exact_duplicates
from skyledger.llm.hard_negatives import hard_negatives
from skyledger.llm.line_dedup import without_repeated_lines
from skyledger.llm.mixing import mix, repeating_weights, word_count
from skyledger.llm.passages import repeated_passages
from skyledger.llm.secret_scan import PATTERNS, listed, secret_spans
from skyledger.llm.sharding import shard_rows
from skyledger.llm.simhash import near_duplicates
from skyledger.llm.token_counts import token_count
from skyledger.llm.token_files import read_token_files, write_token_files
from skyledger.llm.toxicity import toxicity, train
from skyledger.llm.vectors import scaled
from skyledger.llm.whitening import whiten
from skyledger.session import ensure_checkpoint_dir

SHARDS = 40
SEED = 20_240_601
TOXIC_FROM = 0.3
SHINGLE_WORDS, MAX_DISTANCE = 4, 4
SOURCE_WEIGHTS, MIX_SHARE, MAX_COPIES = (3, 1, 2), 1.5, 2
COMPONENTS = 32
MAX_TOKENS = 512
#: Positives of an anchor, negatives of a positive, and a negative's least and greatest percentage of its score.
POSITIVES, NEGATIVES, NEGATIVE_PERCENT = 5, 3, (50, 95)


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from training: every fourth by the checksum of its id."""
    return F.crc32(doc_id.cast("string")) % 4 == 2


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document: numbers by kind, all spans, and a checksum of those of known form."""
    found = secret_spans(table(spark, folder, "documents").select("doc_id", "text"))
    kinds = F.transform("secrets", lambda s: s["kind"])
    numbers = [(F.size(kinds) - F.size(F.array_remove(kinds, k))).cast("long").alias(f"n_{k}") for k in PATTERNS]
    known = F.filter("secrets", lambda s: s["kind"] != "random")
    return found.select(
        "doc_id", *numbers, F.sha2(listed(known), 256).alias("base_sha256"), listed(F.col("secrets")).alias("spans")
    )


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Shard and slot of every document, with numbers of documents that differ by one at most."""
    text = F.coalesce("text", F.lit(""))
    docs = table(spark, folder, "documents").select(
        "doc_id",
        (F.octet_length(text) + 16).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.lit("rows").alias("law"),
    )
    return shard_rows(docs, SHARDS, SEED).withColumn("grown_shard", F.lit(None).cast("int"))


def document_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines that nearly repeat an earlier one, lines of one word included."""
    return without_repeated_lines(table(spark, folder, "documents").select("doc_id", "text"), shortest=1)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document, learned from the labels that are not held out."""
    docs, labels = table(spark, folder, "documents"), table(spark, folder, "labels")
    weights = train(docs, labels.where(~held_out(F.col("doc_id"))))
    scored = docs.select("doc_id", held_out(docs["doc_id"]).alias("held_out"), toxicity(docs["text"], weights).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= TOXIC_FROM).cast("int"))


def document_tokens(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write every document's token ids to files and report on each document from what they hold.

    `tokenizer_dir` defaults to the folder that the environment variable TOKENIZER_DIR names.
    """
    tokenizer = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    path = f"{ensure_checkpoint_dir(spark).rstrip('/')}/tokens-{uuid.uuid4().hex}"
    write_token_files(table(spark, folder, "documents"), path, tokenizer, end_id=1, by_word=True)
    found = read_token_files(spark.read.parquet(path), lambda ids: zlib.crc32(ids.astype("<u4")))
    return found.withColumnRenamed("digest", "ids_crc32")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that repeat benchmark items, with the items and the words where they do."""
    return benchmark_overlaps(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint of every document and the first document of its group of near duplicates."""
    found = near_duplicates(table(spark, folder, "documents"), SHINGLE_WORDS, MAX_DISTANCE)
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words that the mix takes from every document, beside its source's words and target."""
    docs = table(spark, folder, "documents").select("doc_id", "source", word_count(F.col("text")).alias("size"))
    taken, sizes, targets = mix(
        docs,
        F.col("size"),
        F.array("source"),
        repeating_weights(SOURCE_WEIGHTS, MIX_SHARE, MAX_COPIES),
        MAX_COPIES,
        SEED,
    )
    per_source = spark.createDataFrame(
        [(s, sizes[s], float(targets[s])) for s in sizes], "named string, source_size long, target double"
    )
    return taken.join(F.broadcast(per_source), F.col("source").eqNullSafe(F.col("named"))).select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken")
    )


def exact_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """For every document the one of equal text that stays, with a checksum of the lower-cased text."""
    digest = F.pandas_udf(
        lambda texts: texts.map(lambda t: hashlib.sha256((t or "").encode("utf-8").lower()).hexdigest()), "string"
    )
    docs = table(spark, folder, "documents")
    docs = docs.select("doc_id", "text", digest("text").alias("text_sha256"))
    return exact_duplicates(docs, carried=["text_sha256"])


def repeated_document_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Passages of 50 words and more that occur before, with where they occur first."""
    return repeated_passages(table(spark, folder, "documents"))


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Coordinates of every complete embedding on the 32 strongest components, whitened. Entries are read in
    steps of 1/64."""
    vector = scaled(F.col("embedding"), 64, 1_000_000).alias("vector")
    return whiten(table(spark, folder, "embeddings").select("vec_id", vector).where("vector is not null"), COMPONENTS)


def document_token_counts(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Bytes and tokens of every document, and whether it has more than 512 tokens.

    `tokenizer_dir` defaults to the folder that the environment variable TOKENIZER_DIR names.
    """
    tokenizer = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes")
    counted = table(spark, folder, "documents").select("doc_id", size, token_count(F.col("text"), tokenizer).alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > MAX_TOKENS)


def embedding_hard_negatives(spark: SparkSession, folder: str) -> DataFrame:
    """Hard negatives for every fiftieth embedding, mined among all of them. Entries are read in steps of 1/256.

    Every seventh row counts for the next label, which stands in for labels that disagree with the vectors.
    """
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    vector = scaled(F.col("embedding"), 256).alias("vector")
    vectors = table(spark, folder, "embeddings").select("vec_id", label.alias("label"), vector)
    return hard_negatives(vectors, F.col("vec_id") % 50 == 0, POSITIVES, NEGATIVES, NEGATIVE_PERCENT)
