"""Exact duplicates by composable polynomial fingerprints, confirmed byte by byte.

A text is cut into chunks whose hashes are made apart from each other: the hash of a whole is the sum of
its chunks' hashes, each shifted by the number of bytes that follow it. The chunks of a huge document can
so be hashed all over the cluster. Texts with equal fingerprints are then compared chunk by chunk, and no
task holds more than two chunks of them.

Texts are equal when they are the same after lower-casing A-Z only.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.session import materialize

CHUNK_BYTES = 1 << 20
#: Modulus and base of the two hashes that make a fingerprint.
FIELDS = ((2_147_483_647, 1_203_947_161), (2_147_483_629, 911_382_323))


@cache
def _powers(field: tuple[int, int], n: int) -> np.ndarray:
    """base^(n - 1), ..., base, 1 in the field; each worker makes them once."""
    out = np.ones(n, dtype=np.int64)
    done = 1
    while done < n:
        more = min(done, n - done)
        out[done : done + more] = out[:more] * pow(field[1], done, field[0]) % field[0]
        done += more
    return out[::-1]


def chunk_hash(chunk: bytes, after: int, field: tuple[int, int], powers: np.ndarray) -> int:
    """What a chunk adds to the hash of a text in which `after` bytes follow it."""
    codes = np.frombuffer(chunk.lower(), dtype=np.uint8).astype(np.int64) + 1
    return int(codes @ powers[len(powers) - len(codes) :]) % field[0] * pow(field[1], after, field[0]) % field[0]


def _chunks(text: Column, chunk_bytes: int) -> Column:
    """Rows (at, bytes) for a binary text; an empty one has one empty chunk."""
    starts = F.sequence(F.lit(0), F.greatest(F.octet_length(text) - 1, F.lit(0)), F.lit(chunk_bytes))
    return F.explode(
        F.transform(starts, lambda at: F.struct(at.alias("at"), F.substring(text, at + 1, F.lit(chunk_bytes)).alias("bytes")))
    ).alias("chunk")


def _differing(rows: DataFrame, docs: DataFrame, chunk_bytes: int) -> DataFrame:
    """Rows (doc_id, mark) whose text is not that of the document `keep_id`."""
    texts = docs.select("doc_id", "mark", F.col("text").cast("binary").alias("text"))
    pairs = rows.where("group_size > copies").select("doc_id", "mark", "keep_id", "keep_mark")
    others = pairs.where("doc_id <> keep_id or mark <> keep_mark")
    keepers = pairs.select(F.col("keep_id").alias("doc_id"), F.col("keep_mark").alias("mark")).distinct()
    own = texts.join(others, ["doc_id", "mark"]).select(
        "doc_id", "mark", "keep_id", "keep_mark", _chunks(F.col("text"), chunk_bytes)
    )
    kept = texts.join(keepers, ["doc_id", "mark"]).select(
        F.col("doc_id").alias("keep_id"), F.col("mark").alias("keep_mark"), _chunks(F.col("text"), chunk_bytes)
    )
    differ = F.pandas_udf(lambda a, b: pd.Series([x.lower() != y.lower() for x, y in zip(a, b)], dtype=bool), "boolean")
    own = own.select("doc_id", "mark", "keep_id", "keep_mark", F.col("chunk.at").alias("at"), F.col("chunk.bytes").alias("own"))
    kept = kept.select("keep_id", "keep_mark", F.col("chunk.at").alias("at"), F.col("chunk.bytes").alias("kept"))
    return own.join(kept, ["keep_id", "keep_mark", "at"]).where(differ("own", "kept")).select("doc_id", "mark").distinct()


def exact_duplicates(
    docs: DataFrame,
    carried: Sequence[str] = (),
    chunk_bytes: int = CHUNK_BYTES,
    fields: Sequence[tuple[int, int]] = FIELDS,
) -> DataFrame:
    """For every row of `docs` (doc_id, text) the document of equal text that stays: the largest doc_id.

    Returns (doc_id, the `carried` columns, keep_id, group_size, kept), dropped rows too. A null text is
    empty, and empty texts are equal. Of rows that repeat both doc_id and text, one is kept. A row without
    a doc_id is kept only if no equal text has one.
    """
    docs = docs.select("doc_id", *carried, F.coalesce("text", F.lit("")).alias("text")).withColumn("mark", F.xxhash64("text"))
    size = F.octet_length("text").cast("long")
    key = ["doc_id", *carried, "mark", "size"]
    pieces = docs.select("doc_id", *carried, "mark", size.alias("size"), _chunks(F.col("text").cast("binary"), chunk_bytes))
    far = pieces.where(F.col("size") > chunk_bytes).repartition("doc_id", "chunk.at")

    def add(chunks: pd.Series, after: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(
            {
                name: [chunk_hash(c, int(n), field, _powers(field, chunk_bytes)) for c, n in zip(chunks, after)]
                for name, field in zip(("a", "b"), fields)
            },
            dtype="int64",
        )

    after = F.greatest(F.col("size") - F.col("chunk.at") - chunk_bytes, F.lit(0))
    hashed = (
        pieces.where(F.col("size") <= chunk_bytes)
        .unionByName(far)
        .select(*key, F.col("chunk.at").alias("at"), F.pandas_udf(add, "a long, b long")("chunk.bytes", after).alias("hash"))
    )
    copies = F.count_if(F.col("at") == 0)
    whole = {n: (F.expr(f"sum(hash.{n}) div count_if(at = 0)") % f[0]).alias(n) for n, f in zip(("a", "b"), fields)}
    rows = materialize(hashed.groupBy(*key).agg(*whole.values(), copies.alias("copies")).withColumn("part", F.lit(0)))
    group = ["size", "a", "b", "part"]
    while True:
        last = F.max(F.struct("doc_id", "mark"))
        groups = rows.groupBy(*group).agg(last.alias("last"), F.sum("copies").alias("group_size"))
        grouped = rows.join(groups, group).withColumns({"keep_id": F.col("last.doc_id"), "keep_mark": F.col("last.mark")})
        apart = materialize(_differing(grouped, docs, chunk_bytes))
        if apart.isEmpty():
            break
        # Other texts with the keeper's fingerprint form a group of their own, in which one of them stays.
        moved = apart.withColumn("moved", F.lit(1))
        rows = materialize(
            rows.join(moved, ["doc_id", "mark"], "left")
            .withColumn("part", F.col("part") + F.coalesce("moved", F.lit(0)))
            .drop("moved")
        )
    stays = F.col("doc_id").eqNullSafe(F.col("keep_id")) & (F.col("mark") == F.col("keep_mark")) & (F.col("copy") == 0)
    return grouped.select("*", F.explode(F.sequence(F.lit(0), F.col("copies").cast("int") - 1)).alias("copy")).select(
        "doc_id", *carried, "keep_id", "group_size", stays.alias("kept")
    )
