"""Shards and slots of a reproducible shuffle that never moves rows to find their place.

Rows get global numbers 0 to n - 1 in an order that depends on their content alone. A keyed Feistel
permutation of these numbers is the shuffle: the permuted number names shard and slot, and anyone who
knows n and the seed can compute where a row number goes.
"""

from __future__ import annotations

from math import isqrt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Rows that are numbered together in one task.
ROWS_PER_BUCKET = 100_000
_ROUNDS, _WALK = 6, 16


def row_numbers(docs: DataFrame, rows: int) -> DataFrame:
    """The rows of `docs`, each as one struct `row`, with a gapless `row_number` from 0, the same on every run and for every partitioning.

    Rows are numbered within buckets of their content's hash; each bucket starts where the one before
    ends. Only rows equal in all columns can trade places.
    """
    buckets = rows // ROWS_PER_BUCKET + 1
    content = F.xxhash64(*docs.columns)
    held = docs.select(F.struct("*").alias("row"), content.alias("content"), F.pmod(content, F.lit(buckets)).alias("bucket"))
    sizes = held.groupBy("bucket").agg(F.count(F.lit(1)).alias("size"))
    before = F.sum("size").over(Window.orderBy("bucket")) - F.col("size")
    within = F.row_number().over(Window.partitionBy("bucket").orderBy("content", "row"))
    return (
        held.withColumn("within", within)
        .join(sizes.select("bucket", before.alias("before")), "bucket")
        .select("row", (F.col("before") + F.col("within") - 1).alias("row_number"))
    )


def permuted(number: Column, rows: int, seed: int) -> Column:
    """Where a permutation of 0 to rows - 1 takes `number`.

    The Feistel network works on pairs from a rectangle that holds `rows` cells and fewer than their
    square root in excess. A number that lands on an excess cell walks on until it is below `rows`.
    """
    left = isqrt(max(rows - 1, 0)) + 1
    right = max(1, -(-rows // left))

    def turn(pair: Column, i: Column) -> Column:
        a, b = pair["a"], pair["b"]
        to_a = (a + F.pmod(F.xxhash64(b, i, F.lit(seed)), F.lit(left))) % left
        to_b = (b + F.pmod(F.xxhash64(a, i, F.lit(seed)), F.lit(right))) % right
        return F.when(i % 2 == 0, F.struct(to_a.alias("a"), b.alias("b"))).otherwise(
            F.struct(a.alias("a"), to_b.alias("b"))
        )

    def network(x: Column) -> Column:
        low = x % right
        pair = F.struct(((x - low) / right).cast("long").alias("a"), low.cast("long").alias("b"))
        turns = F.sequence(F.lit(1), F.lit(_ROUNDS))
        return F.aggregate(turns, pair, turn, lambda p: p["a"] * right + p["b"])

    end = F.aggregate(
        F.sequence(F.lit(1), F.lit(_WALK)),
        network(number),
        lambda x, _: F.when(x < rows, x).otherwise(network(x)),
    )
    return F.when(end < rows, end).otherwise(F.raise_error(F.lit("the walk did not end; choose another seed")))


def shard_rows(docs: DataFrame, shards: int, seed: int) -> DataFrame:
    """`docs` with `shard` (0 to shards - 1) and `slot` (from 0 without gaps in each shard).

    Numbers of rows in two shards differ by one at most. Null values and repeated rows are rows like any
    other. Columns named shard or slot are replaced; an empty table stays empty.
    """
    docs = docs.drop("shard", "slot")
    rows = docs.count()
    place = permuted(F.col("row_number"), rows, seed)
    return row_numbers(docs, rows).withColumn("row_number", place).select(
        "row.*",
        (F.col("row_number") % shards).cast("int").alias("shard"),
        ((F.col("row_number") - F.col("row_number") % shards) / shards).cast("long").alias("slot"),
    )
