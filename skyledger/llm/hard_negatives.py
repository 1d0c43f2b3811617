"""Hard negatives: rows of another label that are nearly as close to an anchor as its positives.

Each positive sets a window of scores in which its negatives lie. The windows of one anchor overlap, but their
upper limits cut the scores into slots that don't. Every task keeps the best few rows of each slot, and so does
the merge of all tasks' results. A window's negatives are then the best of its own slot and those below.

Anchors and rows meet in cells of bounded size, each a block of anchors and a block of rows. No task holds more
than one cell, and nothing is broadcast.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.llm.vectors import exact_product, matrix
from skyledger.session import materialize

#: Anchors and rows in a cell, on average, and anchors that are scored at once.
ANCHORS, ROWS, AT_ONCE = 16_384, 4096, 256
_FOUND = "anchor_id long, slot int, score long, vec_id long"


def _column(table: pa.Table, name: str) -> np.ndarray:
    return table[name].to_numpy()


def _best(group: np.ndarray, score: np.ndarray, vec_id: np.ndarray, k: int) -> np.ndarray:
    """Places of the k highest scores of each group, ties by smaller vec_id."""
    order = np.lexsort((vec_id, -score, group))
    at = np.arange(len(order))
    first = np.r_[True, np.diff(group[order]) != 0][: len(order)]
    return order[at - np.maximum.accumulate(np.where(first, at, 0)) < k]


def _positive_slots(k: int) -> Callable:
    def slots(anchors: pa.Table, rows: pa.Table, scores: np.ndarray) -> np.ndarray:
        """1 for the k closest rows of the anchor's label and those as close as the last of them, else 0."""
        same = _column(anchors, "label")[:, None] == _column(rows, "label")
        same &= _column(anchors, "vec_id")[:, None] != _column(rows, "vec_id")
        if scores.shape[1] > k:
            least = np.iinfo(np.int64).min
            same &= scores >= np.partition(np.where(same, scores, least), -k, axis=1)[:, [-k]]
        return same.astype(np.int64)

    return slots


def _negative_slots(anchors: pa.Table, rows: pa.Table, scores: np.ndarray) -> np.ndarray:
    """How many windows' upper limits the score of a row of another label doesn't exceed; 0 below all windows."""
    other = _column(anchors, "label")[:, None] != _column(rows, "label")
    other &= scores >= _column(anchors, "lowest")[:, None]
    slot = np.zeros(scores.shape, dtype=np.int64)
    limits = anchors["highest"].to_pylist()
    for place in range(max(map(len, limits), default=0)):
        limit = np.array([own[place] if place < len(own) else np.iinfo(np.int64).min for own in limits])
        slot += scores <= limit[:, None]
    return slot * other


def _best_in_cells(anchors: DataFrame, rows: DataFrame, blocks: tuple[int, int], slots: Callable, k: int) -> DataFrame:
    """For each anchor and slot the k closest rows: those of each cell first, then those of all cells."""

    def score(cell_anchors: pa.Table, cell_rows: pa.Table) -> pa.Table:
        found = [(np.zeros(0, dtype=np.int64),) * 4]
        if len(cell_anchors) and len(cell_rows):
            vectors, vec_id = matrix(cell_rows["vector"]).T, _column(cell_rows, "vec_id")
            for first in range(0, len(cell_anchors), AT_ONCE):
                some = cell_anchors.slice(first, AT_ONCE)
                scores = exact_product(matrix(some["vector"]), vectors)
                slot = slots(some, cell_rows, scores)
                anchor, row = np.nonzero(slot)
                slot, score = slot[anchor, row], scores[anchor, row]
                kept = _best(anchor * (slot.max(initial=0) + 1) + slot, score, vec_id[row], k)
                found.append((_column(some, "vec_id")[anchor[kept]], slot[kept], score[kept], vec_id[row[kept]]))
        anchor_id, slot, score, vec_id = map(np.concatenate, zip(*found))
        return pa.table({"anchor_id": anchor_id, "slot": slot.astype(np.int32), "score": score, "vec_id": vec_id})

    def block(side: int) -> Column:
        return F.pmod(F.xxhash64("vec_id"), F.lit(blocks[side])).cast("int")

    def every(side: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(blocks[side] - 1)))

    cell = ["anchor_block", "row_block"]
    left = anchors.select("*", block(0).alias("anchor_block"), every(1).alias("row_block")).groupBy(*cell)
    right = rows.select("*", block(1).alias("row_block"), every(0).alias("anchor_block")).groupBy(*cell)
    place = F.row_number().over(Window.partitionBy("anchor_id", "slot").orderBy(F.desc("score"), "vec_id"))
    return left.cogroup(right).applyInArrow(score, _FOUND).withColumn("place", place).where(F.col("place") <= k)


def hard_negatives(
    vectors: DataFrame, is_anchor: Column, positives: int, negatives: int, percent: tuple[int, int]
) -> DataFrame:
    """Hard negatives of every anchor among all rows of `vectors` (vec_id, label, vector: array of whole numbers).

    A row's score is its inner product with the anchor; higher scores come first, ties by smaller vec_id. An
    anchor's positives are its first `positives` other rows of the same label. For each of them the first
    `negatives` rows of another label are returned whose score lies between the two `percent` of the positive's:
    (anchor_id, positive_id, rank from 1, negative_id, positive_score, negative_score).

    Rows with a null in vec_id, label or vector take no part. Of rows that repeat a vec_id, the one with the least
    label and vector counts. An anchor without positives, and a positive without negatives, give no rows; so does
    a positive with a negative score, whose window is empty. Vectors must be of one length.
    """
    least = F.min(F.struct("label", "vector")).alias("row")
    given = vectors.where("vec_id is not null and label is not null and vector is not null")
    rows = given.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"), "vector")
    rows = rows.groupBy("vec_id").agg(least).select("vec_id", "row.*", is_anchor.alias("is_anchor"))
    rows = materialize(rows)
    # Renaming tells Spark the two sides apart when they meet.
    anchors, rows_of = rows.where("is_anchor").drop("is_anchor"), rows.drop("is_anchor").toDF("vec_id", "label", "vector")
    sizes = rows.agg(F.count_if("is_anchor"), F.count("*")).first()
    blocks = tuple(-(-max(1, n) // most) for n, most in zip(sizes, (ANCHORS, ROWS)))

    closest = _best_in_cells(anchors, rows_of, blocks, _positive_slots(positives), positives)
    low, high = (F.lit(p) * F.col("score") for p in percent)
    windows = materialize(
        closest.where("score >= 0").select(
            "anchor_id",
            F.col("vec_id").alias("positive_id"),
            F.col("score").alias("positive_score"),
            F.ceil(low / 100).cast("long").alias("lowest"),
            F.floor(high / 100).cast("long").alias("highest"),
        )
    )
    limits = windows.groupBy(F.col("anchor_id").alias("vec_id")).agg(
        F.min("lowest").alias("lowest"), F.collect_list("highest").alias("highest")
    )
    near = _best_in_cells(anchors.join(limits, "vec_id"), rows_of, blocks, _negative_slots, negatives)
    merged = near.groupBy("anchor_id").agg(
        F.sort_array(F.collect_list(F.struct((-F.col("score")).alias("order"), F.col("vec_id").alias("id")))).alias("near")
    )
    inside = F.slice(F.filter("near", lambda r: -r["order"] <= F.col("highest")), 1, negatives)
    chosen = F.filter(inside, lambda r: -r["order"] >= F.col("lowest"))
    return (
        windows.join(merged, "anchor_id")
        .select("anchor_id", "positive_id", "positive_score", F.posexplode(chosen).alias("at", "negative"))
        .select(
            "anchor_id",
            "positive_id",
            (F.col("at") + 1).alias("rank"),
            F.col("negative.id").alias("negative_id"),
            "positive_score",
            (-F.col("negative.order")).alias("negative_score"),
        )
    )
