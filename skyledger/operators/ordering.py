"""Global numbering without funnelling rows through one partition.

A plain `row_number()` or `dense_rank()` over a window with no partition key moves every row into a
single task. `sequential_ids` range-partitions on the sort key instead, numbers rows inside each
partition, and adds the row count of all earlier partitions. Only one small row per partition passes
through a single task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.session import materialize

_PART = "_seq_part"
_POS = "_seq_pos"


def sequential_ids(
    df: DataFrame,
    range_keys: Sequence[Column],
    order: Sequence[Column],
    id_col: str,
    partitions: int | None = None,
) -> DataFrame:
    """Number rows 1..N without gaps in the order given by `order`.

    `range_keys` must be a prefix of `order`; rows equal on it land in one partition, and `order` must
    tell apart any rows that are not identical, so the numbering is the same on every run.

    The ranged rows, with their partition and position already assigned, are written to the session's
    shared checkpoint folder before the offsets are counted. Offsets and ids then come from
    the same materialized rows. Re-running the range shuffle could draw other range bounds, because
    Spark seeds the sample by RDD id. The written table also spares the upstream plan a rerun if an
    executor is lost.
    """
    # Without a partition count, adaptive execution may merge adjacent small range partitions, which
    # keeps their order; the partition ids are then fixed by the table written below.
    ranged_input = df.repartitionByRange(partitions, *range_keys) if partitions else df.repartitionByRange(*range_keys)
    ranged = materialize(
        ranged_input
        .sortWithinPartitions(*order)
        .withColumn(_PART, F.spark_partition_id())
        .withColumn(_POS, F.monotonically_increasing_id())
    )
    # One row per partition: how many rows come before it. The window sees at most `n` rows.
    sizes = ranged.groupBy(_PART).agg(F.count(F.lit(1)).alias("_seq_n"))
    offsets = sizes.select(
        _PART,
        F.coalesce(
            F.sum("_seq_n").over(Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("_seq_offset"),
    )
    first_pos = F.shiftleft(F.col(_PART).cast("long"), 33)
    return (
        ranged.join(F.broadcast(offsets), _PART)
        .withColumn(id_col, F.col("_seq_offset") + (F.col(_POS) - first_pos) + F.lit(1))
        .drop(_PART, _POS, "_seq_offset")
    )
