"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.session import materialize


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """Every node that has a link to another one, with the smallest node of its component: (node, root).

    Alternates two steps on links that point from a larger to a smaller node: all larger neighbours of a
    node link to its smallest neighbour, then all smaller ones do. The links end as one star for each
    component, after a number of steps that grows with the logarithm of the number of nodes. Each step is
    an aggregation and a join; no node's neighbours are gathered in one place.
    """
    down = materialize(
        links.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("root")).where("node > root").distinct()
    )
    before = None
    while True:
        state = down.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("node", "root"))).first()
        if state == before or not state[0]:
            return down
        before = state
        both = down.unionByName(down.select(F.col("root").alias("node"), F.col("node").alias("root")))
        lowest = both.groupBy("node").agg(F.min("root").alias("low"))
        larger = (
            both.join(lowest, "node")
            .where("root > node")
            .select(F.col("root").alias("node"), F.least("node", "low").alias("root"))
            .distinct()
        )
        lowest = larger.groupBy("node").agg(F.min("root").alias("low"))
        smaller = larger.join(lowest, "node").select(F.col("root").alias("node"), F.col("low").alias("root"))
        down = materialize(
            smaller.where("node > root").unionByName(lowest.select("node", F.col("low").alias("root"))).distinct()
        )
