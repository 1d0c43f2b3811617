"""Mixing sources to target weights when a document may belong to several sources.

Documents are summed by membership pattern, the set of sources they belong to. Words flow from patterns
to the sources' targets; a pattern can be taken repeatedly, each further copy at a higher cost, so no text
repeats while unused text could fill the same target. What a pattern must give is then taken from its
documents in a seeded random order.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Callable, Hashable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.session import materialize

#: Parts of a pattern's random order; each is summed and cut on its own.
SLICES = 4096


def word_count(text: Column) -> Column:
    """Number of runs of characters other than ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def capped_shares(sizes: Mapping, weights: Mapping, total: float, most: float) -> dict:
    """Share out `total` by weight, none above `most` times its size; the excess goes to the others."""
    shares, left, rest = {}, total, list(sizes)
    while rest:
        unit = left / sum(weights[s] for s in rest)
        full = [s for s in rest if unit * weights[s] > most * sizes[s]]
        for s in full or rest:
            shares[s] = most * sizes[s] if full else unit * weights[s]
        left -= sum(shares[s] for s in full)
        rest = [s for s in rest if s not in shares]
    return shares


def route(patterns: Sequence[tuple[Sequence[Hashable], int]], targets: Mapping[Hashable, int], copies: int) -> list[int]:
    """Words to take from each pattern (its sources, its words) at the least cost for repeats.

    The k-th copy of a text costs more than the one before it, so all first copies are offered to the
    targets before any second one. A path may move words of another pattern to a different source of
    that pattern to make room, as in any flow problem.
    """
    members: dict[Hashable, list[int]] = {}
    for i, (sources, _) in enumerate(patterns):
        for s in sources:
            members.setdefault(s, []).append(i)
    flow = {(i, s): 0 for i, (sources, _) in enumerate(patterns) for s in sources}
    room, taken = dict(targets), [0] * len(patterns)

    def path_from(start: int) -> list[tuple[int, Hashable]]:
        """Steps (pattern, source) to a source with room: each step's pattern gives to its source, which
        the next step's pattern leaves."""
        came, queue, seen = {}, deque([start]), {start}
        while queue:
            i = queue.popleft()
            for s in patterns[i][0]:
                if s in came:
                    continue
                came[s] = i
                if room.get(s, 0) > 0:
                    path = [(i, s)]
                    while path[-1][0] != start:
                        left = entered[path[-1][0]]
                        path.append((came[left], left))
                    return path[::-1]
                for j in members[s]:
                    if flow[j, s] > 0 and j not in seen:
                        seen.add(j)
                        entered[j] = s
                        queue.append(j)
        return []

    for _ in range(copies):
        for i, (_, words) in enumerate(patterns):
            offered = words
            while offered:
                entered: dict[int, Hashable] = {}
                path = path_from(i)
                if not path:
                    break
                moved = min([offered, room[path[-1][1]], *(flow[j, s] for (_, s), (j, _) in zip(path, path[1:]))])
                for (j, s), after in zip(path, [*path[1:], None]):
                    flow[j, s] += moved
                    if after:
                        flow[after[0], s] -= moved
                room[path[-1][1]] -= moved
                offered -= moved
                taken[i] += moved
    return taken


def mix(
    docs: DataFrame,
    size: Column,
    sources: Column,
    targets: Callable[[dict], Mapping],
    copies: int,
    seed: int,
) -> tuple[DataFrame, dict, dict]:
    """`docs` with `copies`, how often the mix takes each document; also each source's size and target.

    `size` is a document's words and `sources` the array of its sources, in which null is a source too.
    `targets` turns the sources' sizes into their targets. Documents without a source are not taken. The
    driver sees one row for each membership pattern, never documents. Reruns give the same copies; rows
    equal in all columns may trade theirs. A column named copies is replaced.
    """
    docs = docs.drop("copies")
    content = F.xxhash64(F.lit(seed), *docs.columns)
    held = docs.select(
        F.struct("*").alias("row"),
        size.alias("size"),
        F.array_sort(F.array_distinct(sources)).alias("members"),
        content.alias("content"),
    ).withColumns({"pattern": F.to_json(F.struct("members")), "slice": F.pmod("content", F.lit(SLICES))})
    parts = materialize(
        held.groupBy("pattern", "slice").agg(F.sum("size").alias("words"), F.any_value("members").alias("members"))
    )
    patterns = parts.groupBy("pattern").agg(F.sum("words").alias("words"), F.any_value("members").alias("members"))
    found = sorted(patterns.collect(), key=lambda r: r["pattern"])
    sizes: dict = {}
    for r in found:
        for s in r["members"] or ():
            sizes[s] = sizes.get(s, 0) + r["words"]
    wanted = dict(targets(sizes))
    taken = route([(r["members"] or (), r["words"]) for r in found], {s: round(t) for s, t in wanted.items()}, copies)
    plan = docs.sparkSession.createDataFrame(
        [(r["pattern"], *(divmod(t, r["words"]) if r["words"] else (0, 0))) for r, t in zip(found, taken)],
        "pattern string, whole long, rest long",
    )
    running = Window.partitionBy("pattern").orderBy("slice")
    cuts = parts.join(F.broadcast(plan), "pattern").select(
        "pattern", "slice", "whole", "rest", (F.sum("words").over(running) - F.col("words")).alias("before")
    )
    ordered = Window.partitionBy("pattern", "slice").orderBy("content", "row").rowsBetween(Window.unboundedPreceding, 0)
    reached = F.col("before") + F.col("running") - F.col("size") / 2
    out = (
        held.drop("members")
        .withColumn("running", F.sum("size").over(ordered))
        .join(cuts, ["pattern", "slice"])
        .select("row.*", (F.col("whole") + (reached < F.col("rest")).cast("long")).alias("copies"))
    )
    return out, sizes, wanted


def repeating_weights(weights: Sequence[float], share: float, most: float) -> Callable[[dict], dict]:
    """Targets for `mix`: sources in code-point order, null last, weigh as `weights` says, over and over.

    Together they get `share` times all words, and none more than `most` times its own.
    """

    def targets(sizes: dict) -> dict:
        order = sorted(sizes, key=lambda s: (s is None, s or ""))
        weighed = {s: weights[i % len(weights)] for i, s in enumerate(order)}
        return capped_shares({s: sizes[s] for s in order}, weighed, share * sum(sizes.values()), most)

    return targets


def mixed_documents(docs: DataFrame, weights: Sequence[float], share: float, most: int, seed: int) -> DataFrame:
    """The documents the mix takes, each as often as it is taken, for documents with one `source` each.

    Documents that the mix leaves out go. Documents without words count as any other in the random order.
    """
    columns = docs.columns
    taken, _, _ = mix(
        docs, word_count(F.col("text")), F.array("source"), repeating_weights(weights, share, most), most, seed
    )
    return taken.withColumn("copies", F.explode(F.array_repeat(F.lit(0), F.col("copies").cast("int")))).select(columns)
