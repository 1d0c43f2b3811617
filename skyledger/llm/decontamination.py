"""Documents that contain passages of a benchmark, a few substituted words included.

Spaced seeds hash some of the words in a short span and ignore the others, so a seed still matches when an
ignored word was replaced. Seeds of the documents meet those of the benchmark in a join, and the words
around each meeting are compared in place.

The documents make far more seeds than the benchmark, and nearly all match nothing. A bit table of fixed
size that holds the benchmark's seeds sorts them out before the join, however large the benchmark is.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.llm.words import hashed_words, n_grams
from skyledger.session import materialize

#: Word positions that each seed looks at. Together they meet every stretch of 13 words with up to 2
#: substitutions, of 15 with up to 3 and of 20 with up to 4.
MASKS = ((0, 1, 2, 3, 4), (0, 1, 3, 4, 5))
#: Two substitutions in 10 or 11 words can miss both, but leave three adjoining words.
_ADJOINING, _ADJOINING_SIZES = (0, 1, 2), (10, 11)
_BITS = 24
_SPAN = max(m[-1] for m in MASKS) + 1


def _masks(length: int, shortest: int) -> tuple[tuple[int, ...], ...]:
    """Masks for an item of so many words; one below `shortest` has a single seed of all its words."""
    if length < shortest:
        return (tuple(range(length)),) if length else ()
    return (*MASKS, _ADJOINING) if length in _ADJOINING_SIZES else MASKS


def _seeds(words: np.ndarray, masks: tuple[tuple[int, ...], ...]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First and last word and hash of every seed."""
    hashes = [np.empty(0, np.uint64), *(n_grams(words, m) for m in masks)]
    first = np.concatenate([np.arange(len(h)) for h in hashes])
    return first, first + np.repeat([0, *(m[-1] for m in masks)], [len(h) for h in hashes]), np.concatenate(hashes)


def _around(words: np.ndarray, at: np.ndarray, reach: int) -> np.ndarray:
    """Words from `reach` before each position to `reach` past its seed; 0 beyond either end."""
    padded = np.zeros(len(words) + 2 * reach + _SPAN, dtype=np.int64)
    padded[reach : reach + len(words)] = words.view(np.int64)
    return np.lib.stride_tricks.sliding_window_view(padded, 2 * reach + _SPAN)[at]


def _bit_places(seeds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    low = np.uint64((1 << _BITS) - 1)
    return (seeds & low).astype(np.int64), (seeds >> np.uint64(64 - _BITS)).astype(np.int64)


def _seed_table(
    docs: DataFrame,
    id_col: str,
    reach: int,
    masks_of: Callable[[int], tuple[tuple[int, ...], ...]],
    only: np.ndarray | None,
    prefix: str,
) -> DataFrame:
    """Seeds of whole texts with the words around them.

    `masks_of` gives the masks for a text's number of words; `only`: bits that a seed's places must have.
    """

    def make(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        table = None if only is None else np.unpackbits(only).view(bool)
        for batch in batches:
            for key, text in zip(batch["key"], batch["text"]):
                _, _, words = hashed_words(text)
                at, last, seeds = _seeds(words, masks_of(len(words)))
                if table is not None:
                    a, b = _bit_places(seeds)
                    hit = table[a] & table[b]
                    at, last, seeds = at[hit], last[hit], seeds[hit]
                if len(at):
                    yield pd.DataFrame(
                        {
                            "seed": seeds.view(np.int64),
                            "key": key,
                            "at": at,
                            "last": last,
                            "length": len(words),
                            "near": list(_around(words, at, reach)),
                        }
                    )

    named = f"seed long, {prefix}_key long, {prefix}_at long, {prefix}_last long, {prefix}_length long, {prefix}_near array<long>"
    made = docs.select(docs[id_col].cast("long").alias("key"), "text").where("key is not null").mapInPandas(
        make, "seed long, key long, at long, last long, length long, near array<long>"
    )
    return made.toDF(*[c.split()[0] for c in named.split(", ")])


def _bit_table(seeds: DataFrame) -> np.ndarray:
    """The places of all seeds as a packed table of 2^24 bits, whatever their number."""
    mask = (1 << _BITS) - 1
    places = F.explode(F.array(F.col("seed").bitwiseAND(mask), F.shiftrightunsigned("seed", 64 - _BITS)))
    found = (
        seeds.select(places.alias("place"))
        .groupBy(F.shiftright("place", 5).alias("cell"))
        .agg(F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), (F.col("place") % 32).cast("int"))).alias("bits"))
        .toPandas()
    )
    cells = np.zeros((1 << _BITS) // 32, dtype="<u4")
    cells[found["cell"].to_numpy(dtype=np.int64)] = found["bits"].to_numpy(dtype=np.int64)
    return np.packbits(np.unpackbits(cells.view(np.uint8), bitorder="little"))


def benchmark_overlaps(
    docs: DataFrame, benchmark: DataFrame, stretch: int = 20, similarity: float = 0.8, shortest: int = 8
) -> DataFrame:
    """Where documents (doc_id, text) repeat items of the benchmark (item_id, text).

    A document repeats an item if, word by word without gaps, `similarity` of some `stretch` words of the
    item agree, or of the whole item if it is shorter. Case, punctuation and white space don't count. Items
    of fewer than `shortest` words must occur word for word.

    Returns one row (doc_id, item_id, first_word, last_word) for each document and item that overlap, with
    the outermost words found. Rows without an id are left out; null and empty texts overlap with nothing;
    repeated rows add nothing. Other columns are ignored.
    """
    items = materialize(_seed_table(benchmark, "item_id", stretch, lambda n: _masks(n, shortest), None, "item").distinct())
    bits = _bit_table(items)
    # Documents make the seeds of short items only if there are such items.
    short = items.where(F.col("item_length") <= max(shortest, *_ADJOINING_SIZES)).select("item_length").distinct().collect()
    masks = tuple(dict.fromkeys([*MASKS, *(m for r in short for m in _masks(r.item_length, shortest))]))
    hits = _seed_table(docs, "doc_id", stretch, lambda n: masks, bits, "doc").drop("doc_length")

    def agree(doc: pd.Series, item: pd.Series, length: pd.Series) -> pd.Series:
        """Whether enough words agree in some stretch that holds the seed."""
        out = []
        for a, b, n in zip(doc, item, length):
            width = min(int(n), stretch)
            same = np.r_[0, np.cumsum((a == b) & (b != 0))]
            out.append(bool((same[width:] - same[:-width]).max() >= similarity * width))
        return pd.Series(out, dtype=bool)

    return (
        hits.join(items, "seed")
        .where(F.pandas_udf(agree, "boolean")("doc_near", "item_near", "item_length"))
        .groupBy(F.col("doc_key").alias("doc_id"), F.col("item_key").alias("item_id"))
        .agg(F.min("doc_at").alias("first_word"), F.max("doc_last").alias("last_word"))
    )


def without_benchmark(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """`docs` without those that repeat a benchmark item; rows without a doc_id stay."""
    found = benchmark_overlaps(docs, benchmark).select("doc_id").distinct()
    return docs.join(found, "doc_id", "left_anti").select(docs.columns)
