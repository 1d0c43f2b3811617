"""Near-duplicate documents by the Hamming distance of their SimHash fingerprints.

Two fingerprints at most `max_distance` bits apart have a common variant within half that distance of
each. Every fingerprint is therefore compared through the ball of its variants: all that share a variant
meet in one bucket and link to one member of it, so a bucket never turns into all of its pairs.

Only the leading bits of the variants are shuffled. A fingerprint is sent once to each value of these
bits that its ball reaches, and the task there makes the variants that begin with that value.
"""

from __future__ import annotations

from functools import cache
from itertools import combinations
from math import comb

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from skyledger.llm.components import connected_components
from skyledger.session import materialize

#: Fingerprints a task should find at a value of the leading bits, and variants it sorts at once.
_PER_PREFIX, _AT_ONCE = 512, 1 << 21


def simhash(text: str | None, shingle_words: int) -> int:
    """64-bit fingerprint of the text's word shingles, as a signed number; 0 for a text without words.

    Words are split at ASCII white space after lower-casing A-Z. A bit is set if it is set in the XXH64
    value (seed 42) of over half the shingles, repeats included.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined, width = b" ".join(words), min(shingle_words, len(words))
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(lengths + 1) - 1
    starts = (ends - lengths)[: len(words) - width + 1].tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[i:j], 42) for i, j in zip(starts, ends[width - 1 :].tolist())], dtype=np.uint64)
    counts = np.zeros(64, dtype=np.int64)
    for at in range(0, len(hashes), 1 << 16):
        part = hashes[at : at + (1 << 16)].view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view(np.int64)[0])


@cache
def _masks(bits: int, most: int) -> np.ndarray:
    """All values of `bits` bits with at most `most` of them set."""
    chosen = (c for n in range(most + 1) for c in combinations(range(bits), n))
    return np.array([sum(1 << i for i in c) for c in chosen], dtype=np.uint64)


def _ball_links(prints: np.ndarray, spent: np.ndarray, free: int, inner: int, outer: int) -> np.ndarray:
    """Links (print, anchor) between prints that share a variant; `free` low bits are yet to vary.

    `spent` counts the bits in which a print differs from the variants' leading bits. A bucket's anchor
    is its smallest print at most `inner` bits from the variant; the others are at most `outer` away, so
    each is within inner + outer of the anchor.
    """
    if len(prints) < 2:
        return np.empty((0, 2), dtype=np.uint64)
    variants = sum(int(n) * comb(free, k) for s, n in enumerate(np.bincount(spent)) for k in range(outer - s + 1))
    if free > 16 and variants > _AT_ONCE:
        out = []
        for value in range(16):
            part = (prints >> np.uint64(free - 4)) & np.uint64(15)
            now = spent + np.bitwise_count(part ^ np.uint64(value))
            near = now <= outer
            out.append(_ball_links(prints[near], now[near], free - 4, inner, outer))
        return np.unique(np.concatenate(out), axis=0)
    low = prints & np.uint64((1 << free) - 1)
    variants, owners, exact = [], [], []
    for s in range(outer + 1):
        own = np.flatnonzero(spent == s)
        masks = _masks(free, outer - s)
        variants.append((low[own][:, None] ^ masks).ravel())
        owners.append(np.repeat(own, len(masks)))
        exact.append(np.tile(s + np.bitwise_count(masks) <= inner, len(own)))
    variants, owners, exact = map(np.concatenate, (variants, owners, exact))
    order = np.argsort(variants)
    variants = variants[order]
    same = variants[1:] == variants[:-1]
    shared = np.r_[same, False] | np.r_[False, same]
    variants, order = variants[shared], order[shared]
    if not len(variants):
        return np.empty((0, 2), dtype=np.uint64)
    bucket = np.flatnonzero(np.r_[True, variants[1:] != variants[:-1]])
    owners, exact = owners[order], exact[order]
    top = np.uint64(0xFFFFFFFFFFFFFFFF)
    anchor = np.minimum.reduceat(np.where(exact, prints[owners], top), bucket)
    anchor = np.repeat(anchor, np.diff(np.r_[bucket, len(variants)]))
    linked = prints[owners]
    found = (anchor != top) & (anchor != linked)
    found &= np.bitwise_count(linked ^ anchor) <= inner + outer
    return np.unique(np.column_stack([linked[found], anchor[found]]), axis=0)


def _stars(links: np.ndarray) -> np.ndarray:
    """The same components with one link for each node: to the smallest node it is connected with."""
    nodes, ends = np.unique(links, return_inverse=True)
    a, b = ends.reshape(-1, 2).T
    root = np.arange(len(nodes))
    while True:
        low = np.minimum(root[a], root[b])
        new = root.copy()
        np.minimum.at(new, a, low)
        np.minimum.at(new, b, low)
        np.minimum.at(new, root[a], low)
        np.minimum.at(new, root[b], low)
        new = new[new]
        if (new == root).all():
            far = root != np.arange(len(nodes))
            return np.column_stack([nodes[far], nodes[root[far]]])
        root = new


def fingerprint_links(prints: DataFrame, max_distance: int) -> DataFrame:
    """Links (a, b) that connect the distinct fingerprints in column `fingerprint` as all pairs at most
    `max_distance` bits apart would."""
    inner, outer = max_distance // 2, max_distance - max_distance // 2
    bits = min(24, max(6, int(prints.count() // _PER_PREFIX).bit_length()))
    masks = F.explode(F.array(*[F.lit(int(m)) for m in _masks(bits, outer)]))
    sent = prints.select("fingerprint", masks.alias("mask")).select(
        F.shiftrightunsigned("fingerprint", 64 - bits).bitwiseXOR(F.col("mask").cast("long")).alias("prefix"),
        "fingerprint",
        F.bit_count("mask").alias("spent"),
    )

    def link(group: pd.DataFrame) -> pd.DataFrame:
        own = group["fingerprint"].to_numpy().view(np.uint64)
        links = _ball_links(own, group["spent"].to_numpy(), 64 - bits, inner, outer)
        return pd.DataFrame(_stars(links).view(np.int64), columns=["a", "b"])

    return sent.groupBy("prefix").applyInPandas(link, "a long, b long")


def near_duplicates(docs: DataFrame, shingle_words: int, max_distance: int) -> DataFrame:
    """Each document's fingerprint and the smallest doc_id it is linked with, directly or through others.

    Returns one row (doc_id, fingerprint, component_id) for each row of `docs`, fingerprint as a signed
    number. Null and empty texts have fingerprint 0 and link like any other. A null doc_id never names a
    component unless the whole component has no other. Other columns are ignored.
    """
    make = F.pandas_udf(lambda texts: texts.map(lambda t: simhash(t, shingle_words)).astype("int64"), LongType())
    own = materialize(docs.select(docs["doc_id"], make(docs["text"]).alias("fingerprint")))
    distinct = materialize(own.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")))
    roots = connected_components(fingerprint_links(distinct.select("fingerprint"), max_distance))
    rooted = distinct.join(roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").select(
        "fingerprint", "first_id", F.coalesce("root", "fingerprint").alias("root")
    )
    components = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = rooted.join(components, "root").select("fingerprint", "component_id")
    return own.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")


def one_of_each(docs: DataFrame, shingle_words: int, max_distance: int) -> DataFrame:
    """`docs` without the near duplicates of another document: of each group the smallest doc_id stays.

    Rows without a doc_id stay, and rows that repeat a doc_id stay or go together.
    """
    found = near_duplicates(docs, shingle_words, max_distance)
    return docs.join(found.where("doc_id <> component_id").select("doc_id"), "doc_id", "left_anti").select(docs.columns)
