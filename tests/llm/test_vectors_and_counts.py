"""Whitening, hard negatives and token counts against plain computations over small tables with odd rows.

All vectors and texts here are made up for the tests.
"""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from skyledger.llm import hard_negatives as mining
from skyledger.llm import jobs, token_counts
from skyledger.llm.vectors import exact_product
from skyledger.llm.whitening import eigen, whiten

SCHEMA = "vec_id long, embedding array<float>, label int, n int, at string, component string, score string"


def embeddings(seed: int, n: int, width: int = 5) -> list[tuple]:
    """Vectors around two centres, some repeated, and rows that can't be used."""
    rng = np.random.default_rng(seed)
    vectors = rng.normal(size=(n, width)) * np.arange(1, width + 1) / 8 + rng.integers(0, 2, size=(n, 1)) * 0.3
    vectors[n // 2 : n // 2 + 9] = vectors[0]
    rows = [(i, [float(x) for x in v], int(rng.integers(0, 3)), None, "a", "b", "c") for i, v in enumerate(vectors.astype(np.float32))]
    odd = [None, [None] * width, [float("nan")] * width, [float("inf"), *[0.0] * (width - 1)]]
    return rows + [(n + i, v, 1, 1, None, None, None) for i, v in enumerate(odd)] + [(n + 9, rows[3][1], None, 1, "", "", "")]


def stored(spark, tmp_path, rows):
    spark.createDataFrame(rows, SCHEMA).repartition(3).write.parquet(str(tmp_path / "embeddings.parquet"))
    return str(tmp_path)


def test_whitened_embeddings_match_a_plain_computation(spark, tmp_path):
    rows = embeddings(1, 300)
    found = jobs.whitened_embeddings(spark, stored(spark, tmp_path, [*rows, rows[0]])).toPandas()
    used = [r for r in [*rows, rows[0]] if r[1] and None not in r[1] and np.isfinite(r[1]).all()]
    x = np.floor(64 * np.array([r[1] for r in used], dtype=np.float64)).astype(np.int64) + 1_000_000
    n, sums = len(x), x.sum(axis=0)
    assert len(found) == n * 5 and set(found["n"]) == {n} and set(found["component"]) == {1, 2, 3, 4, 5}
    deviations = sorted(((n * x - sums) ** 2).sum(axis=1))
    assert sorted(found[found["component"] == 1]["deviation"]) == deviations
    variances, axes = np.linalg.eigh(np.cov(x.T, bias=True))
    table = found[found["vec_id"] != 0].pivot(index="vec_id", columns="component", values="whitened")
    first = {r[0]: v for r, v in zip(used, x)}
    plain = (np.array([first[i] for i in table.index]) - sums / n) @ axes[:, ::-1] / np.sqrt(variances[::-1])
    assert np.allclose(np.abs(table.to_numpy()), np.abs(plain), atol=1e-8)
    assert np.allclose(found["explained"][:5], variances[::-1] / variances.sum())
    assert found["identity_error"].max() < 1e-10


def test_whitening_of_flat_few_and_no_vectors(spark):
    flat = spark.createDataFrame([(i, [7, i % 3, 2]) for i in range(30)], "vec_id long, vector array<long>")
    found = whiten(flat, 2).toPandas()
    assert found["whitened"].isna().tolist() == [False, True] * 30 and found["explained"][:2].tolist() == [1.0, 0.0]
    same = whiten(flat.select("vec_id", F.array(F.lit(1).cast("long")).alias("vector")), 4).collect()
    assert {(r.whitened, r.deviation, r.component) for r in same} == {(None, 0, 1)}
    assert whiten(flat.where("vec_id < 0"), 2).count() == 0
    with pytest.raises(ValueError):
        whiten(flat.withColumn("vector", F.slice("vector", 1, F.col("vec_id").cast("int") % 2 + 1)), 2)


def test_eigenvectors_of_close_eigenvalues():
    rng = np.random.default_rng(3)
    spectra = [np.linspace(1, 50, 40), np.r_[np.full(9, 3.0), 3 + 1e-9 * np.arange(9), 5, 8], np.ones(8), np.zeros(4), np.r_[1e-9, 1, 1e6, 1e6 + 1e-3]]
    for values in spectra:
        basis = np.linalg.qr(rng.normal(size=(len(values), len(values))))[0]
        matrix = (basis * values) @ basis.T
        matrix = (matrix + matrix.T) / 2
        found, axes = eigen(matrix)
        size = values.max() or 1
        assert np.allclose(found, np.sort(values)[::-1], atol=1e-13 * size, rtol=0)
        assert np.allclose(axes.T @ axes, np.eye(len(values)), atol=1e-12)
        assert np.allclose(matrix @ axes, axes * found, atol=1e-13 * size, rtol=0)


def test_products_stay_exact_beyond_floating_point():
    a = np.array([[2**30 + 1, 1]])
    assert exact_product(a, a.T).item() == (2**30 + 1) ** 2 + 1
    assert exact_product(a % 1000, a.T % 1000).dtype == np.int64


def plain_negatives(rows: list[tuple], every: int) -> set[tuple]:
    """Anchors one after another, each with all rows sorted by score."""
    rows = [(i, y, np.floor(256 * np.array(v, dtype=np.float64)).astype(np.int64)) for i, v, y, *_ in rows if y is not None and v and None not in v and np.isfinite(v).all()]
    rows, found = [(i, (y + 1) % 10 if i % 7 == 0 else y, v) for i, y, v in rows], set()
    for anchor, label, vector in rows:
        if anchor % every == 0:
            near = sorted((-int(v @ vector), i, y) for i, y, v in rows)
            for score, positive, _ in [r for r in near if r[2] == label and r[1] != anchor][:5]:
                inside = [r for r in near if r[2] != label and 50 * -score <= 100 * -r[0] <= 95 * -score][:3]
                found |= {(anchor, positive, k, r[1], -score, -r[0]) for k, r in enumerate(inside, 1)}
    return found


def test_hard_negatives_match_a_plain_search(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(mining, "ROWS", 60)
    monkeypatch.setattr(mining, "ANCHORS", 3)
    monkeypatch.setattr(mining, "AT_ONCE", 2)
    rows = embeddings(2, 400)
    found = jobs.embedding_hard_negatives(spark, stored(spark, tmp_path, [*rows, *rows[:60]]))
    want = plain_negatives(rows, 50)
    assert {tuple(r) for r in found.collect()} == want and found.count() == len(want) > 50


def test_hard_negatives_without_candidates(spark):
    one = spark.createDataFrame([(0, 1, [3, 4])], "vec_id long, label int, vector array<long>")
    for rows in (one, one.limit(0), one.unionByName(one.withColumn("vec_id", F.lit(None))), one.withColumn("label", F.lit(None).cast("int"))):
        assert mining.hard_negatives(rows, F.col("vec_id") == 0, 5, 3, (50, 95)).count() == 0


def test_token_counts_match_the_library(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(token_counts, "REMEMBERED_WORDS", 50)
    rng = random.Random(4)
    pieces = ["the", " the", "'s", "'LL", "  ", "\n\n ", "\t", " 12", "½", "été", "喜欢", " 😀", "‍", "\x85", " ", "  ", "<|endoftext|>", "<|endof", "zyxqv", " Zyxqv", "՘", "\U0003fc3f", "_-_", "\x1c"]
    texts = [None, "", " ", "\n", "a" * 50_000, "x y " * 20_000, *["".join(rng.choices(pieces, k=rng.randint(1, 40))) for _ in range(400)]]
    rows = [(i % 300, t, "n") for i, t in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id long, text string, n_tokens string").write.parquet(str(tmp_path / "documents.parquet"))
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    counts = [len(tokenizer.encode(t or "", add_special_tokens=False)) for t in texts]
    want = sorted((i, len((t or "").encode()), n, n > 512) for (i, t, _), n in zip(rows, counts))
    assert sorted(tuple(r) for r in jobs.document_token_counts(spark, str(tmp_path)).collect()) == want
    with pytest.raises(ValueError):
        token_counts.token_count(F.col("text"), os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
