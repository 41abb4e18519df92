"""Whitening, clustering and source mixing against plain numpy and Python on small made-up rows."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import functions as F

from lake_export.llm import centroids, source_mix, spectrum, whitening
from lake_export.llm.vectors import whole_numbers

VECTORS = "vec_id long, embedding array<float>, whitened string, x string"


@pytest.fixture(scope="module")
def points():
    rng = np.random.default_rng(4)
    blobs = rng.normal(size=(5, 6))
    near = [(blobs[i % 5] + 0.3 * rng.normal(size=6)).astype(np.float32).tolist() for i in range(400)]
    return near + [near[0]] * 90  # repeated vectors


@pytest.fixture(scope="module")
def vectors(spark, points):
    """The points, then rows that can't be used: null, null and non-finite entries, another length, none at all."""
    odd = [None, [1.0, None, 0.0, 0.0, 0.0, 0.0], [float("nan")] * 6, [float("inf")] * 6, [1e30] * 6, [1.0, 2.0], []]
    return spark.createDataFrame([(i, x, "clash", "clash") for i, x in enumerate(points + odd)], VECTORS).repartition(5)


@pytest.mark.parametrize("values", [[5, 4, 3, 2, 1], [3, 3, 3, 1, 1], [2, 1, 0, 0, 0], [1 + 1e-9, 1, 1, 0.5, 1e-7], [0] * 5])
def test_eigenpairs(values):
    turn, _ = np.linalg.qr(np.random.default_rng(1).normal(size=(5, 5)))
    v = (turn * np.array(values, dtype=float)) @ turn.T
    v = (v + v.T) / 2
    for shift in (-1, 0.25, 1.5, 2.5):
        assert spectrum.count_positive(v - shift * np.eye(5)) == sum(x > shift for x in values)
    found, axes = spectrum.leading_eigenpairs(v, 4)
    assert len(found) == min(4, sum(x > 0 for x in values))
    assert np.allclose(found, sorted(values, reverse=True)[:len(found)], atol=1e-8)
    assert np.allclose(axes.T @ axes, np.eye(len(found)), atol=1e-12)
    assert np.allclose(v @ axes, axes * found, atol=1e-8)


def test_pivots_of_two():
    assert spectrum.count_positive(np.array([[0.0, 1.0], [1.0, 0.0]])) == 1


def test_whitening(vectors, points):
    model = whitening.fit_whitening(vectors, components=4)
    rows = model.apply(vectors).collect()
    x = np.floor(64 * np.array(points, dtype=float)).astype(int) + 1_000_000
    distinct = np.unique(x, axis=0)
    n, mean = len(distinct), distinct.mean(axis=0)
    values, axes = np.linalg.eigh(np.cov(distinct.T, bias=True))
    plain = (x - mean) @ axes[:, :-5:-1] / np.sqrt(values[:-5:-1])
    assert model.n == n and len(rows) == len(points)
    assert np.allclose(model.explained, values[:-5:-1] / values.sum(), rtol=1e-9) and model.identity_error < 1e-9
    got = {r["vec_id"]: r for r in rows}
    assert np.allclose(np.abs([got[i]["whitened"] for i in range(len(x))]), np.abs(plain), atol=1e-8)
    assert [got[i]["deviation"] for i in range(len(x))] == ((n * x - distinct.sum(axis=0)) ** 2).sum(axis=1).tolist()
    assert rows[0]["x"] == "clash"
    used = np.array([got[i]["whitened"] for i in np.unique(x, axis=0, return_index=True)[1]])
    assert np.allclose(np.cov(used.T, bias=True), np.eye(4), atol=1e-9)


def test_whitening_of_large_entries(spark):
    """Sums that exceed a long stay exact."""
    big = [[float(1 << 19), 0.0], [-float(1 << 19), 1.0], [0.0, 5.0]]
    rows = spark.createDataFrame([(i, x) for i, x in enumerate(big)], "vec_id long, embedding array<double>")
    model = whitening.fit_whitening(rows)
    assert len(model.eigenvalues) == 1  # the other direction holds under a ten-billionth of the variance
    x = [[int(64 * c) for c in v] for v in big]
    sums = [sum(c) for c in zip(*x)]
    assert {r["vec_id"]: r["deviation"] for r in model.apply(rows).collect()} == {
        i: sum((3 * c - s) ** 2 for c, s in zip(v, sums)) for i, v in enumerate(x)}


def test_whitening_without_variance(vectors):
    for few in (vectors.where("vec_id < 0"), vectors.where("vec_id = 0"), vectors.where("vec_id >= 490 and vec_id < 495")):
        model = whitening.fit_whitening(few)
        assert len(model.eigenvalues) == 0
        assert all(r["whitened"] == [] for r in model.apply(few).collect())


def lloyd(x: np.ndarray, c: np.ndarray, rounds: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    distances = lambda: ((x[:, None] - c) ** 2).sum(axis=2)
    for _ in range(rounds):
        nearest = distances().argmin(axis=1)
        c = np.array([x[nearest == k].sum(axis=0) // max(1, (nearest == k).sum()) if (nearest == k).any() else c[k]
                      for k in range(len(c))])
    return distances().argmin(axis=1), distances().min(axis=1), c


@pytest.mark.parametrize("rounds", [0, 1, 6, 40])
def test_clusters(vectors, points, rounds):
    """Among the starts are two equal ones, so one cluster stays empty, and one far from all vectors."""
    x = np.floor(8 * np.array(points, dtype=float)).astype(int)
    starts = [*x[[3, 3, 4, 5, 6]].tolist(), [10_000] * 6]
    rows = vectors.select(F.col("vec_id").alias("id"), whole_numbers(F.col("embedding"), 8).alias("x"), F.lit(1).alias("block"))
    found = centroids.cluster_vectors(rows.where(F.size("x") == 6), starts, rounds)
    nearest, distance, c = lloyd(x, np.array(starts), rounds)
    assert found.centroids == c.tolist()
    got = sorted(tuple(r) for r in found.rows.collect())
    assert got == list(zip(range(len(x)), nearest.tolist(), distance.tolist()))


def test_only_expired_bounds_are_rescanned():
    x = np.array([[0, 0], [1, 0], [100, 0], [40, 0], [51, 0]])
    c = np.array([[0, 0], [100, 0]])
    heaps = centroids._Heaps(None, len(x), 2)
    assert heaps.rescan(x, c, np.zeros(2)).tolist() == [[41, 0, 3], [151, 0, 2]]
    assert heaps.expired(np.array([3.0, 3.0])).tolist() == [4]  # its gap was 51 - 49 = 2


def test_clusters_of_nothing(vectors):
    none = vectors.select(F.col("vec_id").alias("id"), whole_numbers(F.col("embedding"), 8).alias("x")).where("id < 0")
    assert centroids.cluster_vectors(none, []).rows.count() == 0
    assert centroids.cluster_vectors(none, [[1, 2]], 3).rows.count() == 0


DOCS = "doc_id long, text string, source string, copies string, doc string, part string"


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(3)
    rows = [(i, " ".join(["w"] * rng.choice([1, 5, 5, 5, 80, 300])), rng.choice(["a", "b", "b", "b", "b", "é", None]))
            for i in range(600)]
    rows += [(700 + i, "same text again", "hot") for i in range(500)]
    return rows + [(1300, None, "a"), (1301, "", "void"), (None, "one two", "a"), (1302, " \t\n", "b"), (1302, "x\x0by", "b")]


def targets(sizes: dict, weights=(1, 2, 3), most=3) -> dict:
    """Share the total by weight; what exceeds a source's limit is shared again, until nothing does."""
    order = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    full = set()
    while True:
        left = sum(sizes.values()) - sum(most * sizes[s] for s in full)
        sharers = sum(weight[s] for s in sizes if s not in full)
        out = {s: Fraction(most * sizes[s]) if s in full else Fraction(left * weight[s], sharers) for s in sizes}
        over = {s for s in sizes if out[s] > most * sizes[s]}
        if not over:
            return out
        full |= over


def test_source_mix(spark, texts):
    docs = spark.createDataFrame([(*r, "clash", "clash", "clash") for r in texts], DOCS)
    mixed = source_mix.mix_sources(docs.repartition(7))
    rows = mixed.collect()
    assert Counter((r["doc_id"], r["text"], r["source"]) for r in rows) == Counter(texts)
    sizes, taken, largest = defaultdict(int), defaultdict(int), defaultdict(int)
    for r in rows:
        n = len((r["text"] or "").split())
        assert r["size"] == n and 0 <= r["copies"] <= 3 and r["doc"] == r["part"] == "clash"
        sizes[r["source"]] += n
        taken[r["source"]] += n * r["copies"]
        largest[r["source"]] = max(largest[r["source"]], n)
    want = targets(sizes)
    for r in rows:
        assert r["source_size"] == sizes[r["source"]] and r["target"] == pytest.approx(float(want[r["source"]]))
    assert all(abs(taken[s] - want[s]) <= largest[s] for s in sizes)
    assert any(want[s] == 3 * sizes[s] > 0 for s in sizes) and sizes["void"] == 0
    again = source_mix.mix_sources(docs.repartition(2))
    assert Counter((r["doc_id"], r["size"], r["copies"]) for r in again.collect()) == Counter((r["doc_id"], r["size"], r["copies"]) for r in rows)
    assert source_mix.repeat_rows(mixed).count() == sum(r["copies"] for r in rows)


def test_systematic_copies(spark):
    """Of equal documents, each run of neighbours gets its expected copies, give or take one."""
    docs = spark.createDataFrame([(i, "w", "a" if i % 5 else "b") for i in range(1000)], "doc_id long, text string, source string")
    rows = source_mix.mix_sources(docs, weights=(1, 1)).where("source = 'a'").orderBy("doc_id").collect()
    sums = np.cumsum([r["copies"] for r in rows])
    assert np.all(np.abs(sums - np.arange(1, 801) * rows[0]["target"] / 800) < 1)


def test_mix_of_nothing(spark):
    docs = spark.createDataFrame([], DOCS)
    assert source_mix.mix_sources(docs).count() == 0
    assert source_mix.mix_sources(docs.union(spark.createDataFrame([(1, None, None, "", "", "")], DOCS))).first()["copies"] == 0
