"""Whitening and vector codes against plain numpy versions, on made-up vectors."""

from __future__ import annotations

import hashlib

import numpy as np
import pytest

from airtrace.llm import codes, polynomials, whitening

SCHEMA = "vec_id long, embedding array<float>, label int, white string, coded string"


def table(spark, vectors, labels=None):
    labels = labels or [i % 3 for i in range(len(vectors))]
    rows = [(i, None if v is None else [None if x is None else float(x) for x in v], label, "w", "c")
            for i, (v, label) in enumerate(zip(vectors, labels))]
    return spark.createDataFrame(rows, SCHEMA)


def random_vectors(n, width, seed=3):
    return np.random.default_rng(seed).normal(0, 0.2, (n, width)).astype(np.float32)


ODD = [None, [None, 1.0], [float("nan"), 1.0], [1.0, float("inf")]]


@pytest.mark.parametrize("size", [1, 3, 8])
def test_polynomial_matches_integer_roots(size):
    rng = np.random.default_rng(size)
    roots = sorted(rng.integers(0, 6, size).tolist(), reverse=True)
    # An integer change of basis with determinant one keeps the roots.
    turn = np.tril(rng.integers(-2, 3, (size, size)), -1) + np.eye(size, dtype=int)
    back = np.round(np.linalg.inv(turn)).astype(int)
    matrix = turn @ np.diag(roots) @ back
    p = polynomials.primes_below(1 << 31, 2)
    got = polynomials.combined([(q, polynomials.polynomial_mod(matrix, q)) for q in p])
    assert got == [round(c) for c in np.poly(np.array(roots, float))[::-1]]
    found, places = polynomials.largest_roots(got, size)
    assert [r / 2 ** places for r, times in found for _ in range(times)] == [r for r in roots if r]


def test_equal_eigenvalues_have_orthonormal_vectors():
    matrix = [[5, 0, 0], [0, 3, 2], [0, 2, 3]]  # 5 twice, and 1
    pair = np.array(polynomials.null_vectors(matrix, 5, 0, 2))
    assert np.allclose(pair @ pair.T, np.eye(2), atol=1e-15)
    assert np.allclose(np.array(matrix) @ pair.T, 5 * pair.T, atol=1e-14)


def test_whitening_matches_numpy(spark):
    vectors = random_vectors(300, 9)
    vectors[:, 8] = vectors[:, 7]  # one direction without variance
    vectors[5] = vectors[4]
    model = whitening.fit_whitening(table(spark, [*vectors, *ODD]), components=20)
    got = whitening.whiten(table(spark, [*vectors, *ODD]), model).orderBy("vec_id").select("white.*").collect()
    x = np.floor(64 * vectors.astype(float))
    away = x - x.mean(0)
    values, axes = np.linalg.eigh(away.T @ away / len(x))
    values, axes = values[::-1][:8], axes[:, ::-1][:, :8]
    white = np.array([r.whitened for r in got])
    assert white.shape == (300, 8)
    assert np.allclose(np.abs(white), np.abs(away @ axes / np.sqrt(values)), atol=1e-9)
    assert np.allclose(model.explained, values / values.sum(), rtol=1e-9)
    exact = ((len(x) * x - x.sum(0)) ** 2).sum(1)
    assert [int(r.deviation) for r in got] == exact.astype(int).tolist()
    measured = whitening.identity_error(whitening.whiten(table(spark, vectors), model).select("white.*"))
    assert measured < 1e-9


@pytest.mark.parametrize("vectors", [[], ODD, [[1.0, 2.0]], [[1.0, 2.0]] * 3, [[]]])
def test_vectors_without_variance_have_no_components(spark, vectors):
    model = whitening.fit_whitening(table(spark, vectors))
    assert model.roots == []
    got = whitening.whiten(table(spark, vectors), model).select("white.*").collect()
    assert all(r.whitened == [] and r.deviation == 0 for r in got)
    assert len(got) == sum(v not in ODD for v in vectors)


def test_short_vectors_count_as_ended_by_zeros(spark):
    full = [[1.0, 0.0], [2.0, 0.0], [3.0, 5.0]]
    short = [[1.0], [2.0], [3.0, 5.0]]
    models = [whitening.fit_whitening(table(spark, v)) for v in (full, short)]
    assert models[0].scatter == models[1].scatter


@pytest.mark.parametrize("reach,width", [(3, 1), (5, 2), (100, 4)])
def test_tree_finds_the_nearest_entry_of_lowest_index(reach, width):
    rng = np.random.default_rng(reach)
    for n in (1, 2, 9, 64, 200):
        entries = rng.integers(-reach, reach + 1, (n, width))
        queries = rng.integers(-reach - 2, reach + 3, (500, width))
        squares = ((queries[:, None] - entries[None]) ** 2).sum(-1)
        index, best = codes.NearestEntry(entries).search(queries)
        assert (index == squares.argmin(1)).all() and (best == squares.min(1)).all()


def plain_codes(vectors, parts, entries, rounds):
    rows = np.floor(256 * vectors.astype(float)).astype(int).reshape(len(vectors), parts, -1)
    books = rows[:entries].transpose(1, 0, 2).copy()
    for r in range(rounds + 1):
        squares = ((rows[:, :, None] - books[None]) ** 2).sum(-1)
        index = squares.argmin(2)
        for part in range(parts if r < rounds else 0):
            for e in set(index[:, part]):
                books[part, e] = rows[index[:, part] == e, part].sum(0) // (index[:, part] == e).sum()
    return books, index, squares.min(2).sum(1)


@pytest.mark.parametrize("n", [5, 400])
def test_codes_match_a_plain_version(spark, n):
    vectors = random_vectors(n, 12)
    vectors[3] = vectors[1]  # equal entries at the start
    rows = table(spark, [*vectors, *ODD]).repartition(5)
    books = codes.fit_codebooks(rows, parts=4, entries=16)
    want, index, error = plain_codes(vectors, 4, 16, 2)
    assert (books == want).all()
    got = codes.encode(rows, books).orderBy("vec_id").select("coded.*").collect()
    assert [r.code for r in got] == [bytes(i.astype(np.uint8)).hex() for i in index]
    assert [r.error for r in got] == error.tolist()


@pytest.mark.parametrize("vectors", [[], ODD])
def test_nothing_to_encode(spark, vectors):
    rows = table(spark, vectors)
    assert codes.encode(rows, codes.fit_codebooks(rows)).count() == 0


def test_query_sums_errors_over_equal_labels(spark, tmp_path):
    vectors = random_vectors(90, 16)
    labels = [None if i % 3 == 0 else i % 3 for i in range(90)]
    table(spark, vectors, labels).write.parquet(f"{tmp_path}/embeddings.parquet")
    got = codes.run_codes(spark, str(tmp_path)).orderBy("vec_id").collect()
    books, _, error = plain_codes(vectors, 16, 64, 2)
    assert [r.label_error for r in got] == [sum(error[i % 3::3]) for i in range(90)]
    assert {r.codebooks_sha256 for r in got} == {
        hashlib.sha256(",".join(map(str, books.ravel())).encode()).hexdigest()}
