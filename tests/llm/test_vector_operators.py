"""Codes, groups and whitening of vectors against plain numpy."""

import hashlib

import numpy as np
import pytest

from pigeon.llm import codebooks, forest, whitening
from pigeon.llm.components import components
from pigeon.llm.vectors import finite, matrix

ROWS = "vec_id long, embedding array<float>, label int, id string, vector int, crowd int"


def table(spark, rows):
    """Rows (id, vector, label) with further columns whose names clash with inner ones."""
    return spark.createDataFrame([(i, v, label, "x", 1, 2) for i, v, label in rows], ROWS)


def odd_rows(width):
    """Vectors that can't be used."""
    nan, inf = float("nan"), float("inf")
    return [(901, None, 1), (902, [nan] * width, None), (903, [inf] + [1.0] * (width - 1), 2), (904, [None] * width, 1)]


def crowded(rng, count, width, copies=0):
    """Random unit vectors, and a crowd of near copies of the first."""
    x = rng.normal(size=(count, width))
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    return np.vstack([x, x[:1] + rng.normal(size=(copies, width)) * 0.1 / np.sqrt(width)]).astype(np.float32)


def test_vectors_become_matrices(spark):
    df = table(spark, [(1, [1.0, 2.0], 0), (2, [3.0], 0), (3, [], 0), *odd_rows(2)])
    rows = df.where(finite("embedding")).orderBy("vec_id").toArrow()["embedding"].combine_chunks()
    assert matrix(rows, 2).tolist() == [[1, 2], [3, 0], [0, 0]]


# --- codes ---

def assigned(parts, entries):
    far = ((parts[:, None, :] - entries[None]) ** 2).sum(axis=2)
    return far.argmin(axis=1), far.min(axis=1)


def brute_codes(x, parts, size, rounds=2):
    cut = np.split(x, parts, axis=1)
    books = [part[:size].copy() for part in cut]
    for _ in range(rounds):
        for part, book in zip(cut, books):
            code, _ = assigned(part, book)
            for k in range(len(book)):
                if (code == k).any():
                    book[k] = part[code == k].sum(axis=0) // (code == k).sum()
    found = [assigned(*pair) for pair in zip(cut, books)]
    codes = ["".join(f"{c:02x}" for c in row) for row in np.stack([c for c, _ in found], axis=1)]
    text = ",".join(str(v) for book in books for v in book.ravel())
    return codes, sum(e for _, e in found), hashlib.sha256(text.encode()).hexdigest()


@pytest.mark.parametrize("count", [3, 40, 700])
def test_codes_equal_an_exhaustive_search(spark, count):
    x = np.random.default_rng(count).normal(size=(count, 32)).astype(np.float32)
    x[count // 2 :: 5] = x[0]
    rows = [(i, v.tolist(), i % 3 or None) for i, v in enumerate(x)]
    found, books = codebooks.compress(spark, table(spark, rows + odd_rows(32)).repartition(5))
    got = sorted(found.collect())
    codes, errors, digest = brute_codes(np.floor(x.astype(float) * 256).astype(int), 16, 64)
    assert [(r["id"], r["label"], r["code"], r["error"]) for r in got] == [(i, i % 3 or None, codes[i], errors[i]) for i in range(count)]
    assert books.digest() == digest


def test_nearest_entries_take_ties_to_the_lower_index_and_try_few():
    rng = np.random.default_rng(1)
    entries = np.repeat(rng.integers(-200, 200, (32, 4)), 2, axis=0)
    parts = rng.integers(-200, 200, (500, 4))
    pivots = codebooks.choose_pivots(entries, 4)
    code, error, tried = codebooks.nearest_entries(parts, codebooks._distances(parts, pivots), entries, pivots)
    want = assigned(parts, entries)
    assert (code == want[0]).all() and (error == want[1]).all() and (code % 2 == 0).all()
    assert tried < 500 * 64 / 3


def test_codes_of_odd_tables(spark, scratch):
    found, books = codebooks.compress(spark, table(spark, odd_rows(4)))
    assert found.count() == 0 and books is None
    repeated = [(1, [1.0, 2.0, 3.0], None), (1, [1.0, 2.0, 3.0], None), (None, [4.0], 5)]
    table(spark, repeated).write.parquet(f"{scratch}/embeddings.parquet")
    rows = codebooks.compressed_embeddings(spark, scratch).collect()
    assert sorted((r["vec_id"] or 0, r["error"], r["label_error"]) for r in rows) == [(0, 0, 0), (1, 0, 0), (1, 0, 0)]
    with pytest.raises(Exception, match="scale the vectors down"):
        codebooks.compress(spark, table(spark, [(1, [1e30] * 16, 0)]))


# --- groups ---

def brute_links(x, cosine):
    unit = x.astype(float) / np.linalg.norm(x.astype(float), axis=1, keepdims=True)
    linked = unit @ unit.T >= cosine
    np.fill_diagonal(linked, False)
    label = np.arange(len(x))
    while True:
        new = np.where(linked, label[None, :], len(x)).min(axis=1, initial=len(x))
        new = np.minimum(label, new)
        if (new == label).all():
            return linked.sum(axis=1), label
        label = new


# Small leaves and blocks make trees deep and cut leaves; the small sample runs out early.
@pytest.mark.parametrize("sizes", [{}, {"leaf": 30, "block": 16}, {"leaf": 30, "block": 16, "sample": 64, "trees": 8}])
def test_groups_equal_all_pairs(spark, sizes):
    rng = np.random.default_rng(4)
    x = np.vstack([crowded(rng, 400, 24, 150), crowded(rng, 100, 24, 6)])
    x = np.vstack([x, x[400:430], x[550:560] * 3])
    rows = [(1000 + i, v.tolist(), 0) for i, v in enumerate(x)]
    found = forest.link_vectors(spark, table(spark, rows + odd_rows(24) + [(905, [0.0] * 24, 0), (906, [], 0)]), **sizes)
    got = {r["id"]: (r["n_links"], r["component_id"]) for r in found.collect()}
    assert all(got.pop(i) == (0, i) for i in range(901, 907))
    links, component = brute_links(x, 0.95)
    assert [got[1000 + i][1] for i in range(len(x))] == [1000 + c for c in component]
    assert all(got[1000 + i][0] <= links[i] for i in range(len(x)))
    assert sum(n for n, _ in got.values()) >= 0.995 * links.sum()


def test_groups_of_odd_tables(spark):
    assert forest.link_vectors(spark, table(spark, [])).count() == 0
    assert [tuple(r) for r in forest.link_vectors(spark, table(spark, odd_rows(3)[:1])).collect()] == [(901, 0, 901)]
    rows = [(1, [1.0, 0.0], 0), (1, [1.0, 0.0], 0), (2, [1e-30], 1), (None, [1.0], 1), (3, [0.0, -1.0], 1)]
    found = forest.link_vectors(spark, table(spark, rows)).collect()
    assert sorted(map(tuple, found)) == [(1, 1, 1), (2, 1, 1), (3, 0, 3)]


def test_components_with_a_hub(spark):
    star = [(7, i) for i in range(100, 400)] + [(i, i + 1) for i in range(500, 520)] + [(399, 3), (600, 600)]
    found = dict(map(tuple, components(spark, spark.createDataFrame(star, "a long, b long")).collect()))
    assert {v for k, v in found.items() if k < 500} == {3} and {v for k, v in found.items() if k >= 500} == {500}
    assert 600 not in found


# --- whitening ---

def test_whitening_equals_a_full_decomposition(spark):
    rng = np.random.default_rng(8)
    x = (rng.normal(size=(300, 12)) @ rng.normal(size=(12, 12))).astype(np.float32)
    x[200:] = x[0]
    rows = [(i, v.tolist(), 0) for i, v in enumerate(x)]
    found, fitted = whitening.whiten(spark, table(spark, rows + odd_rows(12)).repartition(4))
    whole = np.floor(x.astype(float) * 256).astype(np.int64)
    fit = np.unique(whole, axis=0)
    values, vectors = np.linalg.eigh(np.cov(fit.T.astype(float), bias=True))
    assert fitted.rows == len(fit) and fitted.identity_error < 1e-10
    assert np.allclose(fitted.explained, values[::-1][:4] / values.sum(), rtol=1e-12)
    got = {(r["id"], r["component"]): (r["deviation"], r["whitened"]) for r in found.collect()}
    assert len(got) == 4 * len(x)
    for k in range(4):
        want = (whole - fit.mean(axis=0)) @ vectors[:, -1 - k] / np.sqrt(values[-1 - k])
        have = np.array([got[i, k + 1][1] for i in range(len(x))])
        assert min(np.abs(have - want).max(), np.abs(have + want).max()) < 1e-9
        assert [got[i, k + 1][0] for i in range(len(x))] == ((len(fit) * whole - fit.sum(axis=0)) ** 2).sum(axis=1).tolist()


def test_whitening_of_odd_tables(spark, scratch):
    for rows in ([], odd_rows(2), [(1, [1.0, 2.0], 0), (2, [1.0, 2.0], 0)]):
        assert whitening.whiten(spark, table(spark, rows))[0].count() == 0
    # All vectors on one line: one component.
    table(spark, [(None, [float(i), 2.0 * i], 0) for i in range(5)]).write.parquet(f"{scratch}/embeddings.parquet")
    rows = whitening.whitened_embeddings(spark, scratch).collect()
    assert len(rows) == 5 and {(r["component"], r["n"]) for r in rows} == {(1, 5)}
    assert abs(rows[0]["explained"] - 1) < 1e-12 and np.isclose(np.mean([r["whitened"] ** 2 for r in rows]), 1)
