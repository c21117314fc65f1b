"""Vector codes against a plain run of Lloyd's rounds, and nearest neighbours against all comparisons."""

import numpy as np
import pytest

from loadlens.llm.nearest_vectors import MeansTree, nearest_vectors, unit
from loadlens.llm.vector_codes import compressed_vectors, reassigned

VECTORS = "vec_id long, embedding array<float>, label int, code string, score string"
ODD = [None, [], [1.0, None, 0.0], [float("nan")] * 16, [float("inf")] + [0.0] * 15]


def _rows(vectors, odd=()):
    return [(i, None if v is None else [x if x is None else float(x) for x in v], i % 3 or None, "own", "own")
            for i, v in enumerate([*vectors, *odd])]


@pytest.fixture(scope="module")
def vectors():
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(12, 16))
    rows = (centres[rng.integers(0, 12, 700)] + 0.4 * rng.normal(size=(700, 16))).astype(np.float32)
    rows[50:200] = rows[7]  # copies
    rows[300:310] *= -1000
    return rows


def _plain_codes(vectors, parts, entries, rounds):
    numbers = np.floor(4096 * vectors.astype(np.float64)).astype(np.int64).reshape(len(vectors), parts, -1)
    books = numbers[:entries].swapaxes(0, 1).copy()
    for turn in range(rounds + 1):
        far = ((numbers[:, :, None] - books[None]) ** 2).sum(axis=-1)
        code = far.argmin(axis=2)
        if turn < rounds:
            for p, e in np.ndindex(books.shape[:2]):
                if (code[:, p] == e).any():
                    books[p, e] = numbers[code[:, p] == e, p].sum(axis=0) // (code[:, p] == e).sum()
    return code, far.min(axis=2).sum(axis=1), books


def test_codes_match_plain_rounds(spark, vectors):
    table = spark.createDataFrame(_rows(vectors, ODD[2:]), VECTORS).repartition(3)
    coded, books = compressed_vectors(table.where("vec_id != 700"), parts=4, rounds=5)
    code, error, expected = _plain_codes(vectors, 4, 16, 5)
    assert (books == expected).all()
    assert {r["vec_id"]: (bytes(r["code"]), r["error"]) for r in coded.collect()} == {
        i: (bytes(c.astype(np.uint8)), int(e)) for i, (c, e) in enumerate(zip(code, error))}


def test_settled_parts_keep_the_lower_of_equal_entries():
    parts, entries = np.array([[0], [10], [4]]), np.array([[2], [-2], [10], [6]])
    code, distance = reassigned(parts, np.zeros(3, int), np.zeros(3, int), entries, np.ones(4, bool))
    assert code.tolist() == [0, 2, 0] and distance.tolist() == [4, 0, 4]
    entries[0], moved = 6, np.array([True, False, False, False])
    assert reassigned(parts, code, distance, entries, moved)[0].tolist() == [1, 2, 0]


def test_few_short_and_odd_vectors(spark):
    rows = spark.createDataFrame(_rows([[1, 2, 3], [1, 2, 3], [1]], ODD), VECTORS)
    coded, books = compressed_vectors(rows, parts=2)
    assert books.shape == (2, 4, 2)  # the empty vector counts as zeros
    assert {r["vec_id"]: r["error"] for r in coded.collect()} == {0: 0, 1: 0, 2: 0, 4: 0}
    coded, books = compressed_vectors(rows.where("false"))
    assert coded.collect() == [] and books.size == 0


def _plain_neighbours(vectors, queries, k):
    near = unit(vectors[queries].astype(float)) @ unit(vectors.astype(float)).T
    near[np.arange(len(queries)), queries] = -2
    near = near.round(12)
    return {q: np.lexsort((np.arange(len(vectors)), -row))[:k].tolist() for q, row in zip(queries, near)}


def test_neighbours_match_all_comparisons(spark, vectors):
    table = spark.createDataFrame(_rows(vectors, [*ODD, [0.0] * 16]), VECTORS).repartition(3)
    found = nearest_vectors(table, table.where("vec_id % 20 = 0"), recall=1.0, calibration=1000, leaf_rows=20, part_rows=50)
    lists = {}
    for row in found.orderBy("query_id", "rank").collect():
        lists.setdefault(row["query_id"], []).append(row["vec_id"])
        a, b = (vectors[row[c]].astype(float) for c in ("query_id", "vec_id"))
        assert row["score"] == pytest.approx(a @ b / np.linalg.norm(a) / np.linalg.norm(b), abs=1e-12)
    assert lists == _plain_neighbours(vectors, np.arange(0, 700, 20), 5)


def test_calibrated_visits_reach_the_recall(spark):
    rows = np.random.default_rng(8).normal(size=(3000, 24)).astype(np.float32)
    table = spark.createDataFrame(_rows(rows), VECTORS)
    found = nearest_vectors(table, table.where("vec_id % 10 = 0"), leaf_rows=40).collect()
    expected = {(q, v) for q, own in _plain_neighbours(rows, np.arange(0, 3000, 10), 5).items() for v in own}
    assert len(found) == len(expected)
    assert len(expected & {(r["query_id"], r["vec_id"]) for r in found}) >= 0.9 * len(expected)


def test_few_or_no_neighbours(spark):
    rows = spark.createDataFrame(_rows([[1, 0], [1, 1], [0]]), VECTORS)
    assert [tuple(r)[:3] for r in nearest_vectors(rows, rows).orderBy("query_id").collect()] == [(0, 1, 1), (1, 1, 0)]
    assert nearest_vectors(rows.where("false"), rows.where("false")).collect() == []
    assert nearest_vectors(rows, rows.where("false")).collect() == []


def test_every_vector_has_one_leaf():
    rows = unit(np.random.default_rng(2).normal(size=(500, 8)))
    tree = MeansTree(rows, leaf=10)
    visits = tree.visits(rows[:20], len(tree.leaves))
    assert all(sorted(own) == sorted(tree.leaves) for own in visits)
    assert set(tree.leaf_of(rows).tolist()) <= set(tree.leaves)
