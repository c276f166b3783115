"""Neighbour search against brute force, where one item is rated by everyone and one user rates everything."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from ranklane.functions.arrays import best_per_run
from ranklane.operators import knn


def ratings(least=1.0):
    rng = np.random.default_rng(3)
    rows = {(u, 0): float(rng.integers(1, 6)) for u in range(150)} | {(7, i): float(rng.integers(1, 6)) for i in range(40)}
    rows |= {(int(u), int(i)): float(rng.integers(1, 6)) for u, i in zip(rng.integers(0, 150, 250), rng.integers(1, 40, 250))}
    return [(u, i, r - 1 + least) for (u, i), r in rows.items()]


def nearest(matrix, centre, k=5):
    """The k best co-rated rows per row by cosine, ties by lower number."""
    x = matrix - centre
    norm = np.sqrt((x * x).sum(1))
    with np.errstate(invalid="ignore", divide="ignore"):
        sim = np.round(x @ x.T / np.outer(norm, norm), 12)
    ok = ((matrix != 0).astype(int) @ (matrix != 0).T.astype(int) > 0) & (sim > 0) & ~np.eye(len(x), dtype=bool)
    return {(e, f, n + 1) for e in range(len(x)) for n, f in enumerate(sorted(np.flatnonzero(ok[e]), key=lambda f: (-sim[e, f], f))[:k])}


@pytest.mark.parametrize("entities_per_block,most_raters", [(2000, 1000), (1, 1000), (1, 20), (1, 2)])
def test_neighbours_equal_brute_force(spark, entities_per_block, most_raters):
    rows = ratings()
    df = spark.createDataFrame(rows, "user_id long, item_id long, rating double").repartition(4)
    matrix = pd.DataFrame(rows).pivot(index=0, columns=1, values=2).fillna(0).sort_index().to_numpy()
    mean = matrix.mean(1, keepdims=True)
    options = {"entities_per_block": entities_per_block, "most_raters": most_raters}
    users = knn.user_neighbours(df, 5, **options).collect()
    assert {(r["user_id"], r["neighbor_id"], r["rank"]) for r in users} == nearest(matrix, mean)
    items = knn.item_neighbours(df, 5, **options).collect()
    assert {(r["item_id"], r["neighbor_id"], r["rank"]) for r in items} == nearest(matrix.T, mean.T)


def test_negative_ratings_meet_in_parts(spark):
    rows = ratings(least=-2.5)
    df = spark.createDataFrame(rows, "user_id long, item_id long, rating double").filter(F.col("rating") != 0)
    matrix = pd.DataFrame(rows).pivot(index=0, columns=1, values=2).fillna(0).sort_index().to_numpy()
    got = knn.user_neighbours(df, 5, entities_per_block=1, most_raters=20).collect()
    assert {(r["user_id"], r["neighbor_id"], r["rank"]) for r in got} == nearest(matrix, matrix.mean(1, keepdims=True))


@pytest.mark.parametrize("least", [1.0, -2.5])
def test_entities_that_mostly_meet_are_compared_without_a_join(spark, monkeypatch, least):
    monkeypatch.setattr(knn, "corated_neighbours", None)
    monkeypatch.setattr(knn, "_CELLS", 64)
    monkeypatch.setattr(knn, "_MOST_DENSE", 3)
    rows = [r for r in ratings(least) if r[2]]
    df = spark.createDataFrame(rows, "user_id long, item_id long, rating double")
    matrix = pd.DataFrame(rows).pivot(index=0, columns=1, values=2).fillna(0).sort_index().to_numpy()
    got = knn.user_neighbours(df, 5, entities_per_block=30).collect()
    assert {(r["user_id"], r["neighbor_id"], r["rank"]) for r in got} == nearest(matrix, matrix.mean(1, keepdims=True))


def test_entities_that_seldom_meet_are_joined(spark, monkeypatch):
    monkeypatch.setattr(knn, "centred_cosine_neighbours", None)
    df = spark.createDataFrame([(u, u // 2, 3.0) for u in range(200)], "user_id long, item_id long, rating double")
    got = knn.user_neighbours(df, 5, entities_per_block=10).collect()
    assert {(r["user_id"], r["neighbor_id"]) for r in got} == {(u, u ^ 1) for u in range(200)}


@pytest.mark.parametrize("cells", [1 << 21, 2000, 64])
def test_only_pairs_that_meet_are_worked_out_where_few_do(monkeypatch, cells):
    monkeypatch.setattr(knn, "_products", None)
    monkeypatch.setattr(knn, "_CELLS", cells)
    rng = np.random.default_rng(5)
    matrix = np.zeros((150, 110))
    for u in range(150):
        matrix[u, 9 * (u % 12) + rng.integers(0, 9, 3)] = rng.integers(1, 6, 3)
    m, sums = matrix.shape[1], matrix.sum(1)
    row, dim = np.nonzero(matrix)
    stats = {"e": np.arange(150), "p": sums / m, "l": np.zeros(150), "n": np.sqrt((matrix**2).sum(1) - sums**2 / m)}
    users = knn._Vectors(stats, row, dim, matrix[row, dim])
    got = knn._nearest(users, users, m, 3, -m, 0.0, "cosine", "co_rated").to_pandas()
    got["rank"] = got.groupby("e").cumcount() + 1
    assert set(got[["e", "f", "rank"]].itertuples(index=False, name=None)) == nearest(matrix, matrix.mean(1, keepdims=True), 3)


def test_best_of_long_rows_equal_a_full_sort():
    rng = np.random.default_rng(2)
    rows = np.sort(np.concatenate([rng.integers(0, 40, 300), np.full(500, 7), np.full(90, 39)]))
    columns, scores = rng.permutation(len(rows)), rng.integers(0, 30, len(rows)) / 7
    order = np.lexsort((columns, -scores, rows))
    expected = [at for row in np.unique(rows) for at in order[rows[order] == row][:4]]
    assert best_per_run(rows, columns, scores, 4, 12).tolist() == expected
    assert len(best_per_run(rows[:0], columns[:0], scores[:0], 4, 12)) == 0


def test_only_users_without_enough_positive_partners_are_compared_with_all(spark, monkeypatch):
    whole, sought = knn.centred_cosine_neighbours, []

    def search(entries, entity, dim, value, stats, *rest, **options):
        if options.get("candidates") == "all":
            sought.append(stats.filter("sought").count())
        return whole(entries, entity, dim, value, stats, *rest, **options)

    monkeypatch.setattr(knn, "centred_cosine_neighbours", search)
    rng = np.random.default_rng(4)
    rows = [(u, int(i), float(rng.integers(1, 6))) for u in range(90) for i in rng.choice(12, 3, replace=False) + 12 * min(u // 20, 4)] + [(u, u, 3.0) for u in range(90, 100)]
    x = pd.DataFrame(rows).pivot(index=0, columns=1, values=2).fillna(0).sort_index().to_numpy()
    x = x - x.mean(1, keepdims=True)
    sim = np.round(x @ x.T / np.outer(norm := np.sqrt((x * x).sum(1)), norm), 12)
    expected = {(e, f, n + 1) for e in range(100) for n, f in enumerate(sorted(set(range(100)) - {e}, key=lambda f: (-sim[e, f], f))[:4])}
    df = spark.createDataFrame(rows, "user_id long, item_id long, rating double")
    got = knn.user_neighbours(df, 4, entities_per_block=30, candidates="all").collect()
    assert {(r["user_id"], r["neighbor_id"], r["rank"]) for r in got} == expected
    assert len(sought) == 1 and 10 <= sought[0] < 60
