"""The vector index against the exact search: recall, crowded cells and odd tables."""

import numpy as np
import pytest

from ranklane.operators import factors as fx
from ranklane.operators import vectors
from ranklane.plans import models


def unit_table(spark, rows):
    return spark.createDataFrame([(k, (v / np.linalg.norm(v)).tolist()) for k, v in enumerate(rows)], "item_id long, features array<double>").repartition(4)


def exact(table, k):
    return fx.blocked_top_k(table, table.withColumnRenamed("item_id", "other"), k, "item_id", "other", "item_id", "other", include_self=False)


@pytest.mark.parametrize("rows_per_block", [2000, 40])
def test_recall_on_clustered_and_scattered_vectors(spark, rows_per_block):
    rng = np.random.default_rng(1)
    # Made up for the test: half of the vectors crowd in one direction, the others lie anywhere.
    rows = np.concatenate([rng.normal(size=8) + 0.05 * rng.normal(size=(600, 8)), rng.normal(size=(600, 8))])
    table = unit_table(spark, rows)
    found = vectors.indexed_neighbours(table, 10, "item_id", "other", rows_per_block=rows_per_block).cache()
    assert vectors.measured_recall(found, exact(table, 10), "item_id", "other") >= 0.9
    assert found.groupBy("item_id").count().filter("count != 10").count() == 0
    assert found.filter("item_id = other").count() == 0


def test_index_compares_few_pairs_of_clustered_vectors():
    rng = np.random.default_rng(2)
    middle = rng.normal(size=(40, 16))
    rows = middle[rng.integers(0, 40, 4000)] + 0.1 * rng.normal(size=(4000, 16))
    rows /= np.linalg.norm(rows, axis=1, keepdims=True)
    centres = vectors.fit_centres(rows, 60)
    assert vectors.probes_needed(rows, centres, 10, 0.95) <= 10


def test_tiny_tables(spark):
    assert vectors.indexed_neighbours(unit_table(spark, np.zeros((0, 3))), 5, "item_id", "other").count() == 0
    assert vectors.indexed_neighbours(unit_table(spark, np.ones((1, 3))), 5, "item_id", "other").count() == 0
    found = vectors.indexed_neighbours(unit_table(spark, np.ones((3, 3))), 5, "item_id", "other").collect()
    assert sorted((r["item_id"], r["other"], r["rank"]) for r in found) == [(0, 1, 1), (0, 2, 2), (1, 0, 1), (1, 2, 2), (2, 0, 1), (2, 1, 2)]


def test_similar_items_are_found_among_learned_vectors(spark, sf_mid):
    _, _, items = models._als_factors(spark, sf_mid)
    unit = fx.normalise(items).cache()
    found = vectors.indexed_neighbours(unit, 10, "item_id", "other")
    assert vectors.measured_recall(found, exact(unit, 10), "item_id", "other") >= 0.9
