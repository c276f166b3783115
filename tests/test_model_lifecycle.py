"""Models over time: warm starts, promotion, reuse and restarts, on small tables made for the tests."""

import datetime as dt
import os
import uuid

import numpy as np
from pyspark.sql import functions as F

from ranklane.functions.arrays import best_per_row
from ranklane.operators import factors as fx
from ranklane.operators import strata
from ranklane.plans import lifecycle, models


def _planted(users, items, share, seed):
    """Ratings that depend on the user and the item alone, for a share of all pairs."""
    rng = np.random.default_rng(seed)
    for u in range(users):
        for i in range(items):
            if rng.random() < share:
                yield u, i, float(np.clip(3 + (u % 3 - 1) + (i % 3 - 1), 1, 5))


def _write_ratings(spark, path, rows):
    day = dt.datetime(2025, 1, 1)
    table = [(k, u, i, r, day) for k, (u, i, r) in enumerate(rows)]
    spark.createDataFrame(table, "rating_id long, user_id long, item_id long, rating double, rating_date timestamp").write.parquet(path)


def test_best_per_row_matches_sorting():
    rng = np.random.default_rng(1)
    scores = rng.integers(0, 4, (30, 12)).astype(float)
    allowed = rng.random(scores.shape) < 0.6
    for k in (1, 3, 12, 20):
        rows, cols = best_per_row(scores, allowed, k, 6)
        for r in range(len(scores)):
            wanted = sorted((c for c in range(12) if allowed[r, c]), key=lambda c: (-scores[r, c], c))[:k]
            assert sorted(wanted) == sorted(cols[rows == r].tolist())


def test_warm_start_gives_vectors_to_new_ids(spark):
    old = spark.createDataFrame([(1, 1, 4.0)], "user_id long, item_id long, rating double")
    new = spark.createDataFrame([(1, 2, 4.0), (2, 1, 2.0)], "user_id long, item_id long, rating double")
    cfg = fx.SgdConfig(rank=3, epochs=1)
    users, items, _ = fx.train_factors(old, cfg)
    users, items, _ = fx.train_factors(new, cfg, users=users, items=items)
    assert {r[0] for r in users.select("user_id").collect()} == {1, 2} == {r[0] for r in items.select("item_id").collect()}


def test_promoted_model_is_the_next_champion_and_earlier_feedback_stays(spark, tmp_path):
    base = str(tmp_path)
    _write_ratings(spark, f"{base}/ratings.parquet", _planted(40, 30, 0.15, 1))
    later = dt.datetime(2025, 2, 1)
    for part in (0, 1):
        rows = [(k, u, i, r, later) for k, (u, i, r) in enumerate(_planted(40, 30, 0.9, 2)) if u % 2 == part]
        frame = spark.createDataFrame(rows, "feedback_id long, user_id long, item_id long, rating double, feedback_date timestamp")
        frame.coalesce(1).write.mode("append").parquet(f"{base}/feedback.parquet")
        decisions = lifecycle.retrain_on_feedback(spark, base, f"{base}/out", 1).orderBy("batch_id").collect()
    assert len(decisions) == 2 and decisions[0]["promoted"]
    assert decisions[1]["champion_path"] == decisions[0]["challenger_path"]
    assert decisions[1]["challenger_rmse"] < decisions[0]["champion_rmse"]
    assert spark.read.parquet(f"{base}/out/feedback").select(F.countDistinct(F.col("user_id") % 2)).first()[0] == 2


def test_training_job_reuses_a_model_only_for_the_same_rows(spark, tmp_path):
    base = str(tmp_path)
    rows = list(_planted(20, 15, 0.6, 1))
    _write_ratings(spark, f"{base}/ratings.parquet", rows)
    spark.range(20).withColumnRenamed("id", "user_id").write.parquet(f"{base}/shoppers.parquet")
    spark.range(15).withColumnRenamed("id", "item_id").write.parquet(f"{base}/products.parquet")
    reused = [lifecycle.training_job(spark, base, f"{base}/home").first()["reused"] for _ in range(2)]
    day = dt.datetime(2025, 3, 1)
    more = [(9000 + k, u, i, 6.0 - r, day) for k, (u, i, r) in enumerate(rows)]
    spark.createDataFrame(more, "rating_id long, user_id long, item_id long, rating double, rating_date timestamp").write.mode("append").parquet(f"{base}/ratings.parquet")
    reused.append(lifecycle.training_job(spark, base, f"{base}/home").first()["reused"])
    assert reused == [False, True, False]


def test_stream_scoring_scores_each_event_once_over_a_restart(spark, sf_small, tmp_path):
    base = str(tmp_path / "in")
    for name in ("ratings", "products"):
        spark.read.parquet(os.path.join(sf_small, f"{name}.parquet")).write.parquet(f"{base}/{name}.parquet")
    bus = spark.read.parquet(os.path.join(sf_small, "bus_messages.parquet"))
    for part in (1, 0):
        bus.filter(F.pmod(F.hash("kafka_offset"), F.lit(2)) == part).coalesce(1).write.mode("append").parquet(f"{base}/bus_messages.parquet")
        scored = lifecycle.interaction_stream_scoring(spark, base, str(tmp_path / "out"), 1)
    whole = lifecycle.interaction_stream_scoring(spark, sf_small)
    assert scored.count() == scored.select("event_id").distinct().count() == whole.count() > 0


def test_maintained_factors_have_one_vector_per_id_and_no_deleted_ones(spark, sf_small):
    left = models.maintain_factors(spark, sf_small).cache()
    banned = spark.read.parquet(os.path.join(sf_small, "shoppers.parquet")).filter("trim(lower(status)) = 'banned'")
    assert left.groupBy("entity", "id").count().filter("count > 1").count() == 0
    assert left.filter("entity = 'user'").join(banned, F.col("id") == F.col("user_id")).count() == 0
    assert {r[0] for r in left.select("entity").distinct().collect()} == {"user", "item"}
    assert left.filter("last_change = 'replace'").count() > 0


def test_updates_per_rating_learn_faster_than_summed_ones(spark):
    rows = [(u, i, r, (u * 7 + i * 3) % 5 == 0) for u, i, r in _planted(60, 40, 0.6, 5)]
    table = spark.createDataFrame(rows, "user_id long, item_id long, rating double, held boolean")
    train, held = (table.filter(F.col("held") == flag) for flag in (False, True))
    rmse = {}
    for mode in ("sgd", "per_rating"):
        users, items, history = fx.train_factors(train, fx.SgdConfig(rank=4, epochs=4, mode=mode))
        assert history.count() == 4 and (users.count(), items.count()) == (60, 40)
        rmse[mode] = fx.factor_loss(held, users, items).first()["rmse"]
    assert rmse["per_rating"] < min(rmse["sgd"], 1.0)


def test_strata_cover_every_rating_once(spark):
    ratings = spark.createDataFrame([(u, i, 1.0, 1.0) for u in range(9) for i in range(7)], "u long, i long, r double, w double")
    assert strata.block_count(ratings, 2) == 6 and strata.block_count(ratings) == 2
    zero = lambda c, n: spark.createDataFrame([(k, [0.0, 1.0]) for k in range(n)], f"{c} long, features array<double>")
    # With vectors (0, 1) and ratings of 1 there is no error, so each update only shrinks by the regularisation.
    users, items = strata.update_per_rating(ratings, zero("u", 9), zero("i", 7), 0.1, 0.0, 3, 1)
    assert {tuple(r["features"]) for r in users.union(items).collect()} == {(0.0, 1.0)}
    users, items = strata.update_per_rating(ratings.withColumn("w", F.lit(0.0)), zero("u", 9), zero("i", 7), 0.1, 0.5, 3, 1)
    assert np.allclose([r["features"][1] for r in users.collect()], 0.95**7) and np.allclose([r["features"][1] for r in items.collect()], 0.95**9)


def test_training_goes_on_after_a_restart(spark, sf_small, tmp_path):
    base, out = str(tmp_path / "in"), str(tmp_path / "out")
    _write_ratings(spark, f"{base}/ratings.parquet", _planted(20, 15, 0.6, 1))
    feedback = spark.read.parquet(os.path.join(sf_small, "feedback.parquet"))
    feedback.limit(40).coalesce(1).write.parquet(f"{base}/feedback.parquet")
    first = {tuple(r) for r in lifecycle.continue_training(spark, base, out).collect()}
    assert {r[0] for r in first} == {"initial", "batch_warm_start", "stream_batch_0"}
    assert {tuple(r) for r in lifecycle.continue_training(spark, base, out).collect()} == first
    feedback.limit(30).coalesce(1).write.mode("append").parquet(f"{base}/feedback.parquet")
    later = {tuple(r) for r in lifecycle.continue_training(spark, base, out).collect()}
    assert first < later and {r[0] for r in later - first} == {"stream_batch_1"}


def test_saved_tables_are_computed_once(spark, tmp_path, monkeypatch):
    _write_ratings(spark, f"{tmp_path}/ratings.parquet", _planted(4, 4, 1, 0))
    anew = F.udf(lambda: uuid.uuid4().hex).asNondeterministic()  # other values whenever the table is computed
    monkeypatch.setattr(lifecycle.knn, "user_neighbours", lambda matrix, k: matrix.select("user_id", anew().alias("neighbor_id")))
    assert [r["unchanged"] for r in lifecycle.model_tables_roundtrip(spark, str(tmp_path)).collect()] == [True] * 3
