"""Backtests keep to the past: laws of the recommendations, and a report that equals brute force."""

import os

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from ranklane.plans import backtest


def expected(ratings):
    """Cut-off, past rows and future rows by pandas."""
    rows = ratings[ratings.rating.astype(float).between(1, 5)].drop_duplicates("rating_id").sort_values("rating_date")
    cut = rows.rating_date.iloc[int(np.ceil(0.8 * len(rows))) - 1]
    return rows[rows.rating_date <= cut], rows[rows.rating_date > cut]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_backtest_keeps_its_laws(spark, data_root, folder):
    path = os.path.join(data_root, folder, "ratings.parquet")
    past, future = expected(pd.read_parquet(path))
    recs, report = backtest.run_backtest(spark.read.parquet(path))
    got = recs.toPandas().sort_values(["user_id", "rank"])
    seen = set(zip(past.user_id, past.item_id))
    liked = {(u, i) for u, i, r in zip(future.user_id, future.item_id, future.rating) if r >= 4}
    counts = past.groupby("user_id").item_id.nunique()
    assert got.groupby("user_id").size().to_dict() == {u: min(10, past.item_id.nunique() - n) for u, n in counts.items() if n < past.item_id.nunique()}
    assert not got.duplicated(["user_id", "item_id"]).any() and set(got.item_id) <= set(past.item_id)
    assert not seen & set(zip(got.user_id, got.item_id))
    assert all((np.diff(g.score.round(12)) <= 0).all() and list(g["rank"]) == list(range(1, len(g) + 1)) for _, g in got.groupby("user_id"))
    assert [(u, i) in liked for u, i in zip(got.user_id, got.item_id)] == got.hit.tolist()
    new = pd.Series([u for u, i in liked - seen if u in counts]).value_counts()
    hits = got[got.hit].groupby("user_id").size().reindex(new.index).fillna(0)
    row = {r["model"]: r for r in report.collect()}
    assert row["neighbours"]["users"] == row["most_rated"]["users"] == len(new)
    assert row["neighbours"]["precision"] == pytest.approx((hits / 10).mean()) and row["neighbours"]["recall"] == pytest.approx((hits / new).mean())
    first = got[got.hit].groupby("user_id")["rank"].min().reindex(new.index)
    assert row["neighbours"]["mean_reciprocal_rank"] == pytest.approx((1 / first).fillna(0).mean())


def test_other_future_ratings_change_only_hits(spark, sf_small):
    ratings = spark.read.parquet(os.path.join(sf_small, "ratings.parquet"))
    cut = expected(ratings.toPandas())[0].rating_date.max()
    # Made up for the test: whatever was rated after the cut now gets five stars.
    other = ratings.withColumn("rating", F.when((F.col("rating_date") > F.lit(cut)) & F.col("rating").between(1, 5), 5).otherwise(F.col("rating")).cast(ratings.schema["rating"].dataType))
    a, b = (backtest.run_backtest(x)[0].toPandas().sort_values(["user_id", "rank"]).reset_index(drop=True) for x in (ratings, other))
    assert a[["user_id", "item_id", "rank"]].equals(b[["user_id", "item_id", "rank"]]) and np.allclose(a.score, b.score)
    assert b.hit.sum() >= a.hit.sum()


def test_cut_with_many_equal_times(spark):
    rows = spark.createDataFrame([(k, f"2025-01-0{1 + k // 4} 00:00:00") for k in range(10)], "id int, t string").withColumn("rating_date", F.to_timestamp("t"))
    past, future = backtest.split_by_time(rows)
    assert (past.count(), future.count()) == (8, 2)
    past, future = backtest.split_by_time(rows, 0.81)
    assert (past.count(), future.count()) == (10, 0)
    assert backtest.split_by_time(rows.limit(0))[0].count() == 0
