"""Small exact cases with hand-derived expected values."""

import math

import pytest
from pyspark.sql import functions as F

from ranklane.operators import cleaning, evaluation, knn, timeseries
from ranklane.operators.features import hash_bucket
from ranklane.functions.exprs import java_string_hash

# The 4 x 5 demo rating matrix (user, item, rating); absent cells are unrated.
DEMO = [
    (0, 0, 4.0), (0, 3, 5.0), (0, 4, 1.0),
    (1, 0, 5.0), (1, 1, 5.0), (1, 2, 4.0),
    (2, 3, 2.0), (2, 4, 4.0),
    (3, 0, 3.0), (3, 1, 3.0), (3, 4, 5.0),
]


@pytest.fixture(scope="module")
def demo(spark):
    return spark.createDataFrame(DEMO, "user_id long, item_id long, rating double")


def test_user_similarity_on_demo_matrix(demo):
    rows = {(r.user_id, r.neighbor_id): r.similarity for r in knn.user_neighbours(demo, k=5).collect()}
    assert rows[(0, 2)] == pytest.approx(0.119183, abs=1e-6)
    assert rows[(2, 3)] == pytest.approx(0.438354, abs=1e-6)
    assert rows[(3, 2)] == pytest.approx(0.438354, abs=1e-6)
    # negative similarities are never neighbours
    assert (0, 1) not in rows and (1, 2) not in rows and (1, 3) not in rows
    assert all(0 < s <= 1 for s in rows.values())


def test_item_similarity_on_demo_matrix(demo):
    rows = {(r.item_id, r.neighbor_id): r.similarity for r in knn.item_neighbours(demo, k=5).collect()}
    assert rows[(0, 1)] == pytest.approx(0.267399, abs=1e-6)
    assert rows[(1, 2)] == pytest.approx(0.558653, abs=1e-6)
    assert rows[(4, 3)] == pytest.approx(0.039326, abs=1e-6)
    assert (1, 3) not in rows


def test_user_knn_predictions_on_demo_matrix(demo):
    nb = knn.user_neighbours(demo, k=2)
    user2 = {r.neighbor_id for r in nb.filter("user_id = 2").collect()}
    assert user2 == {0, 3}
    scores = {(r.user_id, r.item_id): r.score for r in knn.user_knn_scores(nb, demo).collect()}
    assert scores[(2, 0)] == pytest.approx(3.213767, abs=1e-6)
    assert scores[(2, 1)] == pytest.approx(2.358700, abs=1e-6)
    recs = knn.recommend_unseen(knn.user_knn_scores(nb, demo), demo, n=5).filter("user_id = 2").orderBy("rank").collect()
    assert [r.item_id for r in recs] == [0, 1]


def test_popularity_fallback_skips_rated_items(spark, demo):
    users = spark.createDataFrame([(0,), (1,), (9,)], "user_id long")
    recs = knn.recommend_popular(demo, users, n=2).collect()
    got = {(r.user_id, r.rank): r.item_id for r in recs}
    # popularity: item 0 and 4 have 3 raters, items 1 and 3 have 2, item 2 has 1
    assert got[(9, 1)] == 0 and got[(9, 2)] == 4
    assert got[(0, 1)] == 1 and got[(0, 2)] == 2
    assert got[(1, 1)] == 4 and got[(1, 2)] == 3


@pytest.mark.parametrize(
    "x,lo,hi,expected",
    [(150.0, 0.0, 200.0, 0.75), (100.0, 100.0, 100.0, 0.0), (-50.0, -100.0, 0.0, 0.5),
     (float("inf"), 0.0, 100.0, 1.0), (float("-inf"), 0.0, 100.0, 0.0), (10.0, 10.0, 50.0, 0.0), (50.0, 10.0, 50.0, 1.0)],
)
def test_bounded_scaling(spark, x, lo, hi, expected):
    df = spark.createDataFrame([(x,)], "x double")
    assert df.select(cleaning.scale_bounded("x", lo, hi).alias("s")).first().s == pytest.approx(expected)


def test_bounded_scaling_keeps_nan_and_rejects_inverted_bounds(spark):
    df = spark.createDataFrame([(float("nan"),), (None,)], "x double")
    vals = [r.s for r in df.select(cleaning.scale_bounded("x", 0.0, 100.0).alias("s")).collect()]
    assert math.isnan(vals[0]) and vals[1] is None
    with pytest.raises(ValueError):
        cleaning.scale_bounded("x", 200.0, 100.0)


def test_binary_and_weighted_metrics(spark):
    pairs = spark.createDataFrame([(1, 1.0), (0, 0.0), (0, 1.0), (1, 1.0)], "label int, p double")
    b = evaluation.binary_metrics(pairs, "label", "p").first()
    assert (b.tp, b.fp, b.tn, b.fn) == (2, 1, 1, 0)
    assert b.accuracy == pytest.approx(0.75) and b.precision == pytest.approx(2 / 3)
    assert b.recall == pytest.approx(1.0) and b.f1 == pytest.approx(0.8)
    classes = pairs.select(F.col("label"), F.col("p").cast("int").alias("prediction"))
    w = evaluation.weighted_class_metrics(classes).first()
    assert w.accuracy == pytest.approx(0.75)
    assert w.precision == pytest.approx(5 / 6) and w.recall == pytest.approx(0.75) and w.f1 == pytest.approx(11 / 15)


def test_series_window_features(spark):
    values = [100, 110, 120, 130, 125, 115, 105]
    df = spark.createDataFrame([(1, d, v) for d, v in enumerate(values)], "key long, day int, value long")
    rows = timeseries.series_features(df, "key", "day", "value", 1, 3, 7).orderBy("day").collect()
    means = [r.rolling_mean_3 for r in rows]
    assert means[:3] == [None, None, None]
    assert means[3:] == pytest.approx([110.0, 120.0, 125.0, 123.333333], abs=1e-6)
    assert [r.lag_1 for r in rows] == [None, *values[:-1]]
    trend = timeseries.trend_and_anomalies(df, "key", "day", "value", 120.0).first()
    assert trend.slope == pytest.approx(1.071429, abs=1e-6)
    assert trend.anomaly_days == 2 and trend.first_anomaly_day == 3


def _java_hash(s: str) -> int:
    h = 0
    data = s.encode("utf-16-be")
    for k in range(0, len(data), 2):
        h = (31 * h + int.from_bytes(data[k:k + 2], "big")) & 0xFFFFFFFF
    return h - (1 << 32) if h >= (1 << 31) else h


def test_java_string_hash_matches_definition(spark):
    # made-up strings covering ASCII, accents, surrogate pairs and the empty string
    words = ["classic", "Luxury ", "", "éco", "a😀b", "x" * 40]
    df = spark.createDataFrame([(w,) for w in words] + [(None,)], "w string")
    got = df.select("w", java_string_hash("w").alias("h"), hash_bucket("w", 100).alias("b")).collect()
    for r in got:
        if r.w is None:
            assert r.h is None and r.b is None
        else:
            h = _java_hash(r.w)
            assert r.h == h
            assert r.b == abs(int(math.fmod(h, 100)))


def test_equal_width_bins_right_closed(spark):
    df = spark.createDataFrame([(0.0,), (2.0,), (2.5,), (10.0,), (None,)], "x double")
    rows = {r.x: r for r in cleaning.equal_width_bins(df, "x", 5, "x").collect()}
    assert rows[0.0].x_bin == 1 and rows[2.0].x_bin == 1 and rows[2.5].x_bin == 2 and rows[10.0].x_bin == 5
    assert rows[2.5].bin_lower == pytest.approx(2.0) and rows[2.5].bin_upper == pytest.approx(4.0)
    assert rows[None].x_bin is None


def test_all_candidates_mode_keeps_negative_neighbours(demo):
    nb = knn.user_neighbours(demo, k=2, candidates="all")
    user0 = {r.neighbor_id: r.similarity for r in nb.filter("user_id = 0").collect()}
    assert user0 == pytest.approx({2: 0.119183, 3: -0.245855}, abs=1e-6)
    scores = {(r.user_id, r.item_id): r.score for r in knn.user_knn_scores(nb, demo).collect()}
    assert scores[(0, 1)] == pytest.approx(-2.020518, abs=1e-6)
