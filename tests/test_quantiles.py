"""Exact quantiles and the evaluation report against NumPy."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from ranklane.operators.cleaning import exact_quantiles, fill_missing, group_quantiles, scale_by_group, scale_by_method
from ranklane.plans.evaluation import evaluation_report


def test_exact_quantiles_equal_numpy_on_repeated_values(spark):
    x = np.random.default_rng(5).integers(-40, 40, 3001) / 4
    frame = spark.createDataFrame([(float(v),) for v in x] + [(None,)], "x double")
    shares = {"a": 0.0, "b": 0.25, "c": 0.5, "d": 0.9, "e": 1.0}
    got = exact_quantiles(frame, "x", interpolated=shares).first()
    assert np.allclose(list(got), np.quantile(x, list(shares.values())))
    shares.pop("a")
    got = exact_quantiles(frame, "x", discrete=shares).first()
    assert np.allclose(list(got), np.quantile(x, list(shares.values()), method="inverted_cdf"))


def test_scaling_checks_names_and_skips_absent_columns(spark):
    frame = spark.createDataFrame([(1.0,), (3.0,), (None,)], "x double")
    assert sorted(r["x"] for r in scale_by_method(fill_missing(frame, ["x", "absent"], "MEAN"), ["x", "absent"], "MinMax").collect()) == [0.0, 0.5, 1.0]
    for strategy, method in (("guess", "log"), ("mean", "guess")):
        with pytest.raises(ValueError):
            scale_by_method(fill_missing(frame, ["x"], strategy), ["x"], method)


def test_report_compares_each_source_on_its_own_scale(spark, tmp_path):
    base = str(tmp_path)
    ratings = spark.range(4).select(F.col("id").alias("rating_id"), F.col("id").alias("user_id"), F.lit(1).cast("long").alias("item_id"), (F.col("id") + 2.0).alias("rating"), F.current_timestamp().alias("rating_date"))
    ratings.write.parquet(os.path.join(base, "ratings.parquet"))
    rows = [(u, 1, "cf", "v", u + 2.0) for u in range(4)] + [(u, 1, "dl", "v", float(u >= 2)) for u in range(4)]
    spark.createDataFrame(rows, "user_id long, item_id long, source string, model_version string, score double").write.parquet(os.path.join(base, "candidate_scores.parquet"))
    for row in evaluation_report(spark, base).collect():
        assert (row["rmse"], row["r2"], row["accuracy"], row["f1"], row["auc"]) == (0.0, 1.0, 1.0, 1.0, 1.0)


def test_group_quantiles_with_one_group_of_most_rows(spark):
    rng = np.random.default_rng(4)
    rows = [("big", float(v)) for v in rng.normal(size=5000).round(2)] + [(g, float(v)) for g in ("a", None) for v in rng.integers(0, 9, 7)] + [("one", 3.0), ("none", None)]
    df = spark.createDataFrame(rows, "g string, x double").repartition(5)
    got = {r["_g"]: (r["q1"], r["q3"]) for r in group_quantiles(df, "x", "g", {"q1": 0.25, "q3": 0.75}).collect()}
    values = {g: [x for k, x in rows if k == g and x is not None] for g, _ in rows}
    want = {g: tuple(np.quantile(v, (0.25, 0.75), method="inverted_cdf")) for g, v in values.items() if v}
    assert got == want
    scaled = scale_by_group(df, "x", "g", "robust")
    assert scaled.count() == len(rows)
    for r in scaled.collect():
        if r["x"] is None:
            assert r["scaled"] is None
        else:
            q1, q3 = want[r["g"]]
            assert r["scaled"] == pytest.approx((r["x"] - q1) / (q3 - q1) if q3 > q1 else r["x"])
