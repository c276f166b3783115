"""Faulty messages, out-of-order files, and changes and requests that clash, on small tables made for the tests."""

import json
import os

from pyspark.sql import functions as F

from ranklane.operators import factors as fx
from ranklane.operators.events import validate_envelopes
from ranklane.plans import monitoring
from ranklane.plans.lifecycle import batch_score
from ranklane.sources.formats import csv_to_json


def test_items_of_any_type_are_rejected_not_fatal(spark):
    # Made-up envelopes whose item list has the wrong type.
    rows = [(json.dumps({"event_id": "a" * 24, "event_type": "recommendation", "timestamp": "2025-01-01T00:00:00Z", "user_id": "1", "metadata": {"recommendation_id": "1", "recommendation_items": x}}),) for x in ("7", 7, {"a": 1})]
    errors = [r["error"] for r in validate_envelopes(spark.createDataFrame(rows, "payload string")).collect()]
    assert len(errors) == 3 and None not in errors


def test_throughput_over_several_files_and_a_restart_equals_one_pass(spark, sf_small, tmp_path):
    whole = spark.read.parquet(os.path.join(sf_small, "bus_messages.parquet"))
    base = str(tmp_path / "parts")
    newest, oldest = (whole.filter(F.pmod(F.hash("kafka_offset"), F.lit(2)) == k) for k in (1, 0))
    newest.orderBy(F.desc("broker_ts")).coalesce(1).write.parquet(f"{base}/bus_messages.parquet")
    monitoring.interaction_throughput(spark, base, str(tmp_path / "out"), 1)
    oldest.orderBy("broker_ts").repartition(3).write.mode("append").parquet(f"{base}/bus_messages.parquet")
    resumed = monitoring.interaction_throughput(spark, base, str(tmp_path / "out"), 1)
    assert sorted(resumed.collect()) == sorted(monitoring.interaction_throughput(spark, sf_small).collect())


def test_delete_wins_over_other_changes(spark):
    base = spark.createDataFrame([(1, [0.0]), (2, [0.0])], "user_id long, features array<double>")
    changes = spark.createDataFrame([("replace", 1, [1.0]), ("delete", 1, None), ("replace", 2, [3.0]), ("replace", 2, [3.0])], "op string, user_id long, features array<double>")
    left, _ = fx.apply_factor_changes(base, changes, "user_id", 1)
    assert [tuple(r) for r in left.collect()] == [(2, [3.0])]


def test_null_fields_stay_in_json(spark, tmp_path):
    path = str(tmp_path / "in.csv")
    with open(path, "w") as f:
        f.write("a,b\n1,\n")
    csv_to_json(spark, path, str(tmp_path / "json"), ["a", "b"])
    assert json.loads(spark.read.text(str(tmp_path / "json")).first()[0]) == {"a": "1", "b": None}


def test_every_scoring_request_is_answered(spark, sf_small):
    scored = batch_score(spark, sf_small).cache()
    log = spark.read.parquet(os.path.join(sf_small, "request_log.parquet")).filter(F.col("endpoint").isin("/predict", "/batch_predict"))
    assert scored.select("request_id").distinct().count() == log.count()
    assert scored.filter((F.col("status") == "scored") != F.col("score").isNotNull()).count() == 0
    assert scored.filter("status = 'scored'").select("model_version").distinct().count() == 1
