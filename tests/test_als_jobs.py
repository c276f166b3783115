"""The factor jobs' lists follow from the factor tables that they save."""

import collections
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from ranklane.operators import factors as fx
from ranklane.plans import models


@pytest.mark.parametrize("job", [models.als_personalization, models.als_implicit_recommendations])
def test_lists_hold_the_best_items_by_the_saved_factors(spark, sf_small, job):
    recs = job(spark, sf_small)
    lists = collections.defaultdict(list)
    for r in recs.orderBy("user_id", "rank").collect():
        lists[r["user_id"]].append((r["item_id"], r["score"]))
        assert r["rank"] == len(lists[r["user_id"]])
    out = os.path.dirname(recs.inputFiles()[0].removeprefix("file://")).removesuffix("/recommendations")
    users, items = ({r[0]: np.array(r[1]) for r in spark.read.parquet(f"{out}/model/{side}_factors").collect()} for side in ("user", "item"))
    assert set(lists) == set(users)
    table = np.stack(list(items.values()))
    for user, own in lists.items():
        ids, scores = zip(*own)
        assert len(set(ids)) == len(ids) == min(10, len(items)) and list(scores) == sorted(scores, reverse=True)
        assert np.allclose(scores, np.sort(table @ users[user])[::-1][: len(ids)], atol=1e-4)
        assert np.allclose(scores, [items[i] @ users[user] for i in ids], atol=1e-4)


def test_personalisation_reports_its_error_and_flags_it(spark, sf_small):
    recs = models.als_personalization(spark, sf_small)
    out = os.path.dirname(recs.inputFiles()[0].removeprefix("file://")).removesuffix("/recommendations")
    report = spark.read.parquet(f"{out}/report").first()
    assert report["test_rmse"] > 0 and report["needs_tuning"] == (report["test_rmse"] > 1.0)
    catalog = spark.read.parquet(os.path.join(sf_small, "products.parquet")).select("item_id")
    assert recs.join(catalog, "item_id", "left_anti").count() == 0


def test_a_retried_send_counts_once_as_a_signal(spark, tmp_path):
    # Made up for the test: one event sent twice, one of another type, one on another topic and one broken message.
    event = lambda k, kind="click", user="5": f'{{"event_id": "{k:024x}", "event_type": "interaction", "user_id": "{user}", "metadata": {{"interaction_type": "{kind}", "item_id": "7"}}}}'
    sent = [event(1), event(1), event(2, "view"), event(3, "purchase"), event(4, user="x"), event(5)[:-9]]
    rows = [("interaction-topic", k, p) for k, p in enumerate(sent)] + [("feedback-topic", 9, event(6))]
    spark.createDataFrame(rows, "topic string, kafka_offset long, payload string").write.parquet(f"{tmp_path}/bus_messages.parquet")
    assert [tuple(r) for r in models.implicit_signals(spark, str(tmp_path)).select("user_id", "item_id", F.col("strength").cast("int")).collect()] == [(5, 7, 2)]


def test_factor_tables_stay_out_of_the_driver(spark):
    ratings = spark.createDataFrame([(u, i, 3.0) for u in range(9) for i in range(4)], "user_id long, item_id long, rating double")
    users, items = (fx.init_factors(ratings, key, 4) for key in ("user_id", "item_id"))
    scored = fx.score_pairs(ratings, users, items)
    assert "Broadcast" not in scored._jdf.queryExecution().executedPlan().toString()
    assert scored.count() == ratings.count()
