"""Operators checked against brute-force versions, round trips and invariants."""

import itertools
import json
import os
import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F

from ranklane.functions.frames import descending_prefix_sums
from ranklane.operators import evaluation, factors as fx, knn, warehouse
from ranklane.operators.events import validate_envelopes
from ranklane.sources import rest
from ranklane.streaming import bus


def test_blocked_top_k_matches_brute_force(spark):
    rng = np.random.default_rng(1)
    users = [(int(u), rng.normal(size=4).tolist()) for u in range(37)]
    items = [(int(i) + 1000, rng.normal(size=4).tolist()) for i in range(23)]
    seen = [(u, i) for u, i in itertools.product(range(37), range(1000, 1023)) if (u * 7 + i) % 5 == 0]
    left = spark.createDataFrame(users, "user_id long, features array<double>")
    right = spark.createDataFrame(items, "item_id long, features array<double>")
    exclude = spark.createDataFrame(seen, "user_id long, item_id long")
    got = fx.blocked_top_k(left, right, 3, "user_id", "item_id", "user_id", "item_id", exclude=exclude, rows_per_block=8).collect()
    got = {(r.user_id, r.rank): r.item_id for r in got}
    banned = set(seen)
    for u, uv in users:
        scored = sorted(((-float(np.dot(uv, iv)), i) for i, iv in items if (u, i) not in banned))
        for rank, (_, i) in enumerate(scored[:3], start=1):
            assert got[(u, rank)] == i


def test_tag_jaccard_matches_brute_force(spark):
    # made-up tag sets, with a tag shared by most items
    tags = {1: {"a", "b"}, 2: {"a", "c"}, 3: {"a"}, 4: {"d"}, 5: {"a", "b", "c"}, 6: {" a"}}
    rows = [(i, t) for i, ts in tags.items() for t in ts]
    df = spark.createDataFrame(rows, "item_id long, tag string")
    got = {(r.item_id, r.other_item_id): r.similarity for r in knn.tag_jaccard_neighbours(df, k=10).collect()}
    for a, b in itertools.permutations(tags, 2):
        j = len(tags[a] & tags[b]) / len(tags[a] | tags[b])
        if j > 0:
            assert got[(a, b)] == pytest.approx(j)
        else:
            assert (a, b) not in got


def test_exact_auc_and_prefix_sums(spark):
    rng = np.random.default_rng(3)
    scores = np.round(rng.random(400), 2)
    labels = (rng.random(400) < scores).astype(int)
    df = spark.createDataFrame([(int(l), float(s)) for l, s in zip(labels, scores)], "label int, p double")
    roc = evaluation.roc_curve(df).collect()
    pos, neg = scores[labels == 1], scores[labels == 0]
    brute = np.mean([(p > n) + 0.5 * (p == n) for p in pos for n in neg])
    assert roc[0].auc == pytest.approx(brute)
    for r in roc:
        assert r.tpr == pytest.approx(np.mean(pos >= r.threshold))
        assert r.fpr == pytest.approx(np.mean(neg >= r.threshold))
    per = df.groupBy("p").agg(F.count(F.lit(1)).alias("n"))
    cum = {r.p: r.cum_n for r in descending_prefix_sums(per, "p", ["n"], buckets=7).collect()}
    for t, c in cum.items():
        assert c == int((scores >= t).sum())


def test_dense_index_is_a_bijection(spark):
    ids = spark.createDataFrame([(int(x),) for x in [5, 9, 5, 10**12, -3, 7]] + [(None,)], "id long")
    codes = fx.dense_index(ids, "id", "code", buckets=3).collect()
    assert sorted(r.code for r in codes) == list(range(5))
    assert sorted(r.id for r in codes) == [-3, 5, 7, 9, 10**12]


# Payloads below are made up for the test.
ENVELOPES = [
    ('{"event_id": "0123456789abcdef01234567", "event_type": "interaction", "timestamp": "2025-01-01T10:00:00Z", '
     '"user_id": "7", "metadata": {"interaction_type": "click", "item_id": "9"}}', None),
    ('{"event_id": "0123456789abcdef0123456", "event_type": "interaction", "timestamp": "2025-01-01T10:00:00Z", '
     '"user_id": "7", "metadata": {"interaction_type": "click", "item_id": "9"}}', "bad_event_id"),
    ('{"event_id": "0123456789abcdef01234567", "event_type": "interaction", "timestamp": "2025-01-01", '
     '"user_id": "7", "metadata": {"interaction_type": "click", "item_id": "9"}}', "bad_timestamp"),
    ('{"event_id": "0123456789abcdef01234567", "event_type": "interaction", "timestamp": "2025-01-01T10:00:00Z", '
     '"user_id": "7", "metadata": {"interaction_type": "purchase", "item_id": "9"}}', "bad_interaction_type"),
    ('{"event_id": "0123456789abcdef01234567", "event_type": "interaction", "timestamp": "2025-01-01T10:00:00Z", '
     '"user_id": "7", "session": "s", "metadata": {"interaction_type": "click", "item_id": "9"}}', "unexpected_field"),
    ('{"event_id": "0123456789abcdef01234567", "event_type": "interaction", "timestamp": "2025-01-01T10:00:00Z", "user_id": "7"}',
     "missing_field"),
    ('{"event_id": "0123456789abcdef01234567", "event_type": "feedback", "timestamp": "2025-01-01T10:00:00+02:00", '
     '"user_id": 7, "metadata": {"feedback_text": "ok", "recommendation_id": "r"}}', "bad_user_id"),
    ('{"event_id": "0123456789ABCDEF01234567", "event_type": "recommendation", "timestamp": "2025-01-01T10:00:00.5Z", '
     '"user_id": "7", "metadata": {"recommendation_items": ["1", "2"]}}', None),
    ('{"event_id": "0123456789abcdef01234567", "event_type": "recommendation", "timestamp": "2025-01-01T10:00:00Z", '
     '"user_id": "7", "metadata": {"recommendation_items": [1, 2]}}', "bad_metadata_type"),
    ('{"event_id": "0123456789abcdef01234567", "event_type": "feedback", "timestamp": "2025-01-01T10:00:00Z", '
     '"user_id": "7", "metadata": {"feedback_text": "' + "x" * 1001 + '", "recommendation_id": "r"}}', "feedback_too_long"),
    ('{"event_id": "0123456789abcdef01', "not_json_object"),
    ("ping", "not_json_object"),
]


def test_envelope_validation_cases(spark):
    df = spark.createDataFrame([(i, p) for i, (p, _) in enumerate(ENVELOPES)], "n int, payload string")
    got = {r.n: r.error for r in validate_envelopes(df).collect()}
    for i, (_, expected) in enumerate(ENVELOPES):
        assert got[i] == expected, (i, got[i], expected)


def test_stream_restart_adds_no_duplicates(spark, data_root):
    """Two runs over a growing source folder with one checkpoint give the batch result once."""
    work = tempfile.mkdtemp(prefix="ranklane-stream-")
    source = os.path.join(data_root, "sf0.01", "bus_messages.parquet")
    table = spark.read.parquet(source)
    first, second = table.randomSplit([0.5, 0.5], seed=7)
    os.makedirs(f"{work}/src")
    first.coalesce(1).write.parquet(f"{work}/part1")
    second.coalesce(1).write.parquet(f"{work}/part2")
    schema = table.schema
    for part in ("part1", "part2"):
        [f] = [x for x in os.listdir(f"{work}/{part}") if x.endswith(".parquet")]
        os.link(f"{work}/{part}/{f}", f"{work}/src/{part}.parquet")
        stream = spark.readStream.schema(schema).parquet(f"{work}/src")
        valid_q, reject_q = bus.start_feedback_ingest(stream, f"{work}/out", f"{work}/dead", f"{work}/ck")
        valid_q.awaitTermination()
        reject_q.awaitTermination()
    out = spark.read.parquet(f"{work}/out")
    keys = out.select("kafka_partition", "kafka_offset")
    assert keys.count() == keys.distinct().count()
    dead = spark.read.parquet(f"{work}/dead").count()
    feedback_topic = table.filter(F.col("topic") == "feedback-topic").count()
    assert out.count() + dead == feedback_topic


def test_rest_fetch_retries_pages_and_validates(spark):
    # made-up endpoint: the first call fails, then two pages of records and an empty page
    calls = {}

    def transport(url, params):
        key = (url, params.get("page"))
        calls[key] = calls.get(key, 0) + 1
        if params.get("page") == "1" and calls[key] == 1:
            raise ConnectionError("reset")
        pages = {"1": [{"ID": "1", "Name": "a", "URL": "u"}, {"id": "x", "name": "b", "url": "v"}], "2": [{"id": "3", "url": "w"}]}
        return 200, json.dumps(pages.get(params.get("page"), []))

    reqs = spark.createDataFrame([("r1", "http://example.invalid/items", "{}")], "request_id string, url string, params_json string")
    responses = rest.fetch(reqs.coalesce(1), transport, retries=2, page_param="page")
    valid, rejected = rest.validate(rest.records(responses), [("id", "bigint"), ("name", "string"), ("url", "string")])
    assert [(r.id, r.name) for r in valid.collect()] == [(1, "a")]
    assert sorted(r.errors[0] for r in rejected.collect()) == ["bad id", "missing name"]


def test_factor_training_lowers_loss_on_planted_data(spark):
    rng = np.random.default_rng(5)
    p, q = rng.normal(size=(30, 3)), rng.normal(size=(20, 3))
    rows = [(u, i, float(p[u] @ q[i])) for u in range(30) for i in range(20) if rng.random() < 0.6]
    df = spark.createDataFrame(rows, "user_id long, item_id long, rating double")
    _, _, hist = fx.train_factors(df, fx.SgdConfig(rank=3, epochs=6, lr=0.05, reg=0.0))
    losses = [r.loss for r in hist.orderBy("epoch").collect()]
    assert losses[-1] < losses[0]


def test_factor_changes_check_rank(spark):
    base = spark.createDataFrame([(1, [0.1, 0.2]), (2, [0.3, 0.4])], "user_id long, features array<double>")
    changes = spark.createDataFrame(
        [("insert", 3, [1.0, 1.0]), ("insert", 4, [1.0]), ("replace", 2, [9.0, 9.0]), ("delete", 1, None), ("delete", 8, None)],
        "op string, user_id long, features array<double>",
    )
    table, rejects = fx.apply_factor_changes(base, changes, "user_id", 2)
    assert {r.user_id: r.features for r in table.collect()} == {2: [9.0, 9.0], 3: [1.0, 1.0]}
    assert {(r.user_id, r.reason) for r in rejects.collect()} == {(4, "wrong_length"), (8, "not_found")}


def test_merge_sources_reports_unreadable(spark):
    work = tempfile.mkdtemp(prefix="ranklane-merge-")
    spark.createDataFrame([(1, "a")], "item_id long, genre string").write.parquet(f"{work}/a")
    spark.createDataFrame([(2,)], "item_id long").write.parquet(f"{work}/b")
    merged, skipped = warehouse.merge_sources(spark, [f"{work}/a", f"{work}/missing", f"{work}/b"], skip_unreadable=True)
    assert skipped == [f"{work}/missing"]
    assert sorted((r.item_id, r.genre, r.source_index) for r in merged.collect()) == [(1, "a", 0), (2, None, 2)]
    with pytest.raises(Exception):
        warehouse.merge_sources(spark, [f"{work}/missing"])


def test_running_request_metrics_equal_batch(spark, data_root):
    """The complete-mode stream's newest snapshot equals the batch metrics."""
    work = tempfile.mkdtemp(prefix="ranklane-metrics-")
    base = os.path.join(data_root, "sf0.01")
    query = bus.start_request_metrics(bus.stream_table(spark, base, "request_log"), f"{work}/out", f"{work}/ck", available_now=True)
    query.awaitTermination()
    streamed = bus.latest_snapshot(spark, f"{work}/out")
    batch = bus.request_metrics(spark.read.parquet(os.path.join(base, "request_log.parquet")))
    cols = ["endpoint", "total_requests", "successes", "failures"]
    assert streamed.select(*cols).exceptAll(batch.select(*cols)).count() == 0
    assert batch.select(*cols).exceptAll(streamed.select(*cols)).count() == 0


def test_grouped_scaling_methods(spark):
    df = spark.createDataFrame([("a", 1.0), ("a", 3.0), ("a", 5.0), ("b", 2.0), ("b", 2.0), (None, 4.0)], "g string, x double")
    from ranklane.operators.cleaning import scale_by_group

    mm = {(r.g, r.x): r.scaled for r in scale_by_group(df, "x", "g", "minmax").collect()}
    assert mm[("a", 3.0)] == pytest.approx(0.5) and mm[("b", 2.0)] == 2.0 and mm[(None, 4.0)] == 4.0
    z = {(r.g, r.x): r.scaled for r in scale_by_group(df, "x", "g", "zscore").collect()}
    assert z[("a", 5.0)] == pytest.approx(2.0 / np.std([1.0, 3.0, 5.0]))
    rb = {(r.g, r.x): r.scaled for r in scale_by_group(df, "x", "g", "robust").collect()}
    assert rb[("a", 5.0)] == pytest.approx((5.0 - 1.0) / (5.0 - 1.0))


def test_keyed_json_object_rows(spark):
    from ranklane.sources.formats import keyed_object_rows

    # made-up profile document keyed by user id
    doc = spark.createDataFrame([('{"7": {"age": 30, "city": "x"}, "9": {"age": null, "city": "y"}}',)], "doc string")
    rows = {r.user_id: (r.age, r.city) for r in keyed_object_rows(doc, "doc", "struct<age:int,city:string>", "user_id").collect()}
    assert rows == {"7": (30, "x"), "9": (None, "y")}


def test_range_anomalies_stream_equals_batch(spark, data_root):
    from ranklane.plans import ensembles

    work = tempfile.mkdtemp(prefix="ranklane-anomalies-")
    base = os.path.join(data_root, "sf0.01")
    query = bus.start_range_anomalies(bus.stream_table(spark, base, "candidate_scores"), f"{work}/out", f"{work}/ck")
    query.awaitTermination()
    streamed = spark.read.parquet(f"{work}/out")
    batch = ensembles.prediction_range_anomalies(spark, base)
    assert streamed.exceptAll(batch).count() == 0 and batch.exceptAll(streamed).count() == 0


def test_windowed_alerts_over_streamed_log_equal_batch(spark, data_root):
    from ranklane.plans import monitoring

    work = tempfile.mkdtemp(prefix="ranklane-alerts-")
    base = os.path.join(data_root, "sf0.01")
    query = bus.start_request_log(bus.stream_table(spark, base, "request_log"), f"{work}/log", f"{work}/ck")
    query.awaitTermination()
    streamed = monitoring.window_alerts(spark.read.parquet(f"{work}/log"))
    batch = monitoring.windowed_alerts(spark, base)
    assert streamed.exceptAll(batch).count() == 0 and batch.exceptAll(streamed).count() == 0


def test_filter_iqr_keeps_nulls(spark):
    from ranklane.operators.cleaning import filter_iqr

    df = spark.createDataFrame([(float(x),) for x in [1, 2, 3, 4, 100]] + [(None,)], "x double")
    kept = sorted((r.x is None, r.x or 0) for r in filter_iqr(df, "x").collect())
    assert kept == [(False, 1.0), (False, 2.0), (False, 3.0), (False, 4.0), (True, 0)]


def test_feedback_stats_stream_equals_batch(spark, data_root):
    from ranklane.plans.feedback_loop import feedback_summary

    work = tempfile.mkdtemp(prefix="ranklane-fbstats-")
    base = os.path.join(data_root, "sf0.01")
    query = bus.start_feedback_stats(bus.stream_table(spark, base, "feedback"), f"{work}/out", f"{work}/ck", available_now=True)
    query.awaitTermination()
    streamed = bus.latest_snapshot(spark, f"{work}/out").select("user_id", "feedback_count")
    _, _, batch = feedback_summary(spark.read.parquet(os.path.join(base, "feedback.parquet")))
    batch = batch.select("user_id", "feedback_count")
    assert streamed.exceptAll(batch).count() == 0 and batch.exceptAll(streamed).count() == 0


def test_recommended_conf_scales_with_input():
    from ranklane.session import recommended_conf

    small = recommended_conf(10 * 1024**3, 4, 10)
    huge = recommended_conf(100 * 1024**4, 8, 1000)
    assert int(small["spark.sql.shuffle.partitions"]) == 120
    assert int(huge["spark.sql.shuffle.partitions"]) == 100 * 1024**4 // (256 * 1024**2)
    assert huge["spark.sql.adaptive.skewJoin.enabled"] == "true"


def test_latest_by_matches_pandas(spark):
    """Latest row per key (ties on time broken by the higher id) checked with pandas on random rows."""
    import pandas as pd
    from ranklane.functions.frames import latest_by

    rng = np.random.default_rng(11)
    n = 500
    pdf = pd.DataFrame({
        "k": rng.integers(0, 40, n), "t": rng.integers(0, 5, n), "id": rng.permutation(n), "v": rng.normal(size=n),
    })
    df = spark.createDataFrame(pdf)
    got = {r.k: (r.t, r.id, r.v) for r in latest_by(df, ["k"], ["t", "id"], ["t", "id", "v"]).collect()}
    want = pdf.sort_values(["k", "t", "id"]).groupby("k").tail(1)
    assert len(got) == len(want)
    for row in want.itertuples():
        assert got[row.k][:2] == (row.t, row.id) and got[row.k][2] == pytest.approx(row.v)


def test_routing_tables_cover_every_message(spark, data_root):
    from ranklane.plans import events

    base = os.path.join(data_root, "sf0.01")
    out = tempfile.mkdtemp(prefix="ranklane-routing-") + "/run"
    checked = events.route_events(spark, spark.read.parquet(os.path.join(base, "bus_messages.parquet")), out)
    routed = spark.read.parquet(f"{out}/events")
    dead = spark.read.parquet(f"{out}/dead_letter")
    total = spark.read.parquet(os.path.join(base, "bus_messages.parquet")).count()
    assert routed.count() + dead.count() == total == checked.count()
    assert {r.route for r in routed.select("route").distinct().collect()} <= {"interaction", "feedback", "recommendation"}
    assert dead.filter(F.col("payload").isNull() | F.col("error").isNull()).count() == 0


def test_streamed_event_log_dedups_like_batch(spark, data_root):
    from ranklane.operators.events import first_copies
    from ranklane.plans import events

    work = tempfile.mkdtemp(prefix="ranklane-eventlog-")
    base = os.path.join(data_root, "sf0.01")
    query = bus.start_event_log(bus.stream_table(spark, base, "bus_messages"), f"{work}/log", f"{work}/ck")
    query.awaitTermination()
    log = spark.read.parquet(f"{work}/log").select(
        "event_id", "event_type", "user_id", "item_id", "event_ts", "broker_ts", "topic", "kafka_partition", "kafka_offset"
    )
    streamed = first_copies(log).select("event_id", "event_type", "user_id", "item_id", "event_ts", "broker_ts", "copies")
    batch = events.deduplicate_events(spark, base)
    assert streamed.exceptAll(batch).count() == 0 and batch.exceptAll(streamed).count() == 0


def test_blocked_threshold_matches_brute_force(spark):
    rng = np.random.default_rng(2)
    left = [(int(i), rng.normal(size=3).tolist()) for i in range(11)]
    right = [(int(j) + 100, rng.normal(size=3).tolist()) for j in range(29)]
    got = fx.blocked_top_k(
        spark.createDataFrame(left, "a long, features array<double>"), spark.createDataFrame(right, "b long, features array<double>"),
        None, "a", "b", "a", "b", threshold=0.5, rows_per_block=4,
    ).collect()
    want = {(i, j) for i, u in left for j, v in right if float(np.dot(u, v)) > 0.5}
    assert {(r.a, r.b) for r in got} == want
