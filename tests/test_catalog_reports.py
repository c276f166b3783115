"""Keys with very many rows: results don't change when their rows are cut into parts. All rows are made up for the tests."""

import collections
import datetime as dt
import itertools

import numpy as np
import pytest

from ranklane.functions.frames import running_sums
from ranklane.plans.training_data import known_before

DAY = dt.datetime(2025, 1, 1)


@pytest.fixture
def many_ranges(spark):
    """Small ranges stay apart, so that one key spans several of them."""
    setting = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(setting, "false")
    yield
    spark.conf.unset(setting)


def test_running_sums_over_a_key_in_many_ranges(spark, many_ranges):
    rng = np.random.default_rng(1)
    rows = [(0 if rng.random() < 0.8 else k % 5, k, int(rng.integers(9))) for k in range(500)]
    got = {r["at"]: r["v"] for r in running_sums(spark.createDataFrame(rows, "key long, at long, v long"), ["key"], ["at"], ["v"]).collect()}
    sums = collections.Counter()
    for key, at, v in rows:
        sums[key] += v
        assert got[at] == sums[key]


def test_later_rows_change_no_earlier_example(spark, many_ranges):
    rng = np.random.default_rng(4)
    at = lambda n, first, last: [DAY + dt.timedelta(hours=int(h)) for h in rng.integers(first, last, n)]
    ratings = [(k, int(rng.integers(4)), int(rng.integers(5)), float(rng.integers(1, 6)), t) for k, t in enumerate(at(120, 0, 900))]
    other = [(int(rng.integers(4)), int(rng.integers(5)), t) for t in at(300, 0, 900)]

    def examples(until):
        now = DAY + dt.timedelta(hours=until)
        facts = spark.createDataFrame([r for r in other if r[2] < now], "user_id long, item_id long, at timestamp")
        rated = spark.createDataFrame([r for r in ratings if r[4] < now], "rating_id long, user_id long, item_id long, rating double, rating_date timestamp")
        return {r["rating_id"]: tuple(r) for r in known_before(rated, facts, facts).collect()}

    early, late = examples(450), examples(900)
    assert 0 < len(early) < len(late) == 120 and all(late[k] == row for k, row in early.items())
