"""Updates of a stored ratings table: right rows, and only the parts that change are rewritten."""

import datetime as dt
import os

from ranklane.plans import feedback_loop as loop
from ranklane.session import new_output_path

SCHEMA = "user_id long, item_id long, rating double, updated_at timestamp, write_id long"


def at(day):
    return dt.datetime(2025, 1, day)


def files(path):
    """Data files with their sizes and times, by part."""
    out = {}
    for folder, _, names in os.walk(path.removeprefix("file:")):
        own = {(n, os.stat(os.path.join(folder, n)).st_mtime_ns) for n in names if n.endswith(".parquet")}
        if own:
            out[int(folder.rpartition("=")[2])] = own
    return out


def test_only_parts_with_updates_are_rewritten(spark):
    base = [(u, i, float(1 + (u + i) % 5), at(2), u * 10 + i) for u in range(200) for i in range(3)]
    path = new_output_path(spark, "test_ratings")
    loop.create_ratings_table(spark.createDataFrame(base, SCHEMA), path)
    before = files(path)
    updates = [(7, 0, 5.0, at(3), 1), (7, 1, 0.0, at(3), 2), (7, 2, 1.0, at(1), 3), (999, 1, 2.0, at(3), 4)]
    changed = loop.update_ratings_table(path, spark.createDataFrame(updates, SCHEMA))
    after = files(path)
    assert 1 <= len(changed) <= 2 and len(before) > 40
    assert {p for p in after if after[p] != before.get(p)} == set(changed)
    # A write older than the deletion does not bring the pair back; a newer one does.
    loop.update_ratings_table(path, spark.createDataFrame([(7, 1, 4.0, at(2), 9)], SCHEMA))
    stored = {(r["user_id"], r["item_id"]): r["rating"] for r in spark.read.parquet(path).filter("rating != 0").collect()}
    want = {(u, i): r for u, i, r, _, _ in base} | {(7, 0): 5.0, (999, 1): 2.0}
    del want[7, 1]
    assert stored == want
    assert loop.update_ratings_table(path, spark.createDataFrame([], SCHEMA)) == []


def test_a_user_without_ratings_left(spark):
    path = new_output_path(spark, "test_ratings")
    loop.create_ratings_table(spark.createDataFrame([(1, 1, 3.0, at(1), 1)], SCHEMA), path)
    loop.update_ratings_table(path, spark.createDataFrame([(1, 1, 0.0, at(2), 2)], SCHEMA))
    assert spark.read.parquet(path).filter("rating != 0").count() == 0
