"""Streams with state per key equal the batch result over several files and a restart."""

import os
import shutil
import tempfile

import pytest

from ranklane.plans import events, monitoring
from tests.oracle import normalise


@pytest.mark.parametrize("query,table", [(monitoring.windowed_alerts, "request_log"), (events.deduplicate_events, "bus_messages")])
def test_stream_equals_batch_after_a_restart(spark, sf_small, query, table):
    work = tempfile.mkdtemp(prefix="ranklane-stream-")
    folder = os.path.join(work, "in", f"{table}.parquet")
    parts = os.path.join(work, "parts")
    # Rows dealt at random, so that windows and retried sends span files.
    spark.read.parquet(os.path.join(sf_small, f"{table}.parquet")).repartition(4).write.parquet(parts)
    files = sorted(f for f in os.listdir(parts) if f.endswith(".parquet"))
    os.makedirs(folder)
    out = os.path.join(work, "out")
    for first, last in ((0, 3), (3, 4)):
        for name in files[first:last]:
            shutil.copy(os.path.join(parts, name), folder)
        assert _same(query(spark, os.path.join(work, "in"), out, 1), query(spark, os.path.join(work, "in")))


def _same(a, b):
    x, y = (normalise(t.select(*sorted(t.columns)).toPandas()) for t in (a, b))
    return len(x) == len(y) and all(p == pytest.approx(q) if isinstance(p, float) else p == q for r, s in zip(x, y) for p, q in zip(r, s))
