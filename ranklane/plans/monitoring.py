"""Serving monitor and stream-fed metrics: request metrics, windowed alerts, interaction throughput, feedback ingest."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ranklane.plans.events import _FIRST_COPIES_CTE, _VALIDATION_CTE
from ranklane.operators.events import first_copies
from ranklane.session import materialize, new_output_path
from ranklane.sources import read_table
from ranklane.streaming import bus

# Alert thresholds: mean latency in ms, error rate, requests per minute.
LATENCY_ALERT_MS = 200.0
ERROR_RATE_ALERT = 0.05
VOLUME_ALERT = 100_000


def request_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Totals, successes, failures, error percentage and true mean latency per endpoint over the request log."""
    return bus.request_metrics(read_table(spark, base_dir, "request_log"))


REQUEST_METRICS_SQL = """
SELECT endpoint, count(*) AS total_requests, count(*) - count(*) FILTER (WHERE failed) AS successes,
       count(*) FILTER (WHERE failed) AS failures, 100.0 * count(*) FILTER (WHERE failed) / count(*) AS error_pct,
       avg(latency_ms) AS mean_latency_ms
FROM request_log GROUP BY endpoint
"""


def windowed_alerts(spark: SparkSession, base_dir: str, out: str | None = None, files_per_batch: int | None = None) -> DataFrame:
    """Per one-minute window of request time: throughput, latency, error rate and alert flags.

    With an ``out`` folder the log is read as a stream: a call reads only files
    that earlier calls have not seen, and updates only the windows they touch.
    """
    if out is None:
        return window_alerts(read_table(spark, base_dir, "request_log"))
    log = bus.stream_table(spark, base_dir, "request_log", files_per_batch)
    bus.start_keyed_updates(window_alerts(log), f"{out}/windows", f"{out}/checkpoint").awaitTermination()
    return bus.current_rows(spark, f"{out}/windows", "window_start")


def window_alerts(log: DataFrame) -> DataFrame:
    """The per-minute alert table of a request log (the raw table or the log a stream appends to)."""
    w = F.window("ts", "1 minute")
    agg = log.groupBy(w.alias("w")).agg(
        F.count(F.lit(1)).alias("requests"),
        F.avg("latency_ms").alias("mean_latency_ms"),
        F.count_if(F.col("failed")).alias("_failed"),
    )
    error_rate = F.col("_failed") / F.col("requests")
    return agg.select(
        F.col("w.start").alias("window_start"),
        F.col("w.end").alias("window_end"),
        "requests",
        (F.col("requests") / F.lit(60.0)).alias("rate_per_sec"),
        "mean_latency_ms",
        error_rate.alias("error_rate"),
        F.coalesce(F.col("mean_latency_ms") > LATENCY_ALERT_MS, F.lit(False)).alias("latency_alert"),
        (error_rate > ERROR_RATE_ALERT).alias("error_alert"),
        (F.col("requests") > VOLUME_ALERT).alias("volume_alert"),
    )


WINDOWED_ALERTS_SQL = """
WITH w AS (
  SELECT time_bucket(INTERVAL 1 MINUTE, ts) AS window_start, count(*) AS requests, avg(latency_ms) AS mean_latency_ms,
         count(*) FILTER (WHERE failed) / count(*) AS error_rate
  FROM request_log GROUP BY 1
)
SELECT window_start, window_start + INTERVAL 1 MINUTE AS window_end, requests, requests / 60.0 AS rate_per_sec,
       mean_latency_ms, error_rate, coalesce(mean_latency_ms > 200, false) AS latency_alert,
       error_rate > 0.05 AS error_alert, requests > 100000 AS volume_alert
FROM w
"""


def interaction_throughput(spark: SparkSession, base_dir: str, out: str | None = None, files_per_batch: int | None = None) -> DataFrame:
    """Interaction events per one-minute window of event time, fed by the bus read as a stream.

    The stream appends every valid message to a checkpointed, exactly-once log.
    The first copy of each event is picked from that log, and windows are counted
    over it, so neither retried sends nor events days late, nor the order of the
    files, change a count. A later call with the same ``out`` folder reads only new files.
    """
    out = out or new_output_path(spark, "interaction_throughput")
    query = bus.start_event_log(bus.stream_table(spark, base_dir, "bus_messages", files_per_batch), f"{out}/events", f"{out}/checkpoint")
    query.awaitTermination()
    log = spark.read.parquet(f"{out}/events").filter(F.col("event_type") == "interaction")
    return bus.per_minute_throughput(first_copies(log))


INTERACTION_THROUGHPUT_SQL = "WITH " + _VALIDATION_CTE + """,
firsts AS (
  SELECT * FROM v WHERE error IS NULL AND etype = 'interaction'
  QUALIFY row_number() OVER (PARTITION BY eid ORDER BY broker_ts, topic, kafka_partition, kafka_offset) = 1
),
w AS (
  SELECT time_bucket(INTERVAL 1 MINUTE, TRY_CAST(ts_text AS TIMESTAMPTZ)) AS window_start, count(*) AS events,
         count(DISTINCT user_text) AS distinct_users
  FROM firsts GROUP BY 1
)
SELECT window_start, window_start + INTERVAL 1 MINUTE AS window_end, events, events / 60.0 AS rate_per_sec, distinct_users FROM w
"""


def user_sessions(spark: SparkSession, base_dir: str, out: str | None = None, files_per_batch: int | None = None) -> DataFrame:
    """User sessions from the bus read as a stream; a pause of over 30 minutes starts a new one.

    The stream appends to an exactly-once event log, and sessions are built over
    the whole log, so late, repeated and disordered events all find their
    place. A later call with the same ``out`` folder reads only new files.
    """
    out = out or new_output_path(spark, "user_sessions")
    bus.start_event_log(bus.stream_table(spark, base_dir, "bus_messages", files_per_batch), f"{out}/events", f"{out}/checkpoint").awaitTermination()
    log = spark.read.parquet(f"{out}/events").filter(F.col("event_type") == "interaction")
    return materialize(bus.user_sessions(first_copies(log)), "sessions")


USER_SESSIONS_SQL = "WITH " + _VALIDATION_CTE + _FIRST_COPIES_CTE + """,
e AS (SELECT user_text AS user_id, TRY_CAST(ts_text AS TIMESTAMPTZ) AS ts, itype, item_text, eid FROM firsts WHERE etype = 'interaction'),
g AS (SELECT *, coalesce(ts - lag(ts) OVER (PARTITION BY user_id ORDER BY ts, eid) > INTERVAL 30 MINUTE, true) AS apart FROM e),
n AS (SELECT *, count(*) FILTER (WHERE apart) OVER (PARTITION BY user_id ORDER BY ts, eid ROWS UNBOUNDED PRECEDING) AS session FROM g)
SELECT user_id, min(ts) AS session_start, max(ts) AS session_end, count(*) AS events, count(*) FILTER (WHERE itype = 'view') AS views,
       count(*) FILTER (WHERE itype = 'click') AS clicks, count(*) FILTER (WHERE itype = 'like') AS likes, count(DISTINCT item_text) AS items
FROM n GROUP BY user_id, session
"""


def feedback_ingest_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Feedback topic consumed as a stream from the start: valid flat messages inserted, the rest dead-lettered."""
    out = new_output_path(spark, "feedback_ingest")
    valid_q, reject_q = bus.start_feedback_ingest(
        bus.stream_table(spark, base_dir, "bus_messages"), f"{out}/feedback", f"{out}/dead_letter", f"{out}/checkpoint"
    )
    valid_q.awaitTermination()
    reject_q.awaitTermination()
    return spark.read.parquet(f"{out}/feedback")


FEEDBACK_INGEST_STREAM_SQL = r"""
WITH m AS (SELECT *, TRY_CAST(payload AS JSON) AS j FROM bus_messages WHERE topic = 'feedback-topic'),
ok AS (
  SELECT kafka_partition, kafka_offset,
         json_extract_string(j, '$.user_id') AS user_id, json_extract_string(j, '$.recommendation_id') AS recommendation_id,
         json_extract_string(j, '$.feedback_text') AS feedback_text, json_extract_string(j, '$.feedback_date') AS feedback_date
  FROM m
  WHERE json_type(j) = 'OBJECT' AND json_type(j, '$.user_id') = 'VARCHAR' AND json_type(j, '$.recommendation_id') = 'VARCHAR'
    AND json_type(j, '$.feedback_text') = 'VARCHAR' AND json_type(j, '$.feedback_date') = 'VARCHAR'
)
SELECT kafka_partition, kafka_offset, user_id, recommendation_id, feedback_text, feedback_date,
       CASE WHEN regexp_full_match(feedback_date, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
            THEN timezone('UTC', TRY_STRPTIME(feedback_date, '%Y-%m-%d %H:%M:%S')) END AS feedback_ts
FROM ok
"""
