"""Structured Streaming jobs over the message bus and the request log.

Each job reads its source as a stream and writes to a checkpointed file sink.
The file sink commits every micro-batch through its metadata log, so a restart
from the checkpoint neither loses nor repeats rows (exactly once), and readers
of the sink folder only ever see committed batches.

Windowed metrics are computed from these exactly-once logs rather than emitted
by append-mode window aggregates: events may arrive days after their event
time, and an append-mode window is only emitted once the watermark passes it,
so a finite replay would never emit the newest windows. State that must be
bounded, such as the memory of retried sends, is bounded by a watermark on
broker time.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ranklane.operators import events as ev
from ranklane.sources.tables import table_path


def stream_table(spark: SparkSession, base_dir: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read ``<base_dir>/<name>.parquet`` as a file stream with its stored schema.

    The path is given as a one-character glob so the file source accepts a
    single Parquet file as well as a folder of files.
    """
    path = table_path(base_dir, name)
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path[:-1] + "[" + path[-1] + "]")


def _start(df: DataFrame, out: str, checkpoint: str, available_now: bool, partition_by: list[str] | None = None) -> StreamingQuery:
    writer = df.writeStream.format("parquet").option("checkpointLocation", checkpoint).outputMode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start(out)


def start_event_log(messages: DataFrame, out: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Every valid envelope (all copies) with its parsed fields, partitioned by route."""
    events = ev.valid_events(messages).select(
        "event_id", "event_type", "route", F.col("user_id_text").alias("user_id"), F.col("item_id_text").alias("item_id"),
        "interaction_type", "event_ts", "broker_ts", "topic", "kafka_partition", "kafka_offset",
    )
    return _start(events, out, checkpoint, available_now, ["route"])


def start_feedback_ingest(
    messages: DataFrame, out: str, dead_letter: str, checkpoint: str, available_now: bool = True
) -> tuple[StreamingQuery, StreamingQuery]:
    """Flat feedback messages: valid rows to ``out``, rejects with their raw payload to ``dead_letter``.

    Two queries over the same source, each with its own checkpoint, so each sink
    is exactly once on its own.
    """
    parsed = ev.parse_flat_feedback(messages.filter(F.col("topic") == "feedback-topic"))
    valid = parsed.filter(F.col("error").isNull() & (F.col("_task") >= 0)).select(
        "kafka_partition", "kafka_offset", "user_id", "recommendation_id", "feedback_text", "feedback_date", "feedback_ts"
    )
    rejected = parsed.filter(F.col("error").isNotNull() & (F.col("_task") >= 0)).select(
        "topic", "kafka_partition", "kafka_offset", "broker_ts", "payload", "error"
    )
    return (
        _start(valid, out, checkpoint + "/valid", available_now),
        _start(rejected, dead_letter, checkpoint + "/dead_letter", available_now),
    )


def per_minute_throughput(events: DataFrame, time_col: str = "event_ts", user_col: str = "user_id") -> DataFrame:
    """Events, events per second and distinct users per tumbling one-minute window of ``time_col``."""
    w = F.window(time_col, "1 minute")
    counts = events.groupBy(w.alias("w")).agg(
        F.count(F.lit(1)).alias("events"), F.countDistinct(user_col).alias("distinct_users")
    )
    return counts.select(
        F.col("w.start").alias("window_start"),
        F.col("w.end").alias("window_end"),
        "events",
        (F.col("events") / F.lit(60.0)).alias("rate_per_sec"),
        "distinct_users",
    )


def user_sessions(events: DataFrame, gap: str = "INTERVAL 30 MINUTES") -> DataFrame:
    """Sessions per user: an event belongs to the session of the one before it if it follows within ``gap``.

    Sessions are first built inside each UTC day and then joined over midnight,
    so the events of a very busy user are spread over as many tasks as days.
    """
    day = F.floor(F.unix_micros("event_ts") / F.lit(86_400_000_000))
    by_day = Window.partitionBy("user_id", "_day").orderBy("event_ts", "event_id")
    apart = F.coalesce(F.col("event_ts") - F.lag("event_ts").over(by_day) > F.expr(gap), F.lit(True))
    rows = events.withColumn("_day", day).withColumn("_apart", apart)
    rows = rows.withColumn("_part", F.last(F.when(F.col("_apart"), F.col("event_ts")), ignorenulls=True).over(by_day))
    parts = rows.groupBy("user_id", "_part").agg(F.max("event_ts").alias("_end"))
    by_user = Window.partitionBy("user_id").orderBy("_part")
    new = F.coalesce(F.col("_part") - F.lag("_end").over(by_user) > F.expr(gap), F.lit(True))
    parts = parts.withColumn("_new", new).withColumn("session_start", F.last(F.when(F.col("_new"), F.col("_part")), ignorenulls=True).over(by_user))
    kind = F.col("interaction_type")
    return rows.join(parts.select("user_id", "_part", "session_start"), ["user_id", "_part"]).groupBy("user_id", "session_start").agg(
        F.max("event_ts").alias("session_end"), F.count(F.lit(1)).alias("events"), F.count_if(kind == "view").alias("views"),
        F.count_if(kind == "click").alias("clicks"), F.count_if(kind == "like").alias("likes"), F.countDistinct("item_id").alias("items"),
    )


def request_metrics(requests: DataFrame) -> DataFrame:
    """Totals, successes, failures, error percentage and mean latency per endpoint (batch or streaming frame)."""
    counts = requests.groupBy("endpoint").agg(
        F.count(F.lit(1)).alias("total_requests"),
        F.count_if(F.col("failed")).alias("failures"),
        F.avg("latency_ms").alias("mean_latency_ms"),
    )
    return counts.select(
        "endpoint",
        "total_requests",
        (F.col("total_requests") - F.col("failures")).alias("successes"),
        "failures",
        (F.lit(100.0) * F.col("failures") / F.col("total_requests")).alias("error_pct"),
        "mean_latency_ms",
    )


def start_complete_snapshots(aggregated: DataFrame, out: str, checkpoint: str, available_now: bool = False) -> StreamingQuery:
    """Run a streaming aggregate in complete mode, writing each trigger's full table to ``batch=<id>/attempt=<uuid>``.

    Nothing is ever deleted; read the current table with :func:`latest_snapshot`.
    """

    def write_snapshot(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("errorifexists").parquet(f"{out}/batch={batch_id:012d}/attempt={uuid.uuid4().hex}")

    writer = aggregated.writeStream.outputMode("complete").option("checkpointLocation", checkpoint).foreachBatch(write_snapshot)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def start_keyed_updates(aggregated: DataFrame, out: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Run a streaming aggregate whose state is kept per key: each trigger writes the rows of the keys it touched.

    Without a watermark no row is ever too late. State that outgrows memory needs
    the session's RocksDB state store. Read the current table with :func:`current_rows`.
    """

    def write_changes(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("errorifexists").parquet(f"{out}/batch={batch_id:012d}/attempt={uuid.uuid4().hex}")

    writer = aggregated.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(write_changes)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def current_rows(spark: SparkSession, out: str, key: str) -> DataFrame:
    """The newest row of every key that :func:`start_keyed_updates` wrote; a replayed batch has equal rows."""
    written = spark.read.parquet(out)
    columns = [c for c in written.columns if c not in (key, "batch", "attempt")]
    last = F.max_by(F.struct(*columns), F.struct("batch", "attempt")).alias("_row")
    return written.groupBy(key).agg(last).select(key, "_row.*")


def start_feedback_stats(feedback: DataFrame, out: str, checkpoint: str, available_now: bool = False) -> StreamingQuery:
    """Running per-user feedback summary (valid rows: count, mean, sample deviation) as complete snapshots."""
    ok = F.col("user_id").isNotNull() & F.col("item_id").isNotNull() & F.col("rating").isNotNull()
    stats = feedback.filter(ok).groupBy("user_id").agg(
        F.count(F.lit(1)).alias("feedback_count"),
        F.avg("rating").alias("average_rating"),
        F.coalesce(F.stddev_samp("rating"), F.lit(0.0)).alias("rating_stddev"),
    )
    return start_complete_snapshots(stats, out, checkpoint, available_now)


def start_request_metrics(requests: DataFrame, out: str, checkpoint: str, available_now: bool = False) -> StreamingQuery:
    """Cumulative per-endpoint metrics, re-emitted every minute (complete mode).

    Each trigger's full table is written to a new folder
    ``batch=<id>/attempt=<uuid>``; nothing is ever deleted. A batch replayed
    after a restart writes an identical table under another attempt, and readers
    take one attempt of the newest batch.
    """
    return start_complete_snapshots(request_metrics(requests), out, checkpoint, available_now)


def latest_snapshot(spark: SparkSession, out: str) -> DataFrame:
    """The newest committed ``batch=<id>`` folder written by :func:`start_complete_snapshots` (one attempt of it)."""
    listing = spark.read.parquet(out)
    newest = listing.groupBy().agg(F.max_by("attempt", F.struct(F.col("batch"), -F.hash("attempt"))).alias("attempt"), F.max("batch").alias("batch"))
    return listing.join(newest, ["batch", "attempt"]).drop("batch", "attempt")


def start_range_anomalies(candidates: DataFrame, out: str, checkpoint: str, lo: float = 0.0, hi: float = 5.0,
                          sources: tuple[str, ...] = ("cf", "mf"), available_now: bool = True) -> StreamingQuery:
    """Rating-scale candidate scores outside [lo, hi], appended as they arrive (stateless, exactly once)."""
    flagged = candidates.filter(F.col("source").isin(*sources) & F.col("score").isNotNull() & ((F.col("score") < lo) | (F.col("score") > hi)))
    return _start(flagged.select("user_id", "item_id", "source", "model_version", "score"), out, checkpoint, available_now)


def start_request_log(requests: DataFrame, out: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """The request log appended to an exactly-once table, partitioned by UTC day, for windowed alerts."""
    day = F.date_from_unix_date(F.floor(F.unix_micros("ts") / F.lit(86_400_000_000)).cast("int"))
    return _start(requests.withColumn("day", day), out, checkpoint, available_now, ["day"])
