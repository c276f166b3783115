"""Message-bus queries: envelope validation and routing, retried-send dedup, click-through and republishing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ranklane.functions.exprs import parse_utc
from ranklane.functions.frames import spread_rows
from ranklane.operators import events as ev
from ranklane.session import materialize, new_output_path
from ranklane.sources import read_table
from ranklane.streaming import bus

FEEDBACK_TOPIC = "feedback-topic"


def bus_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    """The message dump, spread over the cluster for the per-row JSON parsing."""
    return spread_rows(read_table(spark, base_dir, "bus_messages"))
INTERACTION_TOPIC = "interaction-topic"


def route_events(spark: SparkSession, messages: DataFrame, out: str) -> DataFrame:
    """Validate once, then write valid events partitioned by route and rejects with their raw payload.

    The checked messages are written once as a table, and both outputs (and
    the returned routing table) read that table, so each payload is parsed once.
    Layout: ``<out>/events/route=<type>/`` and ``<out>/dead_letter/``.
    """
    checked = materialize(ev.validate_envelopes(messages).drop("_task"), "checked_messages")
    checked.filter(F.col("error").isNull()).drop("error", "payload").write.mode("errorifexists").partitionBy("route").parquet(f"{out}/events")
    checked.filter(F.col("error").isNotNull()).select(
        "topic", "kafka_partition", "kafka_offset", "broker_ts", "payload", "error"
    ).write.mode("errorifexists").parquet(f"{out}/dead_letter")
    return checked


def event_validation_routing(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every bus message checked against the event envelope schema, routed to its event type or the dead-letter table."""
    checked = route_events(spark, bus_messages(spark, base_dir), new_output_path(spark, "event_routing"))
    return checked.select("topic", "kafka_partition", "kafka_offset", "event_id", "event_type", "route", "error")


# DuckDB mirror of the envelope checks, in the same order.
_VALIDATION_CTE = r"""
m AS (SELECT *, TRY_CAST(payload AS JSON) AS j FROM bus_messages),
f AS (
  SELECT *,
    CASE WHEN json_type(j) = 'OBJECT' THEN json_keys(j) END AS keys,
    CASE WHEN json_type(j, '$.event_id') = 'VARCHAR' THEN json_extract_string(j, '$.event_id') END AS eid,
    CASE WHEN json_type(j, '$.event_type') = 'VARCHAR' THEN json_extract_string(j, '$.event_type') END AS etype,
    CASE WHEN json_type(j, '$.timestamp') = 'VARCHAR' THEN json_extract_string(j, '$.timestamp') END AS ts_text,
    CASE WHEN json_type(j, '$.metadata.interaction_type') = 'VARCHAR' THEN json_extract_string(j, '$.metadata.interaction_type') END AS itype,
    CASE WHEN json_type(j, '$.metadata.feedback_text') = 'VARCHAR' THEN json_extract_string(j, '$.metadata.feedback_text') END AS ftext,
    CASE WHEN json_type(j, '$.metadata.item_id') = 'VARCHAR' THEN json_extract_string(j, '$.metadata.item_id') END AS item_text,
    CASE WHEN json_type(j, '$.user_id') = 'VARCHAR' THEN json_extract_string(j, '$.user_id') END AS user_text,
    CASE WHEN json_type(j, '$.metadata') = 'OBJECT' THEN json_keys(j, '$.metadata') END AS mkeys,
    json_type(j, '$.metadata.recommendation_items') = 'ARRAY'
      AND len(list_filter(json_extract(j, '$.metadata.recommendation_items[*]'), lambda e: json_type(e) <> 'VARCHAR')) = 0 AS items_ok
  FROM m
),
v AS (
  SELECT *,
    CASE
      WHEN keys IS NULL THEN 'not_json_object'
      WHEN NOT list_has_all(keys, ['event_id', 'event_type', 'timestamp', 'user_id', 'metadata']) THEN 'missing_field'
      WHEN len(list_filter(keys, lambda k: k NOT IN ('event_id', 'event_type', 'timestamp', 'user_id', 'metadata'))) > 0 THEN 'unexpected_field'
      WHEN eid IS NULL OR NOT regexp_full_match(eid, '[0-9a-fA-F]{24}') THEN 'bad_event_id'
      WHEN etype IS NULL OR etype NOT IN ('interaction', 'feedback', 'recommendation') THEN 'bad_event_type'
      WHEN ts_text IS NULL OR NOT regexp_full_match(ts_text, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|z|[+-]\d{2}:\d{2})')
           OR TRY_CAST(ts_text AS TIMESTAMPTZ) IS NULL THEN 'bad_timestamp'
      WHEN user_text IS NULL THEN 'bad_user_id'
      WHEN mkeys IS NULL THEN 'bad_metadata'
      WHEN len(list_filter(mkeys, lambda k: k NOT IN ('interaction_type', 'item_id', 'feedback_text', 'recommendation_id', 'recommendation_items'))) > 0
           THEN 'unexpected_metadata_field'
      WHEN coalesce(json_type(j, '$.metadata.interaction_type') <> 'VARCHAR', false)
           OR coalesce(json_type(j, '$.metadata.item_id') <> 'VARCHAR', false)
           OR coalesce(json_type(j, '$.metadata.feedback_text') <> 'VARCHAR', false)
           OR coalesce(json_type(j, '$.metadata.recommendation_id') <> 'VARCHAR', false)
           OR (json_type(j, '$.metadata.recommendation_items') IS NOT NULL AND NOT coalesce(items_ok, false)) THEN 'bad_metadata_type'
      WHEN etype = 'interaction' AND (itype IS NULL OR itype NOT IN ('click', 'view', 'like')) THEN 'bad_interaction_type'
      WHEN etype = 'interaction' AND item_text IS NULL THEN 'missing_item_id'
      WHEN etype = 'feedback' AND ftext IS NULL THEN 'missing_feedback_text'
      WHEN etype = 'feedback' AND length(ftext) > 1000 THEN 'feedback_too_long'
      WHEN etype = 'feedback' AND coalesce(json_type(j, '$.metadata.recommendation_id') <> 'VARCHAR', true) THEN 'missing_recommendation_id'
      WHEN etype = 'recommendation' AND NOT coalesce(items_ok, false) THEN 'missing_recommendation_items'
    END AS error
  FROM f
)"""

EVENT_VALIDATION_ROUTING_SQL = "WITH " + _VALIDATION_CTE + """
SELECT topic, kafka_partition, kafka_offset, eid AS event_id, etype AS event_type,
       CASE WHEN error IS NULL THEN etype ELSE 'dead_letter' END AS route, error
FROM v
"""

_FIRST_COPIES_CTE = """,
ok AS (SELECT * FROM v WHERE error IS NULL),
firsts AS (
  SELECT *, count(*) OVER (PARTITION BY eid) AS copies FROM ok
  QUALIFY row_number() OVER (PARTITION BY eid ORDER BY broker_ts, topic, kafka_partition, kafka_offset) = 1
)"""


def deduplicate_events(spark: SparkSession, base_dir: str, out: str | None = None, files_per_batch: int | None = None) -> DataFrame:
    """Each valid event once (earliest broker copy) with the number of copies the producer sent.

    With an ``out`` folder the bus is read as a stream: a call reads only files
    that earlier calls have not seen, and updates only the events they repeat or add.
    """
    messages = bus_messages(spark, base_dir) if out is None else bus.stream_table(spark, base_dir, "bus_messages", files_per_batch)
    events = ev.first_copies(ev.valid_events(messages).select(
        "event_id", "event_type", F.col("user_id_text").alias("user_id"), F.col("item_id_text").alias("item_id"),
        "event_ts", "broker_ts", "topic", "kafka_partition", "kafka_offset",
    )).select("event_id", "event_type", "user_id", "item_id", "event_ts", "broker_ts", "copies")
    if out is None:
        return events
    bus.start_keyed_updates(events, f"{out}/events", f"{out}/checkpoint").awaitTermination()
    return bus.current_rows(spark, f"{out}/events", "event_id")


DEDUPLICATE_EVENTS_SQL = "WITH " + _VALIDATION_CTE + _FIRST_COPIES_CTE + """
SELECT eid AS event_id, etype AS event_type, user_text AS user_id, item_text AS item_id,
       CAST(TRY_CAST(ts_text AS TIMESTAMPTZ) AS TIMESTAMPTZ) AS event_ts, broker_ts, copies
FROM firsts
"""


def _interactions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Valid interaction envelopes, each event once (earliest copy)."""
    events = ev.valid_events(bus_messages(spark, base_dir)).filter(F.col("event_type") == "interaction")
    return ev.first_copies(events.select(
        "event_id", "user_id_text", "item_id_text", "interaction_type", "event_ts", "broker_ts", "topic", "kafka_partition", "kafka_offset"
    ))


def click_through_rate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per item: views, clicks, likes and clicks over views from the interaction events."""
    events = _interactions(spark, base_dir).withColumn("item_id", F.col("item_id_text").try_cast("bigint")).filter(F.col("item_id").isNotNull())
    counts = events.groupBy("item_id").agg(
        F.count_if(F.col("interaction_type") == "view").alias("views"),
        F.count_if(F.col("interaction_type") == "click").alias("clicks"),
        F.count_if(F.col("interaction_type") == "like").alias("likes"),
    )
    return counts.withColumn("ctr", F.when(F.col("views") > 0, F.col("clicks") / F.col("views")).otherwise(F.lit(0.0)))


CLICK_THROUGH_RATE_SQL = "WITH " + _VALIDATION_CTE + _FIRST_COPIES_CTE + """,
it AS (SELECT TRY_CAST(item_text AS BIGINT) AS item_id, itype FROM firsts WHERE etype = 'interaction'),
c AS (
  SELECT item_id, count(*) FILTER (WHERE itype = 'view') AS views, count(*) FILTER (WHERE itype = 'click') AS clicks,
         count(*) FILTER (WHERE itype = 'like') AS likes
  FROM it WHERE item_id IS NOT NULL GROUP BY item_id
)
SELECT item_id, views, clicks, likes, CASE WHEN views > 0 THEN clicks / views ELSE 0.0 END AS ctr FROM c
"""


def publish_interactions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Valid interaction events re-published as the producer's flat messages keyed by user.

    The (key, value) records are written to a JSON sink under the shared folder
    and read back.
    """
    events = _interactions(spark, base_dir)
    records = events.select(
        "event_id",
        F.col("user_id_text").alias("msg_key"),
        ev.flat_interaction_value(F.col("user_id_text"), F.col("interaction_type"), F.col("item_id_text"), F.col("event_ts")).alias("value"),
    )
    out = new_output_path(spark, "published_interactions")
    records.write.mode("errorifexists").json(out)
    return spark.read.schema("event_id string, msg_key string, value string").json(out)


PUBLISH_INTERACTIONS_SQL = "WITH " + _VALIDATION_CTE + _FIRST_COPIES_CTE + """
SELECT eid AS event_id, user_text AS msg_key,
       '{"user_id":' || to_json(user_text) || ',"interaction_type":' || to_json(itype) || ',"item_id":' || to_json(item_text)
       || ',"timestamp":"' || CAST(epoch_ms(TRY_CAST(ts_text AS TIMESTAMPTZ)) AS VARCHAR) || '"}' AS value
FROM firsts WHERE etype = 'interaction'
"""


def parse_feedback_dates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Feedback-topic messages with a feedback_date field: the text and its UTC parse (null when it does not parse)."""
    msgs = bus_messages(spark, base_dir).filter(F.col("topic") == FEEDBACK_TOPIC)
    keys = F.json_object_keys("payload")
    v = F.try_parse_json(F.col("payload"))
    has_date = F.coalesce(F.array_contains(keys, F.lit("feedback_date")), F.lit(False))
    is_str = F.coalesce(F.schema_of_variant(F.variant_get(v, "$.feedback_date", "variant")) == "STRING", F.lit(False))
    text = F.when(is_str, F.variant_get(v, "$.feedback_date", "string"))
    return msgs.filter(has_date).select(
        "kafka_partition", "kafka_offset", text.alias("feedback_date"), parse_utc(text, ev.FEEDBACK_DATE_PATTERN).alias("feedback_ts")
    )


PARSE_FEEDBACK_DATES_SQL = r"""
WITH m AS (SELECT *, TRY_CAST(payload AS JSON) AS j FROM bus_messages WHERE topic = 'feedback-topic'),
d AS (
  SELECT kafka_partition, kafka_offset,
         CASE WHEN json_type(j, '$.feedback_date') = 'VARCHAR' THEN json_extract_string(j, '$.feedback_date') END AS feedback_date
  FROM m WHERE json_type(j) = 'OBJECT' AND list_contains(json_keys(j), 'feedback_date')
)
SELECT kafka_partition, kafka_offset, feedback_date,
       CASE WHEN regexp_full_match(feedback_date, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
            THEN timezone('UTC', TRY_STRPTIME(feedback_date, '%Y-%m-%d %H:%M:%S')) END AS feedback_ts
FROM d
"""
