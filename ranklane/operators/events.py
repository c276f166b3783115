"""Message-bus payload parsing and validation with built-in JSON and variant expressions.

Payloads are parsed once per row with ``try_parse_json`` (malformed text gives
null, never an error) and checked field by field; the first failing check names
the error. Everything stays in JVM expressions, so the same functions serve
batch tables and streaming frames.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ranklane.functions.exprs import parse_utc

# Keys of a valid envelope, all required.
ENVELOPE_KEYS = ("event_id", "event_type", "timestamp", "user_id", "metadata")
# Keys allowed inside metadata.
METADATA_KEYS = ("interaction_type", "item_id", "feedback_text", "recommendation_id", "recommendation_items")
EVENT_TYPES = ("interaction", "feedback", "recommendation")
INTERACTION_TYPES = ("click", "view", "like")
MAX_FEEDBACK_CHARS = 1000
# Flat feedback messages carry these string fields.
FLAT_FEEDBACK_KEYS = ("user_id", "recommendation_id", "feedback_text", "feedback_date")
FEEDBACK_DATE_PATTERN = "yyyy-MM-dd HH:mm:ss"

EVENT_ID_REGEX = r"^[0-9a-fA-F]{24}\z"
ISO_DATETIME_REGEX = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|z|[+-]\d{2}:\d{2})\z"


def _type_of(v: Column, path: str) -> Column:
    """JSON type of the value at ``path`` ('STRING', 'BIGINT', 'OBJECT<...>', 'ARRAY<...>', 'VOID' for null); null if absent."""
    return F.schema_of_variant(F.variant_get(v, path, "variant"))


def _is_string(v: Column, path: str) -> Column:
    return F.coalesce(_type_of(v, path) == "STRING", F.lit(False))


def _string(v: Column, path: str) -> Column:
    return F.when(_is_string(v, path), F.variant_get(v, path, "string"))


def _object_keys(v: Column, path: str) -> Column:
    """Keys of the JSON object at ``path``; null when the value is not an object."""
    return F.map_keys(F.try_variant_get(v, path, "map<string,variant>"))


def _has_key(keys: Column, key: str) -> Column:
    return F.array_contains(keys, F.lit(key))


def validate_envelopes(messages: DataFrame, payload: str = "payload") -> DataFrame:
    """Add envelope fields, ``route`` (event type or 'dead_letter') and ``error`` (first failing check).

    Added columns: event_id, event_type (from the payload when they are strings),
    route, error, user_id_text, event_ts (UTC), interaction_type, item_id_text,
    feedback_text, recommendation_id_text, recommendation_items.

    The payload is parsed once into a variant column, and the field types are
    read once into columns, before the chain of checks refers to them; checks
    inside conditional branches would otherwise re-parse the payload.

    The result also carries ``_task`` (the partition id). Filters on the
    result should go through :func:`valid_events` or :func:`rejected_events`,
    which refer to it: a projection holding a non-deterministic column keeps
    the optimizer from pushing the filter below it, which would inline the
    parse into the filter once per field.
    """
    parsed = messages.withColumn("_v", F.try_parse_json(F.col(payload)))
    v = F.col("_v")
    fields = {
        "_keys": _object_keys(v, "$"),
        "_mkeys": _object_keys(v, "$.metadata"),
        "_meta_t": _type_of(v, "$.metadata"),
        "_eid": _string(v, "$.event_id"),
        "_etype": _string(v, "$.event_type"),
        "_ts_text": _string(v, "$.timestamp"),
        "_user": _string(v, "$.user_id"),
        "_itype": _string(v, "$.metadata.interaction_type"),
        "_text": _string(v, "$.metadata.feedback_text"),
        "_item": _string(v, "$.metadata.item_id"),
        "_rec": _string(v, "$.metadata.recommendation_id"),
        "_items_t": _type_of(v, "$.metadata.recommendation_items"),
        "_items": F.try_variant_get(v, "$.metadata.recommendation_items", "array<string>"),
    }
    for k in ("interaction_type", "item_id", "feedback_text", "recommendation_id"):
        fields[f"_t_{k}"] = _type_of(v, f"$.metadata.{k}")
    staged = parsed.select("*", *[c.alias(n) for n, c in fields.items()]).withColumn(
        "_ts", F.col("_ts_text").try_cast("timestamp")
    )
    c = F.col
    keys, meta_keys = c("_keys"), c("_mkeys")
    event_id, event_type, ts_text, itype, text = c("_eid"), c("_etype"), c("_ts_text"), c("_itype"), c("_text")
    missing = F.lit(False)
    for k in ENVELOPE_KEYS:
        missing = missing | ~_has_key(keys, k)
    extra = F.size(F.array_except(keys, F.array(*[F.lit(k) for k in ENVELOPE_KEYS]))) > 0
    meta_extra = F.size(F.array_except(meta_keys, F.array(*[F.lit(k) for k in METADATA_KEYS]))) > 0
    meta_bad_type = F.lit(False)
    for k in ("interaction_type", "item_id", "feedback_text", "recommendation_id"):
        t = c(f"_t_{k}")
        meta_bad_type = meta_bad_type | (t.isNotNull() & (t != "STRING"))
    items_ok = c("_items_t").isin("ARRAY<STRING>", "ARRAY<VOID>") & (F.size(F.filter(c("_items"), lambda x: x.isNull())) == 0)
    meta_bad_type = meta_bad_type | (c("_items_t").isNotNull() & ~items_ok)

    error = (
        F.when(keys.isNull(), "not_json_object")
        .when(missing, "missing_field")
        .when(extra, "unexpected_field")
        .when(event_id.isNull() | ~event_id.rlike(EVENT_ID_REGEX), "bad_event_id")
        .when(event_type.isNull() | ~event_type.isin(*EVENT_TYPES), "bad_event_type")
        .when(ts_text.isNull() | ~ts_text.rlike(ISO_DATETIME_REGEX) | c("_ts").isNull(), "bad_timestamp")
        .when(c("_user").isNull(), "bad_user_id")
        .when(~F.coalesce(c("_meta_t").startswith("OBJECT"), F.lit(False)), "bad_metadata")
        .when(meta_extra, "unexpected_metadata_field")
        .when(meta_bad_type, "bad_metadata_type")
        .when((event_type == "interaction") & (itype.isNull() | ~itype.isin(*INTERACTION_TYPES)), "bad_interaction_type")
        .when((event_type == "interaction") & c("_item").isNull(), "missing_item_id")
        .when((event_type == "feedback") & text.isNull(), "missing_feedback_text")
        .when((event_type == "feedback") & (F.length(text) > MAX_FEEDBACK_CHARS), "feedback_too_long")
        .when((event_type == "feedback") & c("_rec").isNull(), "missing_recommendation_id")
        .when((event_type == "recommendation") & ~F.coalesce(items_ok, F.lit(False)), "missing_recommendation_items")
    )
    out = staged.select(
        *messages.columns,
        event_id.alias("event_id"),
        event_type.alias("event_type"),
        error.alias("error"),
        c("_user").alias("user_id_text"),
        c("_ts").alias("event_ts"),
        itype.alias("interaction_type"),
        c("_item").alias("item_id_text"),
        text.alias("feedback_text"),
        c("_rec").alias("recommendation_id_text"),
        F.when(items_ok, c("_items")).alias("recommendation_items"),
        F.spark_partition_id().alias("_task"),
    )
    return out.select(
        *messages.columns, "event_id", "event_type",
        F.when(F.col("error").isNull(), F.col("event_type")).otherwise(F.lit("dead_letter")).alias("route"),
        "error", "user_id_text", "event_ts", "interaction_type", "item_id_text", "feedback_text",
        "recommendation_id_text", "recommendation_items", "_task",
    )


def valid_events(messages: DataFrame) -> DataFrame:
    """Messages that pass every envelope check."""
    checked = validate_envelopes(messages)
    return checked.filter(F.col("error").isNull() & (F.col("_task") >= 0)).drop("_task")


def rejected_events(messages: DataFrame) -> DataFrame:
    """Messages that fail a check, with the error."""
    checked = validate_envelopes(messages)
    return checked.filter(F.col("error").isNotNull() & (F.col("_task") >= 0)).drop("_task")


def first_copies(events: DataFrame) -> DataFrame:
    """One row per event_id: the copy with the earliest broker time (then topic, partition, offset), plus the copy count."""
    order = F.struct("broker_ts", "topic", "kafka_partition", "kafka_offset")
    cols = [c for c in events.columns if c != "event_id"]
    return events.groupBy("event_id").agg(
        F.min_by(F.struct(*[F.col(c) for c in cols]), order).alias("_first"),
        F.count(F.lit(1)).alias("copies"),
    ).select("event_id", "_first.*", "copies")


def parse_flat_feedback(messages: DataFrame, payload: str = "payload") -> DataFrame:
    """Flat feedback messages: the four string fields, the parsed UTC date, and ``error`` (null when valid).

    Like :func:`validate_envelopes`, the payload is parsed once and the result
    carries ``_task`` so that filters on ``error`` stay above the parse.
    """
    staged = messages.withColumn("_v", F.try_parse_json(F.col(payload)))
    v = F.col("_v")
    fields = staged.select("*", _object_keys(v, "$").alias("_keys"), *[_string(v, f"$.{k}").alias(k) for k in FLAT_FEEDBACK_KEYS])
    error = F.when(F.col("_keys").isNull(), "not_json_object")
    for k in FLAT_FEEDBACK_KEYS:
        error = error.when(F.col(k).isNull(), f"bad_{k}")
    return fields.select(
        *messages.columns,
        *FLAT_FEEDBACK_KEYS,
        parse_utc(F.col("feedback_date"), FEEDBACK_DATE_PATTERN).alias("feedback_ts"),
        error.alias("error"),
        F.spark_partition_id().alias("_task"),
    )


def flat_interaction_value(user_id: Column, interaction_type: Column, item_id: Column, event_ts: Column) -> Column:
    """The producer's flat message: {"user_id","interaction_type","item_id","timestamp" (epoch ms as text)}."""
    millis = F.unix_millis(event_ts).cast("string")
    return F.to_json(
        F.struct(
            user_id.alias("user_id"),
            interaction_type.alias("interaction_type"),
            item_id.alias("item_id"),
            millis.alias("timestamp"),
        )
    )
