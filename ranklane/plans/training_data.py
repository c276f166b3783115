"""Training sets whose features know nothing of the future."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ranklane.functions.frames import running_sums
from ranklane.operators import events as ev
from ranklane.plans.events import _FIRST_COPIES_CTE, _VALIDATION_CTE, bus_messages
from ranklane.plans.retail_reports import _SALES_CTE, _whole_number, completed_sales
from ranklane.session import materialize
from ranklane.sources import read_table

#: Events count for so long.
RECENT = "INTERVAL 168 HOURS"
_COUNTS = ["ratings", "tenths", "purchases", "events"]


def known_before(ratings: DataFrame, purchases: DataFrame, events: DataFrame) -> DataFrame:
    """Each rating with what was known about its user and its item strictly before it.

    ``ratings`` has ``rating_id``, ``user_id``, ``item_id``, ``rating`` and
    ``rating_date``; the others have ``user_id``, ``item_id`` and ``at``. All rows
    become facts on the time lines of their user and item. A rating also asks there
    twice, at its own time and a week earlier: running sums up to its questions are
    its features. At equal times questions come before facts.
    """
    line = lambda side, id_: F.struct(F.lit(side).alias("side"), F.col(id_).alias("id"))
    user, item = line("user", "user_id"), line("item", "item_id")
    fact = lambda df, at, lines, **n: df.select(F.explode(F.array(*lines)).alias("line"), F.col(at).alias("at"), F.lit(1).alias("turn"), *[v.alias(c) for c, v in n.items()])
    one = F.lit(1).cast("long")
    facts = fact(ratings, "rating_date", [user, item], ratings=one, tenths=(F.col("rating") * 10).cast("long"))
    facts = facts.unionByName(fact(purchases, "at", [user], purchases=one), allowMissingColumns=True)
    facts = facts.unionByName(fact(events, "at", [user, item], events=one), allowMissingColumns=True)
    times = F.explode(F.array(F.struct(F.col("rating_date").alias("at"), F.lit(False).alias("older")), F.struct((F.col("rating_date") - F.expr(RECENT)).alias("at"), F.lit(True).alias("older"))))
    asked = ratings.withColumn("time", times).select("rating_id", F.explode(F.array(user, item)).alias("line"), "time.*", F.lit(0).alias("turn"))
    rows = facts.unionByName(asked, allowMissingColumns=True).fillna(0, _COUNTS).select("line.*", "at", "turn", "rating_id", "older", *_COUNTS)
    answers = running_sums(rows.filter("id is not null"), ["side", "id"], ["at", "turn"], _COUNTS).filter("turn = 0")
    told = lambda side, count, older=False: F.coalesce(F.max(F.when((F.col("side") == side) & (F.col("older") == older), F.col(count))), F.lit(0))
    recent = lambda side: told(side, "events") - told(side, "events", True)
    mean = lambda side: F.try_divide(told(side, "tenths"), told(side, "ratings") * 10)
    features = answers.groupBy("rating_id").agg(
        told("user", "ratings").alias("user_ratings"), mean("user").alias("user_mean"), told("item", "ratings").alias("item_ratings"), mean("item").alias("item_mean"),
        told("user", "purchases").alias("user_purchases"), recent("user").alias("user_events"), recent("item").alias("item_events"),
    )
    first = purchases.groupBy("user_id", "item_id").agg(F.min("at").alias("first_bought"))
    return ratings.join(features, "rating_id").join(first, ["user_id", "item_id"], "left").select(
        "rating_id", "user_id", "item_id", "rating", "rating_date", "user_ratings", "user_mean", "item_ratings", "item_mean", "user_purchases",
        F.coalesce(F.col("first_bought") < F.col("rating_date"), F.lit(False)).alias("bought"), "user_events", "item_events",
    )


def training_examples(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every rating with its user's and item's earlier ratings, purchases and recent events; written as a table."""
    ratings = read_table(spark, base_dir, "ratings").filter(F.col("rating").between(1, 5)).dropDuplicates(["rating_id"])
    ratings = materialize(ratings.select("rating_id", "user_id", "item_id", "rating", "rating_date"), "rated")
    sales = completed_sales(spark, base_dir).select("user_id", "item_id", F.col("transaction_date").alias("at"))
    valid = ev.valid_events(bus_messages(spark, base_dir)).select(
        "event_id", "event_type", "user_id_text", "item_id_text", "event_ts", "broker_ts", "topic", "kafka_partition", "kafka_offset")
    events = ev.first_copies(valid).filter(F.col("event_type") == "interaction").select(_whole_number("user_id_text").alias("user_id"), _whole_number("item_id_text").alias("item_id"), F.col("event_ts").alias("at"))
    return materialize(known_before(ratings, sales, materialize(events, "interactions")), "training_examples")


TRAINING_EXAMPLES_SQL = "WITH " + _VALIDATION_CTE + _FIRST_COPIES_CTE + "," + _SALES_CTE + """,
r AS (SELECT DISTINCT rating_id, user_id, item_id, rating, rating_date FROM ratings WHERE rating BETWEEN 1 AND 5),
e AS (
  SELECT CASE WHEN regexp_full_match(user_text, '-?[0-9]+') THEN TRY_CAST(user_text AS BIGINT) END AS user_id,
         CASE WHEN regexp_full_match(item_text, '-?[0-9]+') THEN TRY_CAST(item_text AS BIGINT) END AS item_id,
         CAST(TRY_CAST(ts_text AS TIMESTAMPTZ) AS TIMESTAMP) AS seen
  FROM firsts WHERE etype = 'interaction'
),
by_user AS (SELECT r.rating_id, count(*) AS n, avg(o.rating) AS mean FROM r JOIN r o ON o.user_id = r.user_id AND o.rating_date < r.rating_date GROUP BY 1),
by_item AS (SELECT r.rating_id, count(*) AS n, avg(o.rating) AS mean FROM r JOIN r o ON o.item_id = r.item_id AND o.rating_date < r.rating_date GROUP BY 1),
sold AS (SELECT r.rating_id, count(*) AS n, bool_or(s.item_id = r.item_id) AS bought FROM r JOIN sales s ON s.user_id = r.user_id AND transaction_date < rating_date GROUP BY 1),
user_seen AS (SELECT r.rating_id, count(*) AS n FROM r JOIN e ON e.user_id = r.user_id AND seen < rating_date AND seen >= rating_date - INTERVAL 168 HOUR GROUP BY 1),
item_seen AS (SELECT r.rating_id, count(*) AS n FROM r JOIN e ON e.item_id = r.item_id AND seen < rating_date AND seen >= rating_date - INTERVAL 168 HOUR GROUP BY 1)
SELECT rating_id, user_id, item_id, rating, rating_date, coalesce(by_user.n, 0) AS user_ratings, by_user.mean AS user_mean,
       coalesce(by_item.n, 0) AS item_ratings, by_item.mean AS item_mean, coalesce(sold.n, 0) AS user_purchases, coalesce(bought, false) AS bought,
       coalesce(user_seen.n, 0) AS user_events, coalesce(item_seen.n, 0) AS item_events
FROM r LEFT JOIN by_user USING (rating_id) LEFT JOIN by_item USING (rating_id) LEFT JOIN sold USING (rating_id)
LEFT JOIN user_seen USING (rating_id) LEFT JOIN item_seen USING (rating_id)
"""
