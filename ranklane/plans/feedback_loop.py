"""Feedback loop jobs: rating upserts, per-user feedback summaries and recency-weighted blending."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ranklane.functions.frames import latest_by
from ranklane.session import materialize, new_output_path
from ranklane.sources import read_table

AS_OF = dt.datetime(2025, 7, 1, tzinfo=dt.timezone.utc)
RECENT_DAYS = 7
DECAY_PER_DAY = 0.95
FEEDBACK_WEIGHT = 0.7
_MICROS_PER_DAY = 86_400_000_000


#: Parts that a ratings table is stored in; an update rewrites only those of the users it names.
USER_PARTS = 64


def latest_writes(base: DataFrame, updates: DataFrame) -> DataFrame:
    """The last write per (user, item) of base ratings and updates, deletions (rating 0) included.

    Both inputs carry ``user_id, item_id, rating, updated_at, write_id``;
    ties on time go to the update, then to the higher write id.
    """
    rows = base.withColumn("_is_update", F.lit(0)).unionByName(updates.withColumn("_is_update", F.lit(1)))
    return latest_by(rows, ["user_id", "item_id"], ["updated_at", "_is_update", "write_id"], ["rating", "updated_at", "write_id"])


def _user_part() -> Column:
    return F.pmod(F.xxhash64("user_id"), F.lit(USER_PARTS)).cast("int").alias("user_part")


def create_ratings_table(writes: DataFrame, path: str) -> None:
    """A new table of last writes, stored by parts of the users."""
    writes.select("*", _user_part()).repartition("user_part").write.mode("errorifexists").partitionBy("user_part").parquet(path)


def update_ratings_table(path: str, updates: DataFrame) -> list[int]:
    """Apply updates to a stored table and return the parts rewritten; files of all other parts stay as they are.

    Deletions stay in the table as ratings of 0, so that a late, older write does
    not bring a pair back. The new parts are complete before the old ones go.
    """
    spark = updates.sparkSession
    updates = materialize(updates.select("*", _user_part()), "rating_updates")
    parts = sorted(r["user_part"] for r in updates.select("user_part").distinct().collect())
    if parts:
        old = spark.read.parquet(path).filter(F.col("user_part").isin(parts)).drop("user_part")
        merged = materialize(latest_writes(old, updates.drop("user_part")).select("*", _user_part()), "rating_parts")
        merged.repartition("user_part").write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("user_part").parquet(path)
    return parts


def upsert_ratings(spark: SparkSession, base_dir: str, table: str | None = None) -> DataFrame:
    """Rating feedback applied to the ratings; the ratings table is written and similarity refits are requested.

    ``table`` names a ratings table of an earlier run: only its parts with new
    feedback are rewritten. Without it a new table is made from the ratings.
    """
    updates = read_table(spark, base_dir, "feedback").select(
        "user_id", "item_id", F.col("rating").cast("double").alias("rating"), F.col("feedback_date").alias("updated_at"),
        F.col("feedback_id").alias("write_id"),
    ).filter(F.col("item_id").isNotNull() & ((F.col("rating") == 0) | F.col("rating").between(1.0, 5.0)))
    out = new_output_path(spark, "ratings_table")
    if table is None:
        base = read_table(spark, base_dir, "ratings").select(
            "user_id", "item_id", F.col("rating").cast("double").alias("rating"), F.col("rating_date").alias("updated_at"),
            F.col("rating_id").alias("write_id"),
        ).filter(F.col("rating").between(1.0, 5.0))
        table = f"{out}/ratings"
        create_ratings_table(latest_writes(base, updates), table)
    else:
        update_ratings_table(table, updates)
    spark.createDataFrame([("user_neighbors",), ("item_neighbors",)], "table_name string").withColumn(
        "requested_at", F.current_timestamp()
    ).withColumn("ratings_table", F.lit(table)).write.mode("errorifexists").parquet(f"{out}/refit_requests")
    return spark.read.parquet(table).filter(F.col("rating") != 0).select("user_id", "item_id", "rating", "updated_at")


UPSERT_RATINGS_SQL = """
WITH w AS (
  SELECT user_id, item_id, CAST(rating AS DOUBLE) AS rating, rating_date AS t, 0 AS is_update, rating_id AS wid
  FROM ratings WHERE rating BETWEEN 1 AND 5
  UNION ALL
  SELECT user_id, item_id, rating, feedback_date, 1, feedback_id
  FROM feedback WHERE item_id IS NOT NULL AND (rating = 0 OR rating BETWEEN 1 AND 5)
),
last AS (SELECT * FROM w QUALIFY row_number() OVER (PARTITION BY user_id, item_id ORDER BY t DESC, is_update DESC, wid DESC) = 1)
SELECT user_id, item_id, rating, t AS updated_at FROM last WHERE rating <> 0
"""


def feedback_summary(feedback: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Split feedback into valid and rejected rows and summarise the valid ones per user."""
    ok = F.col("user_id").isNotNull() & F.col("item_id").isNotNull() & F.col("rating").isNotNull()
    valid = feedback.filter(ok)
    rejected = feedback.filter(~ok)
    summary = valid.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("feedback_count"),
        F.avg("rating").alias("average_rating"),
        F.coalesce(F.stddev_samp("rating"), F.lit(0.0)).alias("rating_stddev"),
    )
    return valid, rejected, summary


def feedback_loop_update(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-user feedback summary written into the shopper profile table; unknown users are ignored."""
    feedback = read_table(spark, base_dir, "feedback")
    _, rejected, summary = feedback_summary(feedback)
    shoppers = read_table(spark, base_dir, "shoppers")
    profiles = shoppers.join(summary, "user_id", "left").fillna(0, ["feedback_count"])
    out = new_output_path(spark, "feedback_loop")
    rejected.write.mode("errorifexists").parquet(f"{out}/rejected")
    summary.agg(F.count(F.lit(1)).alias("users_with_feedback")).write.mode("errorifexists").json(f"{out}/report")
    profiles.write.mode("errorifexists").parquet(f"{out}/profiles")
    return spark.read.parquet(f"{out}/profiles").select("user_id", "feedback_count", "average_rating", "rating_stddev")


FEEDBACK_LOOP_UPDATE_SQL = """
WITH s AS (
  SELECT user_id, count(*) AS n, avg(rating) AS a, coalesce(stddev_samp(rating), 0.0) AS sd
  FROM feedback WHERE user_id IS NOT NULL AND item_id IS NOT NULL AND rating IS NOT NULL GROUP BY user_id
)
SELECT sh.user_id, coalesce(s.n, 0) AS feedback_count, s.a AS average_rating, s.sd AS rating_stddev
FROM shoppers sh LEFT JOIN s USING (user_id)
"""


def recent_feedback_weighting(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each user's last-week rating feedback, decayed 0.95 per day of age, blended 0.7/0.3 with their prior mean."""
    as_of = F.lit(AS_OF).cast("timestamp")
    fb = read_table(spark, base_dir, "feedback").filter(
        F.col("rating").between(1.0, 5.0)
        & (F.col("feedback_date") >= as_of - F.expr(f"INTERVAL {RECENT_DAYS} DAYS"))
        & (F.col("feedback_date") < as_of)
    )
    age = (F.unix_micros(as_of) - F.unix_micros("feedback_date")) / F.lit(float(_MICROS_PER_DAY))
    weight = F.pow(F.lit(DECAY_PER_DAY), age)
    recent = fb.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("recent_count"),
        (F.sum(weight * F.col("rating")) / F.sum(weight)).alias("feedback_score"),
    )
    prior = (
        read_table(spark, base_dir, "ratings").dropDuplicates(["rating_id"])
        .filter(F.col("rating").between(1.0, 5.0))
        .groupBy("user_id").agg(F.avg(F.col("rating").cast("double")).alias("prior"))
    )
    joined = recent.join(prior, "user_id", "left")
    blended = F.when(F.col("prior").isNull(), F.col("feedback_score")).otherwise(
        F.lit(FEEDBACK_WEIGHT) * F.col("feedback_score") + F.lit(1.0 - FEEDBACK_WEIGHT) * F.col("prior")
    )
    return joined.select("user_id", "recent_count", "feedback_score", "prior", blended.alias("blended"))


RECENT_FEEDBACK_WEIGHTING_SQL = """
WITH f AS (
  SELECT user_id, rating,
         pow(0.95, (epoch_us(TIMESTAMPTZ '2025-07-01 00:00:00+00') - epoch_us(feedback_date)) / 86400000000.0) AS w
  FROM feedback
  WHERE rating BETWEEN 1 AND 5 AND feedback_date >= TIMESTAMPTZ '2025-06-24 00:00:00+00'
    AND feedback_date < TIMESTAMPTZ '2025-07-01 00:00:00+00'
),
r AS (SELECT user_id, count(*) AS recent_count, sum(w * rating) / sum(w) AS feedback_score FROM f GROUP BY user_id),
p AS (SELECT user_id, avg(CAST(rating AS DOUBLE)) AS prior FROM (SELECT DISTINCT * FROM ratings) WHERE rating BETWEEN 1 AND 5 GROUP BY user_id)
SELECT r.user_id, r.recent_count, r.feedback_score, p.prior,
       CASE WHEN p.prior IS NULL THEN r.feedback_score ELSE 0.7 * r.feedback_score + 0.3 * p.prior END AS blended
FROM r LEFT JOIN p USING (user_id)
"""


def feedback_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per user with valid rating feedback: count, mean and sample deviation (0.0 for one rating), plus the user total."""
    _, _, summary = feedback_summary(read_table(spark, base_dir, "feedback"))
    total = summary.agg(F.count(F.lit(1)).alias("total_users"))
    return summary.crossJoin(F.broadcast(total)).select("user_id", "feedback_count", "average_rating", "rating_stddev", "total_users")


FEEDBACK_STATS_SQL = """
WITH s AS (
  SELECT user_id, count(*) AS feedback_count, avg(rating) AS average_rating, coalesce(stddev_samp(rating), 0.0) AS rating_stddev
  FROM feedback WHERE user_id IS NOT NULL AND item_id IS NOT NULL AND rating IS NOT NULL GROUP BY user_id
)
SELECT s.*, (SELECT count(*) FROM s) AS total_users FROM s
"""
