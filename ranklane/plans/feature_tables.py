"""Feature tables: profile, catalogue, purchase, text, calendar and series features."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ranklane.functions.exprs import safe_div, utc_date, utc_day_of_month, utc_day_of_week, utc_hour
from ranklane.functions.frames import spread_rows
from ranklane.operators import features as feat
from ranklane.operators import timeseries
from ranklane.sources import read_table

# Sentiment lexicon: positive words, then negative words.
POSITIVE_WORDS = ("good", "great", "excellent", "love")
NEGATIVE_WORDS = ("bad", "poor", "terrible", "hate")

# Genre values with their own one-hot column.
GENRE_VALUES = ("classic", "modern", "budget", "luxury", "eco")


def profile_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per shopper: age/100, one-hot gender and the log of the number of distinct rating rows."""
    shoppers = read_table(spark, base_dir, "shoppers").select("user_id", "age", "gender")
    counts = read_table(spark, base_dir, "ratings").dropDuplicates(["rating_id"]).groupBy("user_id").agg(
        F.count(F.lit(1)).alias("interaction_count")
    )
    df = feat.one_hot(shoppers, "gender", ["male", "female", "other"])
    df = df.join(counts, "user_id", "left").fillna(0, ["interaction_count"])
    return df.select(
        "user_id",
        (F.coalesce(F.col("age"), F.lit(0)) / F.lit(100.0)).alias("age_scaled"),
        "gender_male",
        "gender_female",
        "gender_other",
        F.col("interaction_count").cast("long"),
        F.log1p(F.col("interaction_count").cast("double")).alias("interaction_count_log"),
    )


PROFILE_FEATURES_SQL = """
WITH c AS (SELECT user_id, count(*) AS n FROM (SELECT DISTINCT * FROM ratings) GROUP BY user_id)
SELECT s.user_id, coalesce(s.age, 0) / 100.0 AS age_scaled,
       CAST(coalesce(s.gender = 'male', false) AS INTEGER) AS gender_male,
       CAST(coalesce(s.gender = 'female', false) AS INTEGER) AS gender_female,
       CAST(coalesce(s.gender = 'other', false) AS INTEGER) AS gender_other,
       coalesce(c.n, 0) AS interaction_count,
       ln(1 + coalesce(c.n, 0)) AS interaction_count_log
FROM shoppers s LEFT JOIN c USING (user_id)
"""


def genre_encodings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Genre as one-hot columns, a raw frequency count and a Java-hash bucket of 100."""
    products = read_table(spark, base_dir, "products").select("item_id", "genre")
    df = feat.one_hot(products, "genre", GENRE_VALUES)
    df = feat.frequency_encode(df, "genre", "genre_frequency")
    return df.select(
        "item_id",
        "genre",
        *[f"genre_{v}" for v in GENRE_VALUES],
        F.col("genre_frequency").cast("long"),
        feat.hash_bucket("genre", 100).alias("genre_hash"),
    )


GENRE_ENCODINGS_SQL = """
WITH f AS (SELECT genre, count(*) AS n FROM products WHERE genre IS NOT NULL GROUP BY genre),
h AS (
  SELECT genre,
         CASE WHEN genre = '' THEN 0 ELSE list_reduce(list_prepend(0, list_transform(string_split(genre, ''), lambda c: CAST(unicode(c) AS BIGINT))),
                     lambda acc, u: (acc * 31 + u) % 4294967296) END AS uh
  FROM f
)
SELECT p.item_id, p.genre,
       CAST(coalesce(p.genre = 'classic', false) AS INTEGER) AS genre_classic,
       CAST(coalesce(p.genre = 'modern', false) AS INTEGER) AS genre_modern,
       CAST(coalesce(p.genre = 'budget', false) AS INTEGER) AS genre_budget,
       CAST(coalesce(p.genre = 'luxury', false) AS INTEGER) AS genre_luxury,
       CAST(coalesce(p.genre = 'eco', false) AS INTEGER) AS genre_eco,
       f.n AS genre_frequency,
       CAST(abs(CASE WHEN h.uh >= 2147483648 THEN h.uh - 4294967296 ELSE h.uh END % 100) AS INTEGER) AS genre_hash
FROM products p LEFT JOIN f USING (genre) LEFT JOIN h USING (genre)
"""


def purchase_cross_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """String cross, polynomial and product features of quantity, amount and status per purchase."""
    p = read_table(spark, base_dir, "purchases")
    amount = F.col("total_amount").cast("double")
    return p.select(
        "transaction_id",
        F.concat(F.col("status"), F.lit("_"), F.col("quantity").cast("string")).alias("status_quantity"),
        (amount * F.length("status")).alias("amount_x_status_len"),
        *[v.alias(k) for k, v in feat.polynomial("quantity", 3).items()],
        (F.col("quantity").cast("double") * amount).alias("quantity_x_amount"),
        feat.product_skipping_nulls(["quantity", "total_amount", "original_amount"]).alias("all_product"),
    )


PURCHASE_CROSS_FEATURES_SQL = """
SELECT transaction_id,
       status || '_' || CAST(quantity AS VARCHAR) AS status_quantity,
       CAST(total_amount AS DOUBLE) * length(status) AS amount_x_status_len,
       CAST(quantity AS DOUBLE) AS quantity_poly_1,
       pow(CAST(quantity AS DOUBLE), 2) AS quantity_poly_2,
       pow(CAST(quantity AS DOUBLE), 3) AS quantity_poly_3,
       CAST(quantity AS DOUBLE) * CAST(total_amount AS DOUBLE) AS quantity_x_amount,
       1.0 * coalesce(CAST(quantity AS DOUBLE), 1.0) * coalesce(CAST(total_amount AS DOUBLE), 1.0)
           * coalesce(CAST(original_amount AS DOUBLE), 1.0) AS all_product
FROM purchases
"""


def binarize_ratings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Liked flag (rating above 3.5) and a positive-review flag (text equal to 'positive', any case)."""
    r = read_table(spark, base_dir, "ratings")
    return r.select(
        "rating_id",
        (F.col("rating").cast("double") > 3.5).cast("int").alias("liked"),
        F.coalesce((F.lower("review") == "positive").cast("int"), F.lit(0)).alias("review_positive"),
    )


BINARIZE_RATINGS_SQL = """
SELECT rating_id, CAST(CAST(rating AS DOUBLE) > 3.5 AS INTEGER) AS liked,
       CAST(coalesce(lower(review) = 'positive', false) AS INTEGER) AS review_positive
FROM ratings
"""


def select_by_variance(spark: SparkSession, base_dir: str) -> DataFrame:
    """Population variance of numeric profile and purchase columns and whether it reaches 1.0."""
    shoppers = read_table(spark, base_dir, "shoppers")
    purchases = read_table(spark, base_dir, "purchases")
    return feat.population_variances(
        [
            ("shoppers.age", shoppers, "age"),
            ("shoppers.monthly_income", shoppers, "monthly_income"),
            ("purchases.quantity", purchases, "quantity"),
            ("purchases.total_amount", purchases, "total_amount"),
        ],
        1.0,
    )


SELECT_BY_VARIANCE_SQL = """
WITH v AS (
  SELECT 'shoppers.age' AS column_name, var_pop(CAST(age AS DOUBLE)) AS variance FROM shoppers
  UNION ALL SELECT 'shoppers.monthly_income', var_pop(monthly_income) FROM shoppers
  UNION ALL SELECT 'purchases.quantity', var_pop(CAST(quantity AS DOUBLE)) FROM purchases
  UNION ALL SELECT 'purchases.total_amount', var_pop(CAST(total_amount AS DOUBLE)) FROM purchases
)
SELECT column_name, variance, coalesce(variance >= 1.0, false) AS kept FROM v
"""


def merge_feature_sets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rating features and purchase features per user merged; the purchase set wins the shared column."""
    ratings = read_table(spark, base_dir, "ratings").dropDuplicates(["rating_id"])
    rated = ratings.filter(F.col("rating").cast("double").between(1.0, 5.0)).groupBy("user_id").agg(
        F.avg(F.col("rating").cast("double")).alias("mean_rating"), F.count(F.lit(1)).alias("activity_count")
    )
    bought = read_table(spark, base_dir, "purchases").dropDuplicates().groupBy("user_id").agg(
        F.sum(F.col("total_amount").cast("double")).alias("total_spent"), F.count(F.lit(1)).alias("activity_count")
    )
    merged = feat.merge_feature_sets(rated, bought, "user_id")
    return merged.select("user_id", "mean_rating", "total_spent", "activity_count")


MERGE_FEATURE_SETS_SQL = """
WITH a AS (
  SELECT user_id, avg(CAST(rating AS DOUBLE)) AS mean_rating, count(*) AS activity_count
  FROM (SELECT DISTINCT * FROM ratings) WHERE rating BETWEEN 1 AND 5 GROUP BY user_id
),
b AS (
  SELECT user_id, sum(CAST(total_amount AS DOUBLE)) AS total_spent, count(*) AS activity_count
  FROM (SELECT DISTINCT * FROM purchases) GROUP BY user_id
)
SELECT coalesce(a.user_id, b.user_id) AS user_id, a.mean_rating, b.total_spent,
       CASE WHEN b.user_id IS NOT NULL THEN b.activity_count ELSE a.activity_count END AS activity_count
FROM a FULL OUTER JOIN b ON a.user_id = b.user_id
"""


def commerce_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per user over completed purchases: spend, items, basket size and mean discount percentage."""
    p = read_table(spark, base_dir, "purchases").filter(F.col("status") == "completed").dropDuplicates()
    total = F.col("total_amount").cast("double")
    original = F.col("original_amount").cast("double")
    discount = F.when(original > 0, F.lit(100.0) * (original - total) / original)
    agg = p.groupBy("user_id").agg(
        F.sum(total).alias("total_spent"),
        F.sum(F.col("quantity").cast("long")).alias("total_items"),
        F.avg(discount).alias("mean_discount_percentage"),
    )
    return agg.select(
        "user_id",
        "total_spent",
        "total_items",
        safe_div(F.col("total_spent"), F.col("total_items").cast("double")).alias("avg_basket_size"),
        "mean_discount_percentage",
    )


COMMERCE_FEATURES_SQL = """
WITH p AS (SELECT DISTINCT * FROM purchases WHERE status = 'completed'),
a AS (
  SELECT user_id, sum(CAST(total_amount AS DOUBLE)) AS total_spent, sum(CAST(quantity AS BIGINT)) AS total_items,
         avg(CASE WHEN original_amount > 0
                  THEN 100.0 * (CAST(original_amount AS DOUBLE) - CAST(total_amount AS DOUBLE)) / CAST(original_amount AS DOUBLE) END)
           AS mean_discount_percentage
  FROM p GROUP BY user_id
)
SELECT user_id, total_spent, total_items,
       CASE WHEN total_items <> 0 THEN total_spent / total_items END AS avg_basket_size, mean_discount_percentage
FROM a
"""


def financial_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each purchase amount relative to the buyer's monthly income, and a large-transaction flag."""
    p = read_table(spark, base_dir, "purchases").select("transaction_id", "user_id", "total_amount")
    s = read_table(spark, base_dir, "shoppers").select("user_id", "monthly_income")
    joined = p.join(s, "user_id", "left")
    amount = F.col("total_amount").cast("double")
    return joined.select(
        "transaction_id",
        "user_id",
        safe_div(amount, F.col("monthly_income")).alias("amount_to_income"),
        (amount > 1000).alias("is_large_transaction"),
    )


FINANCIAL_FEATURES_SQL = """
SELECT p.transaction_id, p.user_id,
       CASE WHEN s.monthly_income <> 0 THEN CAST(p.total_amount AS DOUBLE) / s.monthly_income END AS amount_to_income,
       CAST(p.total_amount AS DOUBLE) > 1000 AS is_large_transaction
FROM purchases p LEFT JOIN shoppers s USING (user_id)
"""


def calendar_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hour, day of week (Sunday = 1) and day of month of each rating, in UTC."""
    r = read_table(spark, base_dir, "ratings")
    return r.select(
        "rating_id",
        utc_hour("rating_date").alias("hour"),
        utc_day_of_week("rating_date").alias("day_of_week"),
        utc_day_of_month("rating_date").alias("day_of_month"),
    )


CALENDAR_FEATURES_SQL = """
SELECT rating_id, CAST(hour(rating_date) AS INTEGER) AS hour, CAST(dayofweek(rating_date) + 1 AS INTEGER) AS day_of_week,
       CAST(day(rating_date) AS INTEGER) AS day_of_month
FROM ratings
"""


def _reviews(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct (rating_id, review) rows with text, spread over the cluster for the per-row regex work."""
    reviews = read_table(spark, base_dir, "ratings").select("rating_id", "review").filter(F.col("review").isNotNull())
    return spread_rows(reviews).dropDuplicates(["rating_id"])


def review_text_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Word count, length in code points, letter and digit ratios of each review."""
    stats = feat.text_stats("review")
    return _reviews(spark, base_dir).select("rating_id", *[v.alias(k) for k, v in stats.items()])


REVIEW_TEXT_STATS_SQL = r"""
WITH r AS (SELECT DISTINCT rating_id, review FROM ratings WHERE review IS NOT NULL)
SELECT rating_id, CAST(len(regexp_extract_all(review, '\S+')) AS INTEGER) AS word_count,
       CAST(length(review) AS INTEGER) AS length,
       CASE WHEN length(review) > 0 THEN len(regexp_extract_all(review, '\p{L}')) / length(review) END AS letter_ratio,
       CASE WHEN length(review) > 0 THEN len(regexp_extract_all(review, '\p{Nd}')) / length(review) END AS digit_ratio
FROM r
"""


def review_ngrams(spark: SparkSession, base_dir: str) -> DataFrame:
    """Word bigrams of each review in order, one row per consecutive token pair."""
    toks = _reviews(spark, base_dir).select("rating_id", feat.tokens("review").alias("_t"))
    grams = toks.select("rating_id", feat.bigrams(F.col("_t")).alias("_g"))
    return grams.select("rating_id", F.posexplode("_g").alias("position", "bigram")).select(
        "rating_id", F.col("position").cast("int"), "bigram"
    )


REVIEW_NGRAMS_SQL = r"""
WITH r AS (SELECT DISTINCT rating_id, regexp_extract_all(review, '\S+') AS t FROM ratings WHERE review IS NOT NULL),
p AS (SELECT rating_id, t, unnest(range(0, len(t) - 1)) AS position FROM r WHERE len(t) >= 2)
SELECT rating_id, CAST(position AS INTEGER) AS position, t[position + 1] || ' ' || t[position + 2] AS bigram FROM p
"""


def review_sentiment(spark: SparkSession, base_dir: str) -> DataFrame:
    """(positive hits - negative hits) / tokens over the lower-cased review's white-space tokens."""
    toks = _reviews(spark, base_dir).select("rating_id", feat.tokens(F.lower("review")).alias("_t"))
    n = F.size("_t")
    pos = feat.lexicon_hits(F.col("_t"), POSITIVE_WORDS)
    neg = feat.lexicon_hits(F.col("_t"), NEGATIVE_WORDS)
    return toks.select(
        "rating_id",
        n.cast("int").alias("tokens"),
        pos.alias("positive_hits"),
        neg.alias("negative_hits"),
        F.when(n > 0, (pos - neg) / n).alias("sentiment"),
    )


REVIEW_SENTIMENT_SQL = r"""
WITH r AS (SELECT DISTINCT rating_id, regexp_extract_all(lower(review), '\S+') AS t FROM ratings WHERE review IS NOT NULL),
c AS (
  SELECT rating_id, len(t) AS n,
         len(list_filter(t, lambda x: x IN ('good', 'great', 'excellent', 'love'))) AS pos,
         len(list_filter(t, lambda x: x IN ('bad', 'poor', 'terrible', 'hate'))) AS neg
  FROM r
)
SELECT rating_id, CAST(n AS INTEGER) AS tokens, CAST(pos AS INTEGER) AS positive_hits, CAST(neg AS INTEGER) AS negative_hits,
       CASE WHEN n > 0 THEN (pos - neg) / n END AS sentiment
FROM c
"""


def interaction_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per distinct rating row: rows of the same (user, item) pair and rows of the same item."""
    r = read_table(spark, base_dir, "ratings").dropDuplicates(["rating_id"]).select("rating_id", "user_id", "item_id")
    pairs = r.groupBy("user_id", "item_id").agg(F.count(F.lit(1)).alias("pair_count"))
    items = r.groupBy("item_id").agg(F.count(F.lit(1)).alias("item_popularity"))
    return (
        r.join(pairs, ["user_id", "item_id"], "left")
        .join(items, "item_id", "left")
        .fillna(0, ["pair_count", "item_popularity"])
        .select("rating_id", "user_id", "item_id", "pair_count", "item_popularity")
    )


INTERACTION_FEATURES_SQL = """
WITH r AS (SELECT DISTINCT * FROM ratings)
SELECT rating_id, user_id, item_id,
       count(*) OVER (PARTITION BY user_id, item_id) AS pair_count,
       count(*) OVER (PARTITION BY item_id) AS item_popularity
FROM r
"""


def rating_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Count per rating value together with the column's count, mean, sample deviation, min and max."""
    r = read_table(spark, base_dir, "ratings").select(F.col("rating").cast("double").alias("rating")).filter(F.col("rating").isNotNull())
    overall = r.agg(
        F.count(F.lit(1)).alias("total_count"),
        F.avg("rating").alias("mean"),
        F.stddev_samp("rating").alias("stddev"),
        F.min("rating").alias("min"),
        F.max("rating").alias("max"),
    )
    per_value = r.groupBy("rating").agg(F.count(F.lit(1)).alias("value_count"))
    return per_value.crossJoin(F.broadcast(overall)).select("rating", "value_count", "total_count", "mean", "stddev", "min", "max")


RATING_PROFILE_SQL = """
WITH r AS (SELECT CAST(rating AS DOUBLE) AS rating FROM ratings WHERE rating IS NOT NULL),
o AS (SELECT count(*) AS total_count, avg(rating) AS mean, stddev_samp(rating) AS stddev, min(rating) AS min, max(rating) AS max FROM r)
SELECT r.rating, count(*) AS value_count, o.total_count, o.mean, o.stddev, o.min, o.max
FROM r, o GROUP BY r.rating, o.total_count, o.mean, o.stddev, o.min, o.max
"""


def _daily_purchases(spark: SparkSession, base_dir: str) -> DataFrame:
    p = read_table(spark, base_dir, "purchases").dropDuplicates()
    return p.groupBy("item_id", utc_date("transaction_date").alias("day")).agg(
        F.sum(F.col("quantity").cast("long")).alias("value")
    )


def purchase_series_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily purchase series per item with lag 1, trailing 3-point mean and weekly block means."""
    s = timeseries.series_features(_daily_purchases(spark, base_dir), "item_id", "day", "value", 1, 3, 7)
    return s.select("item_id", "day", "i", "value", "lag_1", "rolling_mean_3", "period_mean_7")


_DAILY_PURCHASES_CTE = """
d AS (
  SELECT item_id, CAST(transaction_date AS DATE) AS day, sum(CAST(quantity AS BIGINT)) AS value
  FROM (SELECT DISTINCT * FROM purchases) GROUP BY 1, 2
),
s AS (SELECT *, CAST(row_number() OVER (PARTITION BY item_id ORDER BY day) - 1 AS INTEGER) AS i FROM d)"""

PURCHASE_SERIES_FEATURES_SQL = "WITH " + _DAILY_PURCHASES_CTE + """
SELECT item_id, day, i, value,
       lag(value, 1) OVER w AS lag_1,
       CASE WHEN i >= 3 THEN avg(value) OVER (w ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING) END AS rolling_mean_3,
       CASE WHEN i > 0 AND i % 7 = 0 THEN avg(value) OVER (w ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) END AS period_mean_7
FROM s WINDOW w AS (PARTITION BY item_id ORDER BY day)
"""


def series_trend_anomalies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per item: least-squares trend of the daily purchase series and the days above 20 units."""
    return timeseries.trend_and_anomalies(_daily_purchases(spark, base_dir), "item_id", "day", "value", 20.0)


SERIES_TREND_ANOMALIES_SQL = "WITH " + _DAILY_PURCHASES_CTE + """
SELECT item_id, CAST(count(*) AS INTEGER) AS n_points,
       CASE WHEN count(*) >= 2 THEN regr_slope(CAST(value AS DOUBLE), CAST(i AS DOUBLE)) END AS slope,
       CAST(count(*) FILTER (WHERE value > 20) AS INTEGER) AS anomaly_days,
       min(day) FILTER (WHERE value > 20) AS first_anomaly_day
FROM s GROUP BY item_id
"""
