"""Cleaning, imputation, outlier and scaling queries over the raw extracts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ranklane.operators import cleaning
from ranklane.session import materialize
from ranklane.sources import read_table


def deduplicate_ratings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact repeated rows of the ratings extract removed; re-ratings with another id stay."""
    return cleaning.deduplicate(read_table(spark, base_dir, "ratings"))


DEDUPLICATE_RATINGS_SQL = "SELECT DISTINCT rating_id, user_id, item_id, rating, review, rating_date FROM ratings"


def impute_price(spark: SparkSession, base_dir: str) -> DataFrame:
    """Missing product prices filled with the mean and, as a second column, the discrete median."""
    products = read_table(spark, base_dir, "products").select("item_id", "updated_at", F.col("price").cast("double"))
    filled = cleaning.impute_numeric(products, "price", "mean", "price_mean_filled")
    return cleaning.impute_numeric(filled, "price", "median", "price_median_filled")


IMPUTE_PRICE_SQL = """
WITH p AS (SELECT item_id, updated_at, CAST(price AS DOUBLE) AS price FROM products),
s AS (SELECT avg(price) AS m, quantile_disc(price, 0.5) AS md FROM p)
SELECT item_id, updated_at, price, coalesce(price, s.m) AS price_mean_filled, coalesce(price, s.md) AS price_median_filled
FROM p, s
"""


def impute_mode_genre(spark: SparkSession, base_dir: str) -> DataFrame:
    """Missing genres filled with the most frequent genre (ties: smallest value)."""
    products = read_table(spark, base_dir, "products").select("item_id", "genre")
    return cleaning.impute_mode(products, "genre", "genre_filled")


IMPUTE_MODE_GENRE_SQL = """
WITH mode AS (SELECT genre FROM products WHERE genre IS NOT NULL GROUP BY genre ORDER BY count(*) DESC, genre LIMIT 1)
SELECT item_id, genre, coalesce(genre, (SELECT genre FROM mode)) AS genre_filled FROM products
"""


def fill_rating_defaults(spark: SparkSession, base_dir: str) -> DataFrame:
    """Missing ratings replaced by the default 0; other values unchanged."""
    ratings = read_table(spark, base_dir, "ratings")
    return ratings.select("rating_id", F.coalesce(F.col("rating").cast("double"), F.lit(0.0)).alias("rating_filled"))


FILL_RATING_DEFAULTS_SQL = "SELECT rating_id, coalesce(CAST(rating AS DOUBLE), 0.0) AS rating_filled FROM ratings"


def drop_incomplete_profiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Shopper profiles that have age, gender and monthly income."""
    shoppers = read_table(spark, base_dir, "shoppers").select("user_id", "age", "gender", "monthly_income")
    return cleaning.drop_missing(shoppers, ["age", "gender", "monthly_income"])


DROP_INCOMPLETE_PROFILES_SQL = """
SELECT user_id, age, gender, monthly_income FROM shoppers
WHERE age IS NOT NULL AND gender IS NOT NULL AND monthly_income IS NOT NULL
"""


def standardize_text(spark: SparkSession, base_dir: str) -> DataFrame:
    """Shopper email and status lower-cased with outer white space removed."""
    shoppers = read_table(spark, base_dir, "shoppers")
    return shoppers.select(
        "user_id",
        cleaning.standardize_text("email").alias("email_std"),
        cleaning.standardize_text("status").alias("status_std"),
    )


STANDARDIZE_TEXT_SQL = r"""
SELECT user_id,
       regexp_replace(lower(email), '^\s+|\s+$', '', 'g') AS email_std,
       regexp_replace(lower(status), '^\s+|\s+$', '', 'g') AS status_std
FROM shoppers
"""


def amount_outliers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Purchase amounts flagged by the IQR and z-score rules, with outliers replaced by the mean."""
    purchases = read_table(spark, base_dir, "purchases").select("transaction_id", F.col("total_amount").cast("double").alias("x"))
    return cleaning.outlier_flags(purchases, "x", 3.0)


AMOUNT_OUTLIERS_SQL = """
WITH p AS (SELECT transaction_id, CAST(total_amount AS DOUBLE) AS x FROM purchases),
s AS (SELECT quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.75) AS q3, avg(x) AS m, stddev_pop(x) AS sd FROM p),
z AS (SELECT p.transaction_id, p.x, s.q1, s.q3, s.m, CASE WHEN s.sd <> 0 THEN (p.x - s.m) / s.sd END AS z FROM p, s)
SELECT transaction_id, x,
       x BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1) AS iqr_keep,
       z,
       coalesce(abs(z) > 3, false) AS z_outlier,
       CASE WHEN abs(z) >= 3 THEN m ELSE x END AS replaced
FROM z
"""


def income_bins(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly incomes in five equal-width right-closed bins, with bin edges."""
    shoppers = read_table(spark, base_dir, "shoppers").select("user_id", "monthly_income")
    return cleaning.equal_width_bins(shoppers, "monthly_income", 5, "income")


INCOME_BINS_SQL = """
WITH s AS (SELECT min(monthly_income) AS lo, max(monthly_income) AS hi FROM shoppers),
b AS (
  SELECT user_id, monthly_income, lo, hi, (hi - lo) / 5.0 AS w,
         CASE WHEN monthly_income IS NULL THEN NULL
              WHEN hi = lo THEN 1
              ELSE least(5, greatest(1, CAST(ceil((monthly_income - lo) / ((hi - lo) / 5.0)) AS INTEGER))) END AS income_bin
  FROM shoppers, s
)
SELECT user_id, monthly_income, income_bin,
       CASE WHEN income_bin IS NULL THEN NULL WHEN hi = lo THEN lo ELSE lo + (income_bin - 1) * w END AS bin_lower,
       CASE WHEN income_bin IS NULL THEN NULL WHEN hi = lo THEN lo ELSE lo + income_bin * w END AS bin_upper
FROM b
"""


def scale_amounts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Purchase amounts scaled five ways; the fitted statistics are written as a one-row table for later use."""
    purchases = read_table(spark, base_dir, "purchases").select("transaction_id", F.col("total_amount").cast("double").alias("x"))
    stats = materialize(cleaning.fit_moments(purchases, "x"), "amount_statistics")
    return cleaning.scale_columns(purchases, "x", stats)


SCALE_AMOUNTS_SQL = """
WITH p AS (SELECT transaction_id, CAST(total_amount AS DOUBLE) AS x FROM purchases),
s AS (SELECT min(x) AS mn, max(x) AS mx, avg(x) AS m, stddev_samp(x) AS sd,
             quantile_disc(x, 0.25) AS q1, quantile_disc(x, 0.75) AS q3, sum(x * x) AS ss FROM p)
SELECT transaction_id, x,
       CASE WHEN mx - mn <> 0 THEN (x - mn) / (mx - mn) ELSE x END AS minmax,
       CASE WHEN sd IS NOT NULL AND sd <> 0 THEN (x - m) / sd ELSE x END AS zscore,
       CASE WHEN q3 - q1 <> 0 THEN (x - q1) / (q3 - q1) ELSE x END AS robust,
       ln(1 + x) AS log1p,
       CASE WHEN ss <> 0 THEN x / sqrt(ss) ELSE x END AS l2
FROM p, s
"""


def scale_ratings_bounded(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ratings scaled into [0, 1] against the fixed bounds 1 and 5, clamped."""
    ratings = read_table(spark, base_dir, "ratings").select("rating_id", F.col("rating").cast("double"))
    return ratings.withColumn("scaled", cleaning.scale_bounded("rating", 1.0, 5.0))


SCALE_RATINGS_BOUNDED_SQL = """
SELECT rating_id, CAST(rating AS DOUBLE) AS rating,
       CASE WHEN rating IS NOT NULL THEN greatest(0.0, least(1.0, (CAST(rating AS DOUBLE) - 1.0) / 4.0)) END AS scaled
FROM ratings
"""


def scale_price_by_category(spark: SparkSession, base_dir: str) -> DataFrame:
    """Product prices min-max scaled within each category."""
    products = read_table(spark, base_dir, "products").select("item_id", "category_id", F.col("price").cast("double"))
    return cleaning.minmax_by_group(products, "price", "category_id", "scaled")


SCALE_PRICE_BY_CATEGORY_SQL = """
WITH p AS (SELECT item_id, category_id, CAST(price AS DOUBLE) AS price FROM products),
g AS (SELECT category_id, min(price) AS mn, max(price) AS mx FROM p GROUP BY category_id)
SELECT p.item_id, p.category_id, p.price,
       CASE WHEN g.mx - g.mn <> 0 THEN (p.price - g.mn) / (g.mx - g.mn) ELSE p.price END AS scaled
FROM p LEFT JOIN g ON p.category_id IS NOT DISTINCT FROM g.category_id
"""


def label_encode_genre(spark: SparkSession, base_dir: str) -> DataFrame:
    """Zero-based genre codes in sorted value order."""
    products = read_table(spark, base_dir, "products").select("item_id", "genre")
    return cleaning.label_encode(products, "genre", "genre_code")


LABEL_ENCODE_GENRE_SQL = """
WITH codes AS (
  SELECT genre, CAST(row_number() OVER (ORDER BY genre) - 1 AS INTEGER) AS genre_code
  FROM (SELECT DISTINCT genre FROM products WHERE genre IS NOT NULL)
)
SELECT p.item_id, p.genre, codes.genre_code FROM products p LEFT JOIN codes USING (genre)
"""


def preprocess_profiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Automatic preprocessing: median-fill and z-score numbers, mode-fill and label-encode strings."""
    shoppers = read_table(spark, base_dir, "shoppers").select("user_id", "age", "gender", "monthly_income", "status")
    df = shoppers
    for col in ("age", "monthly_income"):
        df = cleaning.impute_numeric(df, col, "median_interpolated", f"_{col}_filled")
        df = cleaning.zscore_pop(df, f"_{col}_filled", f"{col}_z")
    for col in ("gender", "status"):
        df = cleaning.impute_mode(df, col, f"_{col}_filled")
        df = cleaning.label_encode(df, f"_{col}_filled", f"{col}_code")
    return df.select("user_id", "age_z", "monthly_income_z", "gender_code", "status_code")


PREPROCESS_PROFILES_SQL = """
WITH med AS (SELECT quantile_cont(age, 0.5) AS age_md, quantile_cont(monthly_income, 0.5) AS inc_md FROM shoppers),
gm AS (SELECT gender FROM shoppers WHERE gender IS NOT NULL GROUP BY gender ORDER BY count(*) DESC, gender LIMIT 1),
sm AS (SELECT status FROM shoppers WHERE status IS NOT NULL GROUP BY status ORDER BY count(*) DESC, status LIMIT 1),
f AS (
  SELECT user_id,
         coalesce(CAST(age AS DOUBLE), med.age_md) AS age,
         coalesce(monthly_income, med.inc_md) AS inc,
         coalesce(gender, (SELECT gender FROM gm)) AS gender,
         coalesce(status, (SELECT status FROM sm)) AS status
  FROM shoppers, med
),
st AS (SELECT avg(age) AS am, stddev_pop(age) AS asd, avg(inc) AS im, stddev_pop(inc) AS isd FROM f),
gc AS (SELECT gender, CAST(row_number() OVER (ORDER BY gender) - 1 AS INTEGER) AS code FROM (SELECT DISTINCT gender FROM f)),
sc AS (SELECT status, CAST(row_number() OVER (ORDER BY status) - 1 AS INTEGER) AS code FROM (SELECT DISTINCT status FROM f))
SELECT f.user_id,
       CASE WHEN st.asd <> 0 THEN (f.age - st.am) / st.asd ELSE 0.0 END AS age_z,
       CASE WHEN st.isd <> 0 THEN (f.inc - st.im) / st.isd ELSE 0.0 END AS monthly_income_z,
       gc.code AS gender_code,
       sc.code AS status_code
FROM f CROSS JOIN st LEFT JOIN gc ON f.gender = gc.gender LEFT JOIN sc ON f.status = sc.status
"""


def normalize_profiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Age and monthly income after every missing-value strategy with every scaling method."""
    shoppers = materialize(read_table(spark, base_dir, "shoppers").select("user_id", "age", "monthly_income"), "profiles")
    columns = ("age", "monthly_income")
    out = None
    for strategy in cleaning.STRATEGIES:
        filled = materialize(cleaning.fill_missing(shoppers, columns, strategy), "filled_profiles")
        for method in cleaning.METHODS:
            part = cleaning.scale_by_method(filled, columns, method).select(F.lit(strategy).alias("strategy"), F.lit(method).alias("method"), "user_id", *[F.round(c, 9).alias(c) for c in columns])
            out = part if out is None else out.unionByName(part)
    return out


_SCALED = """CASE method WHEN 'log' THEN CASE WHEN {0} > -1 THEN ln(1 + {0}) END ELSE
  CASE WHEN d_{0} <> 0 THEN ({0} - s_{0}) / d_{0} ELSE {0} END END"""

_SHIFT_AND_DIVISOR = """CASE method WHEN 'minmax' THEN min({0}) WHEN 'zscore' THEN avg({0}) WHEN 'robust' THEN quantile_disc({0}, 0.25) ELSE 0 END AS s_{0},
  CASE method WHEN 'minmax' THEN max({0}) - min({0}) WHEN 'zscore' THEN stddev_samp({0})
    WHEN 'robust' THEN quantile_disc({0}, 0.75) - quantile_disc({0}, 0.25) ELSE sqrt(sum({0} * {0})) END AS d_{0}"""

NORMALIZE_PROFILES_SQL = f"""
WITH p AS (SELECT user_id, CAST(age AS DOUBLE) AS age, monthly_income FROM shoppers),
filled AS (
  SELECT 'mean' AS strategy, user_id, coalesce(age, (SELECT avg(age) FROM p)) AS age,
         coalesce(monthly_income, (SELECT avg(monthly_income) FROM p)) AS monthly_income FROM p
  UNION ALL
  SELECT 'median', user_id, coalesce(age, (SELECT quantile_disc(age, 0.5) FROM p)), coalesce(monthly_income, (SELECT quantile_disc(monthly_income, 0.5) FROM p)) FROM p
  UNION ALL
  SELECT 'drop', * FROM p WHERE age IS NOT NULL AND monthly_income IS NOT NULL
),
m AS (SELECT unnest(['minmax', 'zscore', 'robust', 'log', 'l2']) AS method),
s AS (SELECT strategy, method, {_SHIFT_AND_DIVISOR.format("age")}, {_SHIFT_AND_DIVISOR.format("monthly_income")} FROM filled, m GROUP BY strategy, method)
SELECT strategy, method, user_id, round({_SCALED.format("age")}, 9) AS age, round({_SCALED.format("monthly_income")}, 9) AS monthly_income
FROM filled JOIN s USING (strategy)
"""
