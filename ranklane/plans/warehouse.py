"""Warehouse jobs over the raw extracts: ETL summaries, loads, reconciliation, audits and cascades.

Jobs that write do so under the session's shared folder (``spark.checkpoint.dir``),
always into a path that did not exist before, and return what they wrote. No
job deletes or overwrites its input.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ranklane.functions.exprs import utc_date
from ranklane.functions.frames import top_k
from ranklane.operators import warehouse as wh
from ranklane.session import new_output_path
from ranklane.sources import read_table

# Columns the cleaning job expects in a product extract.
EXPECTED_ITEM_SCHEMA = T.StructType(
    [
        T.StructField("item_id", T.LongType()),
        T.StructField("category", T.StringType()),
        T.StructField("price", T.DoubleType()),
        T.StructField("stock_quantity", T.IntegerType()),
        T.StructField("is_active", T.BooleanType()),
        T.StructField("updated_at", T.TimestampType()),
    ]
)

LAST_LOAD = dt.datetime(2025, 3, 1, tzinfo=dt.timezone.utc)
AS_OF = dt.datetime(2025, 7, 1, tzinfo=dt.timezone.utc)
RETENTION_DAYS = 90
TARGET_CUTOFF = dt.datetime(2024, 7, 1, tzinfo=dt.timezone.utc)


def _ts(value: dt.datetime):
    return F.lit(value).cast("timestamp")


def _write_and_check(df: DataFrame, path: str) -> DataFrame:
    """Write Parquet to a new path, read it back and fail if the written table is empty."""
    df.write.mode("errorifexists").parquet(path)
    written = df.sparkSession.read.parquet(path)
    if written.limit(1).count() == 0:
        raise RuntimeError(f"validation failed: {path} is empty after the write")
    return written


def etl_category_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Read the product extract, keep active rows, write count and mean price per raw category value."""
    summary = wh.category_summary(read_table(spark, base_dir, "products"))
    return _write_and_check(summary, new_output_path(spark, "category_summary"))


ETL_CATEGORY_SUMMARY_SQL = """
SELECT category AS item_category, count(item_id) AS item_count, avg(CAST(price AS DOUBLE)) AS average_price
FROM products WHERE is_active GROUP BY category
"""


def etl_price_tier_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ten dearest rows per category, summarised by price tier; the tiers and a report are written."""
    products = read_table(spark, base_dir, "products")
    tiers = wh.tier_summary(wh.dearest_per_group(products, "category", 10))
    out = new_output_path(spark, "price_tiers")
    written = _write_and_check(tiers, out + "/tiers")
    report = written.agg(F.sum("item_count").alias("row_count"), F.count(F.lit(1)).alias("tiers"), F.current_timestamp().alias("written_at"))
    report.write.mode("errorifexists").json(out + "/report")
    return written


ETL_PRICE_TIER_REPORT_SQL = """
WITH top AS (
  SELECT CAST(price AS DOUBLE) AS price FROM products
  QUALIFY row_number() OVER (PARTITION BY category ORDER BY price DESC NULLS LAST, item_id, updated_at DESC NULLS LAST) <= 10
)
SELECT CASE WHEN price > 1000 THEN 'Premium' WHEN price BETWEEN 500 AND 1000 THEN 'Mid-range' ELSE 'Economy' END AS price_tier,
       count(*) AS item_count, avg(price) AS average_price, max(price) AS max_price, min(price) AS min_price
FROM top GROUP BY 1
"""


def etl_clean_category_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Conform to the expected schema, clean to one row per item, write the catalogue and the active summary."""
    products = wh.conform_schema(read_table(spark, base_dir, "products"), EXPECTED_ITEM_SCHEMA)
    cleaned = wh.clean_catalog(products)
    out = new_output_path(spark, "clean_category_summary")
    catalog = _write_and_check(cleaned, out + "/catalog")
    summary = catalog.filter(F.col("is_active") == F.lit(True)).groupBy(F.col("category").alias("item_category")).agg(
        F.count(F.lit(1)).alias("item_count"), F.avg("price").alias("average_price")
    )
    return _write_and_check(summary, out + "/summary")


_CLEAN_CATALOG_CTE = """
cleaned AS (
  SELECT item_id, coalesce(category, 'unknown') AS category, coalesce(CAST(price AS DOUBLE), 0.0) AS price,
         coalesce(stock_quantity, 0) AS stock_quantity, is_active, updated_at
  FROM products
  QUALIFY row_number() OVER (PARTITION BY item_id ORDER BY updated_at DESC NULLS LAST, price DESC NULLS LAST,
                             stock_quantity DESC NULLS LAST, is_active DESC NULLS LAST, category DESC NULLS LAST) = 1
)"""

ETL_CLEAN_CATEGORY_SUMMARY_SQL = "WITH " + _CLEAN_CATALOG_CTE + """
SELECT category AS item_category, count(*) AS item_count, avg(price) AS average_price FROM cleaned WHERE is_active GROUP BY category
"""


def etl_incremental_archive(spark: SparkSession, base_dir: str) -> DataFrame:
    """Append rows changed since the last load, split them into current and archive zones, compact the target.

    The archive is written partitioned by day; the compacted copy goes to a new
    path and is what the job returns.
    """
    products = read_table(spark, base_dir, "products")
    loaded = products.filter(F.col("updated_at") > _ts(LAST_LOAD)).select(
        "item_id", "item_name", "category", "price", "stock_quantity", "is_active", "updated_at"
    )
    cutoff = _ts(AS_OF - dt.timedelta(days=RETENTION_DAYS))
    zoned = loaded.withColumn("zone", F.when(F.col("updated_at") < cutoff, "archive").otherwise("current"))
    out = new_output_path(spark, "incremental_archive")
    zoned.write.mode("append").parquet(out + "/target")
    target = spark.read.parquet(out + "/target")
    target.filter(F.col("zone") == "archive").withColumn("archive_date", utc_date("updated_at")).write.mode(
        "errorifexists"
    ).partitionBy("archive_date").parquet(out + "/archive")
    target.hint("rebalance").write.mode("errorifexists").parquet(out + "/compacted")
    return spark.read.parquet(out + "/compacted")


ETL_INCREMENTAL_ARCHIVE_SQL = """
SELECT item_id, item_name, category, price, stock_quantity, is_active, updated_at,
       CASE WHEN updated_at < TIMESTAMPTZ '2025-07-01 00:00:00+00' - INTERVAL 90 DAY THEN 'archive' ELSE 'current' END AS zone
FROM products WHERE updated_at > TIMESTAMPTZ '2025-03-01 00:00:00+00'
"""


def merge_product_sources(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bag union by name of the product extract and an older extract lacking genre and tags."""
    older = new_output_path(spark, "older_extract")
    read_table(spark, base_dir, "products").drop("genre", "tags").write.mode("errorifexists").parquet(older)
    merged, skipped = wh.merge_sources(spark, [f"{base_dir.rstrip('/')}/products.parquet", older])
    if skipped:
        raise RuntimeError(f"unreadable sources: {skipped}")
    return merged.select("item_id", "genre", "tags", "price", "updated_at", "source_index")


MERGE_PRODUCT_SOURCES_SQL = """
SELECT item_id, genre, tags, price, updated_at, 0 AS source_index FROM products
UNION ALL
SELECT item_id, NULL, NULL, price, updated_at, 1 FROM products
"""


def append_missing_products(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows of items the target catalogue does not hold yet, appended to that target."""
    products = read_table(spark, base_dir, "products")
    target_path = new_output_path(spark, "catalog_target")
    products.filter(F.col("created_at") < _ts(TARGET_CUTOFF)).write.mode("errorifexists").parquet(target_path)
    target = spark.read.parquet(target_path)
    missing = products.join(target.select("item_id").distinct(), "item_id", "left_anti")
    # Materialise the batch before appending: the anti-join reads the target, which the append changes.
    batch_path = new_output_path(spark, "catalog_batch")
    missing.write.mode("errorifexists").parquet(batch_path)
    batch = spark.read.parquet(batch_path)
    batch.write.mode("append").parquet(target_path)
    return batch.select("item_id", "item_name", "price", "created_at", "updated_at")


APPEND_MISSING_PRODUCTS_SQL = """
SELECT item_id, item_name, price, created_at, updated_at FROM products
WHERE item_id NOT IN (SELECT item_id FROM products WHERE created_at < TIMESTAMPTZ '2024-07-01 00:00:00+00')
"""


def reconcile_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """Source extract against the cleaned target (latest row per item): counts, bad prices, emptiness."""
    products = read_table(spark, base_dir, "products")
    target = wh.latest_row_per_key(products, "item_id", ["updated_at", "price", "stock_quantity", "is_active", "category"])
    return wh.reconcile(products, target)


RECONCILE_LOAD_SQL = """
WITH t AS (
  SELECT * FROM products
  QUALIFY row_number() OVER (PARTITION BY item_id ORDER BY updated_at DESC NULLS LAST, price DESC NULLS LAST,
                             stock_quantity DESC NULLS LAST, is_active DESC NULLS LAST, category DESC NULLS LAST) = 1
),
s AS (SELECT count(*) AS source_rows FROM products),
c AS (SELECT count(*) AS target_rows, count(*) FILTER (WHERE price < 0) AS negative_price_rows,
             count(*) FILTER (WHERE price IS NULL) AS null_price_rows FROM t)
SELECT source_rows, target_rows, source_rows = target_rows AS counts_match, negative_price_rows, null_price_rows,
       target_rows = 0 AS target_empty, source_rows = target_rows AND negative_price_rows = 0 AND target_rows <> 0 AS passed
FROM s, c
"""

# Allowed values of the status columns.
SHOPPER_STATUSES = ("active", "inactive", "banned")
PRODUCT_STATUSES = ("available", "unavailable", "discontinued")
PURCHASE_STATUSES = ("pending", "completed", "failed")
MAX_TEXT_LENGTH = 255


def audit_constraints(spark: SparkSession, base_dir: str) -> DataFrame:
    """Violations of the schema's key, not-null, length, domain and range rules, one row per rule."""
    t = {name: read_table(spark, base_dir, name) for name in ("shoppers", "products", "ratings", "purchases", "categories")}
    parts = []

    def rule(table, column, kind, one_row):
        parts.append(one_row.select(F.lit(table).alias("table_name"), F.lit(column).alias("column_name"), F.lit(kind).alias("rule"), F.col("violations").cast("long")))

    for table, column in [("shoppers", "user_id"), ("shoppers", "username"), ("shoppers", "email"), ("products", "item_id"),
                          ("ratings", "rating_id"), ("purchases", "transaction_id"), ("categories", "category_name")]:
        rule(table, column, "unique", wh.unique_violations(t[table], column))
    simple = {
        "shoppers": [
            ("username", "max_length", F.length("username") > MAX_TEXT_LENGTH),
            ("email", "max_length", F.length("email") > MAX_TEXT_LENGTH),
            ("status", "domain", F.col("status").isNotNull() & ~F.col("status").isin(*SHOPPER_STATUSES)),
        ],
        "products": [
            ("price", "not_null", F.col("price").isNull()),
            ("category_id", "not_null", F.col("category_id").isNull()),
            ("status", "domain", F.col("status").isNotNull() & ~F.col("status").isin(*PRODUCT_STATUSES)),
        ],
        "ratings": [
            ("rating", "not_null", F.col("rating").isNull()),
            ("rating", "range", F.col("rating").isNotNull() & ~F.col("rating").between(1.0, 5.0)),
        ],
        "purchases": [("status", "domain", F.col("status").isNotNull() & ~F.col("status").isin(*PURCHASE_STATUSES))],
    }
    for table, rules in simple.items():
        # One scan per table counts all of its simple rules at once.
        counts = t[table].agg(*[F.count_if(cond).alias(f"_{i}") for i, (_, _, cond) in enumerate(rules)])
        stacked = counts.select(
            F.explode(
                F.array(*[F.struct(F.lit(c).alias("column_name"), F.lit(k).alias("rule"), F.col(f"_{i}").alias("violations"))
                          for i, (c, k, _) in enumerate(rules)])
            ).alias("_r")
        ).select(F.lit(table).alias("table_name"), "_r.column_name", "_r.rule", F.col("_r.violations").cast("long").alias("violations"))
        parts.append(stacked)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


AUDIT_CONSTRAINTS_SQL = """
WITH u AS (
  SELECT 'shoppers' AS table_name, 'user_id' AS column_name, 'unique' AS rule,
         (SELECT coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM shoppers WHERE user_id IS NOT NULL GROUP BY user_id HAVING count(*) > 1)) AS violations
  UNION ALL SELECT 'shoppers', 'username', 'unique', (SELECT coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM shoppers WHERE username IS NOT NULL GROUP BY username HAVING count(*) > 1))
  UNION ALL SELECT 'shoppers', 'email', 'unique', (SELECT coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM shoppers WHERE email IS NOT NULL GROUP BY email HAVING count(*) > 1))
  UNION ALL SELECT 'products', 'item_id', 'unique', (SELECT coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM products WHERE item_id IS NOT NULL GROUP BY item_id HAVING count(*) > 1))
  UNION ALL SELECT 'ratings', 'rating_id', 'unique', (SELECT coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM ratings WHERE rating_id IS NOT NULL GROUP BY rating_id HAVING count(*) > 1))
  UNION ALL SELECT 'purchases', 'transaction_id', 'unique', (SELECT coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM purchases WHERE transaction_id IS NOT NULL GROUP BY transaction_id HAVING count(*) > 1))
  UNION ALL SELECT 'categories', 'category_name', 'unique', (SELECT coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM categories WHERE category_name IS NOT NULL GROUP BY category_name HAVING count(*) > 1))
  UNION ALL SELECT 'shoppers', 'username', 'max_length', (SELECT count(*) FROM shoppers WHERE length(username) > 255)
  UNION ALL SELECT 'shoppers', 'email', 'max_length', (SELECT count(*) FROM shoppers WHERE length(email) > 255)
  UNION ALL SELECT 'shoppers', 'status', 'domain', (SELECT count(*) FROM shoppers WHERE status IS NOT NULL AND status NOT IN ('active', 'inactive', 'banned'))
  UNION ALL SELECT 'products', 'price', 'not_null', (SELECT count(*) FROM products WHERE price IS NULL)
  UNION ALL SELECT 'products', 'category_id', 'not_null', (SELECT count(*) FROM products WHERE category_id IS NULL)
  UNION ALL SELECT 'products', 'status', 'domain', (SELECT count(*) FROM products WHERE status IS NOT NULL AND status NOT IN ('available', 'unavailable', 'discontinued'))
  UNION ALL SELECT 'ratings', 'rating', 'not_null', (SELECT count(*) FROM ratings WHERE rating IS NULL)
  UNION ALL SELECT 'ratings', 'rating', 'range', (SELECT count(*) FROM ratings WHERE rating IS NOT NULL AND NOT (rating BETWEEN 1.0 AND 5.0))
  UNION ALL SELECT 'purchases', 'status', 'domain', (SELECT count(*) FROM purchases WHERE status IS NOT NULL AND status NOT IN ('pending', 'completed', 'failed'))
)
SELECT table_name, column_name, rule, CAST(violations AS BIGINT) AS violations FROM u
"""

# Declared foreign keys: (child table, child column, parent table, parent column).
FOREIGN_KEYS = (
    ("ratings", "user_id", "shoppers", "user_id"),
    ("purchases", "user_id", "shoppers", "user_id"),
    ("feedback", "user_id", "shoppers", "user_id"),
    ("recommendations", "user_id", "shoppers", "user_id"),
    ("ratings", "item_id", "products", "item_id"),
    ("purchases", "item_id", "products", "item_id"),
    ("feedback", "item_id", "products", "item_id"),
    ("feedback", "recommendation_id", "recommendations", "recommendation_id"),
    ("products", "category_id", "categories", "category_id"),
    ("categories", "parent_category_id", "categories", "category_id"),
)


def find_orphans(spark: SparkSession, base_dir: str) -> DataFrame:
    """Child rows whose non-null foreign key has no parent, per declared foreign key."""
    parts = []
    for child, ccol, parent, pcol in FOREIGN_KEYS:
        counts = wh.orphans(read_table(spark, base_dir, child), ccol, read_table(spark, base_dir, parent), pcol)
        parts.append(counts.select(
            F.lit(child).alias("child_table"), F.lit(ccol).alias("child_column"), F.lit(parent).alias("parent_table"),
            "orphan_rows", "orphan_keys",
        ))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


FIND_ORPHANS_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS child_table, '{cc}' AS child_column, '{p}' AS parent_table, count(*) AS orphan_rows,
       count(DISTINCT x.{cc}) AS orphan_keys
FROM {c} x WHERE x.{cc} IS NOT NULL AND x.{cc} NOT IN (SELECT {pc} FROM {p} WHERE {pc} IS NOT NULL)"""
    for c, cc, p, pc in FOREIGN_KEYS
)


def cascade_delete_users(spark: SparkSession, base_dir: str) -> DataFrame:
    """Remove banned users and everything hanging off them; write the kept rows and report counts per table."""
    tables = {n: read_table(spark, base_dir, n) for n in ("shoppers", "ratings", "purchases", "recommendations", "feedback")}
    deleted = tables["shoppers"].filter(F.col("status") == "banned").select("user_id").distinct()
    removed_recs = tables["recommendations"].join(deleted, "user_id", "left_semi").select("recommendation_id").distinct()
    kept = {
        "shoppers": tables["shoppers"].filter(~F.coalesce(F.col("status") == "banned", F.lit(False))),
        "ratings": tables["ratings"].join(deleted, "user_id", "left_anti"),
        "purchases": tables["purchases"].join(deleted, "user_id", "left_anti"),
        "recommendations": tables["recommendations"].join(deleted, "user_id", "left_anti"),
        "feedback": tables["feedback"].join(deleted, "user_id", "left_anti").join(removed_recs, "recommendation_id", "left_anti"),
    }
    out = new_output_path(spark, "cascade_delete")
    parts = []
    for name, frame in kept.items():
        frame.write.mode("errorifexists").parquet(f"{out}/{name}")
        total = tables[name].agg(F.count(F.lit(1)).alias("_all"))
        left = spark.read.parquet(f"{out}/{name}").agg(F.count(F.lit(1)).alias("rows_kept"))
        parts.append(total.crossJoin(left).select(
            F.lit(name).alias("table_name"), (F.col("_all") - F.col("rows_kept")).alias("rows_removed"), "rows_kept"
        ))
    report = parts[0]
    for p in parts[1:]:
        report = report.unionByName(p)
    return report


CASCADE_DELETE_USERS_SQL = """
WITH d AS (SELECT DISTINCT user_id FROM shoppers WHERE status = 'banned'),
rr AS (SELECT DISTINCT recommendation_id FROM recommendations WHERE user_id IN (SELECT user_id FROM d)),
c AS (
  SELECT 'shoppers' AS table_name, count(*) FILTER (WHERE status = 'banned') AS rows_removed, count(*) FILTER (WHERE status IS NULL OR status <> 'banned') AS rows_kept FROM shoppers
  UNION ALL SELECT 'ratings', count(*) FILTER (WHERE user_id IN (SELECT user_id FROM d)), count(*) FILTER (WHERE user_id IS NULL OR user_id NOT IN (SELECT user_id FROM d)) FROM ratings
  UNION ALL SELECT 'purchases', count(*) FILTER (WHERE user_id IN (SELECT user_id FROM d)), count(*) FILTER (WHERE user_id IS NULL OR user_id NOT IN (SELECT user_id FROM d)) FROM purchases
  UNION ALL SELECT 'recommendations', count(*) FILTER (WHERE user_id IN (SELECT user_id FROM d)), count(*) FILTER (WHERE user_id IS NULL OR user_id NOT IN (SELECT user_id FROM d)) FROM recommendations
  UNION ALL SELECT 'feedback',
    count(*) FILTER (WHERE user_id IN (SELECT user_id FROM d) OR recommendation_id IN (SELECT recommendation_id FROM rr)),
    count(*) FILTER (WHERE NOT (coalesce(user_id IN (SELECT user_id FROM d), false) OR coalesce(recommendation_id IN (SELECT recommendation_id FROM rr), false)))
  FROM feedback
)
SELECT table_name, rows_removed, rows_kept FROM c
"""


def enrich_ratings_with_catalog(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct ratings joined to the latest catalogue row of their item (category, genre, tags, price)."""
    ratings = read_table(spark, base_dir, "ratings").dropDuplicates(["rating_id"])
    products = read_table(spark, base_dir, "products").select("item_id", "category", "genre", "tags", "price", "updated_at", "stock_quantity", "is_active")
    catalog = wh.latest_row_per_key(products, "item_id", ["updated_at", "price", "stock_quantity", "is_active", "category"])
    return ratings.join(catalog, "item_id").select(
        "rating_id", "user_id", "item_id", F.col("rating").cast("double"), "category", "genre", "tags", F.col("price").cast("double")
    )


ENRICH_RATINGS_WITH_CATALOG_SQL = """
WITH cat AS (
  SELECT * FROM products
  QUALIFY row_number() OVER (PARTITION BY item_id ORDER BY updated_at DESC NULLS LAST, price DESC NULLS LAST,
                             stock_quantity DESC NULLS LAST, is_active DESC NULLS LAST, category DESC NULLS LAST) = 1
)
SELECT r.rating_id, r.user_id, r.item_id, CAST(r.rating AS DOUBLE) AS rating, cat.category, cat.genre, cat.tags,
       CAST(cat.price AS DOUBLE) AS price
FROM (SELECT DISTINCT * FROM ratings) r JOIN cat USING (item_id)
"""


def dearest_items_per_category(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten dearest product rows per raw category value (null price last; ties by lower item id, then later update)."""
    products = read_table(spark, base_dir, "products").select("category", "item_id", F.col("price").cast("double"), "updated_at")
    order = [F.col("price").desc_nulls_last(), F.col("item_id").asc(), F.col("updated_at").desc_nulls_last()]
    return top_k(products, ["category"], order, 10).select("category", "item_id", "price", "updated_at", F.col("rank").cast("int"))


DEAREST_ITEMS_PER_CATEGORY_SQL = """
SELECT category, item_id, CAST(price AS DOUBLE) AS price, updated_at,
       CAST(row_number() OVER (PARTITION BY category ORDER BY price DESC NULLS LAST, item_id, updated_at DESC NULLS LAST) AS INTEGER) AS rank
FROM products QUALIFY rank <= 10
"""
