"""Loading the raw extracts into the warehouse's tables under its schema rules, and deletes that its keys trigger."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ranklane.operators.cleaning import standardize_text
from ranklane.operators.warehouse import latest_row_per_key
from ranklane.session import materialize, new_output_path
from ranklane.sources import read_table

MAX_TEXT = 255


@dataclass(frozen=True)
class TableRules:
    """What a row must keep to be loaded: allowed status values, filled columns, text lengths, unique values and parents."""

    key: str
    status: tuple[str, ...] = ()
    filled: tuple[str, ...] = ()
    short: tuple[str, ...] = ()
    unique: tuple[str, ...] = ()
    parents: tuple[tuple[str, str], ...] = ()


# In load order: parents come before the tables that refer to them.
WAREHOUSE = {
    "categories": TableRules("category_id", short=("category_name",), unique=("category_name",)),
    "shoppers": TableRules("user_id", status=("active", "inactive", "banned"), short=("username", "email"), unique=("username", "email")),
    "products": TableRules("item_id", status=("available", "unavailable", "discontinued"), filled=("price",), short=("item_name",)),
    "purchases": TableRules("transaction_id", status=("pending", "completed", "failed"), parents=(("user_id", "shoppers"), ("item_id", "products"))),
    "ratings": TableRules("rating_id", filled=("rating",), parents=(("user_id", "shoppers"), ("item_id", "products"))),
    "recommendations": TableRules("recommendation_id", parents=(("user_id", "shoppers"),)),
    "feedback": TableRules("feedback_id", parents=(("user_id", "shoppers"), ("recommendation_id", "recommendations"))),
}


def with_broken_rules(rows: DataFrame, name: str, rules: TableRules, loaded: dict[str, DataFrame]) -> DataFrame:
    """``rows`` with the names of the rules that each breaks in ``broken_rules``; ``loaded`` holds the keys of the parents."""
    columns = rows.columns
    broken = []
    if rules.status:
        broken.append(F.when(~F.coalesce(standardize_text("status").isin(*rules.status), F.lit(False)), "status"))
    broken += [F.when(F.col(c).isNull(), f"{c}_missing") for c in rules.filled]
    broken += [F.when(F.length(c) > MAX_TEXT, f"{c}_too_long") for c in rules.short]
    if name == "ratings":
        broken.append(F.when(~F.col("rating").between(1, 5), "rating_out_of_range"))
    for c in rules.unique:
        first = rows.filter(F.col(c).isNotNull()).groupBy(c).agg(F.min(rules.key).alias(f"_first_{c}"))
        rows = rows.join(first, c, "left")
        broken.append(F.when(F.col(f"_first_{c}") < F.col(rules.key), f"{c}_repeated"))
    for c, parent in rules.parents:
        rows = rows.join(loaded[parent].select(F.col(WAREHOUSE[parent].key).alias(c), F.lit(True).alias(f"_has_{c}")), c, "left")
        broken.append(F.when(F.col(f"_has_{c}").isNull(), f"{c}_not_loaded"))
    return rows.select(*columns, F.array_compact(F.array(*broken)).alias("broken_rules"))


def load_warehouse(spark: SparkSession, base_dir: str) -> DataFrame:
    """Load seven tables, each key by its latest valid row, and quarantine every row that breaks a rule.

    Returns per table and key the number of source rows and whether the key was loaded. The tables lie under
    ``<run>/tables`` and the rejected rows, with the rules they break, under ``<run>/quarantine``.
    """
    out = new_output_path(spark, "warehouse_load")
    loaded, parts = {}, []
    for name, rules in WAREHOUSE.items():
        checked = materialize(with_broken_rules(read_table(spark, base_dir, name), name, rules, loaded), f"checked_{name}")
        valid = F.size("broken_rules") == 0
        good = checked.filter(valid).drop("broken_rules")
        order = [c for c in ("updated_at",) if c in good.columns]
        good = latest_row_per_key(good, rules.key, order) if order else good.dropDuplicates([rules.key])
        if rules.status:
            good = good.withColumn("status", standardize_text("status"))
        if name == "categories":
            ids = good.select(F.col("category_id").alias("_parent"))
            good = good.join(ids, F.col("parent_category_id") == F.col("_parent"), "left").withColumn("parent_category_id", F.col("_parent")).drop("_parent")
        good.write.mode("errorifexists").parquet(f"{out}/tables/{name}")
        checked.filter(~valid).write.mode("errorifexists").parquet(f"{out}/quarantine/{name}")
        loaded[name] = spark.read.parquet(f"{out}/tables/{name}")
        counts = checked.groupBy(F.col(rules.key).alias("row_id")).agg(F.count(F.lit(1)).alias("source_rows"), F.max(valid).alias("loaded"))
        parts.append(counts.select(F.lit(name).alias("table_name"), "row_id", "source_rows", "loaded"))
    report = parts[0]
    for part in parts[1:]:
        report = report.unionByName(part)
    return report


LOAD_WAREHOUSE_SQL = r"""
WITH c AS (
  SELECT category_id AS id, length(category_name) <= 255 AND category_id = min(category_id) OVER (PARTITION BY category_name) AS ok FROM categories
),
s AS (
  SELECT user_id AS id, regexp_replace(lower(status), '^\s+|\s+$', '', 'g') IN ('active', 'inactive', 'banned')
    AND length(username) <= 255 AND length(email) <= 255 AND user_id = min(user_id) OVER (PARTITION BY username)
    AND user_id = min(user_id) OVER (PARTITION BY email) AS ok
  FROM shoppers
),
p AS (
  SELECT item_id AS id, regexp_replace(lower(status), '^\s+|\s+$', '', 'g') IN ('available', 'unavailable', 'discontinued')
    AND price IS NOT NULL AND length(item_name) <= 255 AS ok
  FROM products
),
users AS (SELECT id FROM s WHERE ok),
items AS (SELECT id FROM p WHERE ok),
t AS (
  SELECT transaction_id AS id, regexp_replace(lower(status), '^\s+|\s+$', '', 'g') IN ('pending', 'completed', 'failed')
    AND user_id IN (FROM users) AND item_id IN (FROM items) AS ok
  FROM purchases
),
r AS (SELECT rating_id AS id, coalesce(rating BETWEEN 1 AND 5, false) AND user_id IN (FROM users) AND item_id IN (FROM items) AS ok FROM ratings),
l AS (SELECT recommendation_id AS id, user_id IN (FROM users) AS ok FROM recommendations),
f AS (SELECT feedback_id AS id, user_id IN (FROM users) AND recommendation_id IN (SELECT id FROM l WHERE ok) AS ok FROM feedback),
a AS (
  SELECT 'categories' AS table_name, * FROM c UNION ALL SELECT 'shoppers', * FROM s UNION ALL SELECT 'products', * FROM p
  UNION ALL SELECT 'purchases', * FROM t UNION ALL SELECT 'ratings', * FROM r UNION ALL SELECT 'recommendations', * FROM l UNION ALL SELECT 'feedback', * FROM f
)
SELECT table_name, id AS row_id, count(*) AS source_rows, bool_or(ok) AS loaded FROM a GROUP BY 1, 2
"""


def delete_unused_categories(spark: SparkSession, base_dir: str) -> DataFrame:
    """Categories that a product uses, written as a new snapshot; a parent that was deleted becomes null."""
    categories = read_table(spark, base_dir, "categories")
    used = categories.join(read_table(spark, base_dir, "products").select("category_id").distinct(), "category_id", "left_semi")
    gone = categories.join(used.select("category_id"), "category_id", "left_anti").select(F.col("category_id").alias("parent_category_id"), F.lit(True).alias("_gone"))
    cleared = F.coalesce("_gone", F.lit(False))
    kept = used.join(gone, "parent_category_id", "left").select(
        "category_id", "category_name", F.when(~cleared, F.col("parent_category_id")).alias("parent_category_id"), cleared.alias("parent_cleared")
    )
    return materialize(kept, "categories_in_use")


DELETE_UNUSED_CATEGORIES_SQL = """
WITH used AS (SELECT * FROM categories WHERE category_id IN (SELECT category_id FROM products)),
gone AS (SELECT category_id FROM categories EXCEPT SELECT category_id FROM used)
SELECT category_id, category_name, CASE WHEN parent_category_id NOT IN (FROM gone) THEN parent_category_id END AS parent_category_id,
       coalesce(parent_category_id IN (FROM gone), false) AS parent_cleared
FROM used
"""
