"""Sales and activity reports: category totals over the tree, sales credited to served lists, activity per user and item."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ranklane.functions.frames import latest_by
from ranklane.operators.cleaning import standardize_text
from ranklane.plans.events import _FIRST_COPIES_CTE, _VALIDATION_CTE, _interactions
from ranklane.session import materialize, new_output_path
from ranklane.sources import read_table

CREDIT_WINDOW = "INTERVAL 168 HOURS"  # how long after a list was served a sale may still be credited to it
MONEY = "decimal(20,2)"


def completed_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    """Completed purchases, each transaction once."""
    purchases = read_table(spark, base_dir, "purchases").filter(standardize_text("status") == "completed")
    return purchases.select("transaction_id", "user_id", "item_id", "transaction_date", "quantity", "total_amount").dropDuplicates(["transaction_id"])


_SALES_CTE = r"""
sales AS (
  SELECT DISTINCT transaction_id, user_id, item_id, transaction_date, quantity, total_amount FROM purchases
  WHERE regexp_replace(lower(status), '^\s+|\s+$', '', 'g') = 'completed'
)"""


def _ancestors(categories: DataFrame) -> DataFrame:
    """Each category with itself and every category above it, as (category_id, above); circles are followed once.

    The reach of all links doubles in every step, so a chain of n levels takes about log2(n) steps.
    """
    ids = categories.select("category_id")
    links = categories.select("category_id", F.col("parent_category_id").alias("above")).join(ids.withColumnRenamed("category_id", "above"), "above", "left_semi")
    reach = materialize(ids.withColumn("above", F.col("category_id")).unionByName(links).distinct(), "category_reach")
    size = reach.count()
    while True:
        onward = reach.select(F.col("category_id").alias("above"), F.col("above").alias("_top"))
        reach = materialize(reach.join(onward, "above").select("category_id", F.col("_top").alias("above")).distinct(), "category_reach")
        size, before = reach.count(), size
        if size == before:
            return reach


def category_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sales, revenue and buyers of every category, alone and with all categories below it.

    An item counts for the category of its latest catalogue row. Sales without a
    known category are in no row; their number is written beside the report.
    """
    categories = read_table(spark, base_dir, "categories")
    items = latest_by(read_table(spark, base_dir, "products").select("item_id", "category_id", "updated_at"), ["item_id"], ["updated_at", "category_id"], ["category_id"])
    known = items.join(categories.select("category_id"), "category_id", "left_semi")
    per_buyer = completed_sales(spark, base_dir).join(known, "item_id", "left").groupBy("category_id", "user_id").agg(
        F.count(F.lit(1)).alias("sales"), F.sum("total_amount").alias("revenue")
    )
    per_buyer = materialize(per_buyer, "category_buyers")
    own = per_buyer.groupBy("category_id").agg(F.sum("sales").alias("own_sales"), F.sum("revenue").alias("own_revenue"))
    total = per_buyer.join(_ancestors(categories), "category_id").groupBy(F.col("above").alias("category_id")).agg(
        F.sum("sales").alias("total_sales"), F.sum("revenue").alias("total_revenue"), F.countDistinct("user_id").alias("total_buyers")
    )
    report = categories.select("category_id", "category_name").join(own, "category_id", "left").join(total, "category_id", "left").fillna(
        0, ["own_sales", "total_sales", "total_buyers"]
    )
    out = new_output_path(spark, "category_sales")
    unplaced = per_buyer.filter(F.col("category_id").isNull()).agg(F.coalesce(F.sum("sales"), F.lit(0)).alias("sales_without_category"))
    unplaced.write.mode("errorifexists").parquet(f"{out}/unplaced")
    money = [F.coalesce(c, F.lit(0)).cast(MONEY).alias(c) for c in ("own_revenue", "total_revenue")]
    report.select("category_id", "category_name", "own_sales", "total_sales", *money, "total_buyers").write.mode("errorifexists").parquet(f"{out}/report")
    return spark.read.parquet(f"{out}/report")


CATEGORY_SALES_SQL = "WITH RECURSIVE " + _SALES_CTE + """,
item AS (
  SELECT item_id, category_id FROM products
  QUALIFY row_number() OVER (PARTITION BY item_id ORDER BY updated_at DESC NULLS LAST, category_id DESC) = 1
),
sold AS (SELECT item.category_id, s.user_id, s.total_amount FROM sales s JOIN item USING (item_id)),
up AS (
  SELECT category_id, category_id AS above FROM categories
  UNION
  SELECT up.category_id, c.parent_category_id FROM up JOIN categories c ON c.category_id = up.above
  WHERE c.parent_category_id IN (SELECT category_id FROM categories)
),
own AS (SELECT category_id, count(*) AS n, sum(total_amount) AS r FROM sold GROUP BY 1),
total AS (
  SELECT up.above AS category_id, count(*) AS n, sum(total_amount) AS r, count(DISTINCT user_id) AS b FROM sold JOIN up USING (category_id) GROUP BY 1
)
SELECT c.category_id, c.category_name, coalesce(own.n, 0) AS own_sales, coalesce(total.n, 0) AS total_sales,
       coalesce(own.r, 0) AS own_revenue, coalesce(total.r, 0) AS total_revenue, coalesce(total.b, 0) AS total_buyers
FROM categories c LEFT JOIN own USING (category_id) LEFT JOIN total USING (category_id)
"""


def recommendation_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per algorithm and model version: lists served, and the sales that followed from them within a week.

    A sale is credited to the latest list served to the buyer before it that holds the item. The credited sales are written as a table.
    """
    lists = read_table(spark, base_dir, "recommendations").select(
        "recommendation_id", "user_id", "generated_at", "algorithm", "model_version",
        F.array_distinct(F.array_compact(F.coalesce(F.from_json("recommended_items", "array<bigint>"), F.array().cast("array<bigint>")))).alias("items"),
    )
    served = lists.select("recommendation_id", "user_id", "generated_at", F.explode("items").alias("item_id"))
    age = F.col("transaction_date") - F.col("generated_at")
    timely = (F.col("generated_at") <= F.col("transaction_date")) & (age < F.expr(CREDIT_WINDOW))
    credited = completed_sales(spark, base_dir).join(served, ["user_id", "item_id"]).filter(timely).groupBy("transaction_id").agg(
        F.max_by("recommendation_id", F.struct("generated_at", "recommendation_id")).alias("recommendation_id"), F.first("total_amount").alias("total_amount")
    )
    credited = materialize(credited, "credited_sales")
    per_list = credited.groupBy("recommendation_id").agg(F.count(F.lit(1)).alias("sales"), F.sum("total_amount").alias("revenue"))
    totals = lists.withColumn("items", F.size("items")).join(per_list, "recommendation_id", "left").groupBy("algorithm", "model_version").agg(
        F.count(F.lit(1)).alias("lists"), F.sum("items").alias("items_served"), F.coalesce(F.sum("sales"), F.lit(0)).alias("sales"),
        F.coalesce(F.sum("revenue"), F.lit(0)).cast(MONEY).alias("revenue"), F.count("sales").alias("lists_with_sale"),
    )
    return totals.withColumn("conversion_rate", F.col("lists_with_sale") / F.col("lists"))


RECOMMENDATION_SALES_SQL = "WITH " + _SALES_CTE + """,
l AS (SELECT *, list_distinct(coalesce(TRY_CAST(recommended_items AS BIGINT[]), [])) AS items FROM recommendations),
served AS (SELECT recommendation_id, user_id, generated_at, unnest(items) AS item_id FROM l),
credited AS (
  SELECT s.transaction_id, s.total_amount, served.recommendation_id FROM sales s JOIN served USING (user_id, item_id)
  WHERE generated_at <= transaction_date AND transaction_date < generated_at + INTERVAL 168 HOUR
  QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY generated_at DESC, recommendation_id DESC) = 1
),
c AS (SELECT recommendation_id, count(*) AS n, sum(total_amount) AS r FROM credited GROUP BY 1)
SELECT algorithm, model_version, count(*) AS lists, sum(len(items)) AS items_served, coalesce(sum(n), 0) AS sales,
       coalesce(sum(r), 0) AS revenue, count(n) AS lists_with_sale, count(n) / count(*) AS conversion_rate
FROM l LEFT JOIN c USING (recommendation_id) GROUP BY 1, 2
"""


def _whole_number(text: str) -> Column:
    return F.when(F.col(text).rlike(r"^-?[0-9]+$"), F.col(text).try_cast("bigint"))


def user_item_activity(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per user and item with any rating, completed purchase, feedback or interaction event.

    The four sources are stacked and grouped once, so a busy pair is added up in every task before the shuffle.
    """
    ratings = read_table(spark, base_dir, "ratings").filter(F.col("rating").between(1, 5)).select(
        "user_id", "item_id", F.col("rating_date").alias("at"), "rating", "rating_id", F.lit("rating").alias("kind")
    )
    sales = completed_sales(spark, base_dir).select("user_id", "item_id", F.col("transaction_date").alias("at"), "quantity", F.lit("sale").alias("kind"))
    feedback = read_table(spark, base_dir, "feedback").select("user_id", "item_id", F.col("feedback_date").alias("at"), F.lit("feedback").alias("kind"))
    events = _interactions(spark, base_dir).select(
        _whole_number("user_id_text").alias("user_id"), _whole_number("item_id_text").alias("item_id"), F.col("event_ts").alias("at"),
        F.col("interaction_type").alias("kind"),
    ).filter(F.col("user_id").isNotNull())
    rows = ratings
    for part in (sales, feedback, events):
        rows = rows.unionByName(part, allowMissingColumns=True)
    kind = F.col("kind")
    return rows.filter(F.col("item_id").isNotNull()).groupBy("user_id", "item_id").agg(
        F.max_by("rating", F.when(kind == "rating", F.struct("at", "rating_id"))).alias("rating"),
        F.coalesce(F.sum("quantity"), F.lit(0)).alias("quantity"),
        F.count_if(kind == "feedback").alias("feedbacks"),
        F.count_if(kind == "view").alias("views"),
        F.count_if(kind == "click").alias("clicks"),
        F.count_if(kind == "like").alias("likes"),
        F.min("at").alias("first_activity"),
        F.max("at").alias("last_activity"),
    )


USER_ITEM_ACTIVITY_SQL = "WITH " + _VALIDATION_CTE + _FIRST_COPIES_CTE + "," + _SALES_CTE + """,
a AS (
  SELECT user_id, item_id, rating_date AS seen, rating, rating_id, NULL AS quantity, 'rating' AS kind FROM ratings WHERE rating BETWEEN 1 AND 5
  UNION ALL SELECT user_id, item_id, transaction_date, NULL, NULL, quantity, 'sale' FROM sales
  UNION ALL SELECT user_id, item_id, feedback_date, NULL, NULL, NULL, 'feedback' FROM feedback
  UNION ALL SELECT TRY_CAST(user_text AS BIGINT), TRY_CAST(item_text AS BIGINT), TRY_CAST(ts_text AS TIMESTAMPTZ), NULL, NULL, NULL, itype
  FROM firsts WHERE etype = 'interaction' AND regexp_full_match(user_text, '-?[0-9]+') AND regexp_full_match(item_text, '-?[0-9]+')
)
SELECT user_id, item_id, arg_max(rating, row(seen, rating_id)) FILTER (WHERE kind = 'rating') AS rating, coalesce(sum(quantity), 0) AS quantity,
       count(*) FILTER (WHERE kind = 'feedback') AS feedbacks, count(*) FILTER (WHERE kind = 'view') AS views,
       count(*) FILTER (WHERE kind = 'click') AS clicks, count(*) FILTER (WHERE kind = 'like') AS likes,
       min(seen) AS first_activity, max(seen) AS last_activity
FROM a WHERE item_id IS NOT NULL AND user_id IS NOT NULL GROUP BY 1, 2
"""
