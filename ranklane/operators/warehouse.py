"""Warehouse ETL operators: summaries, cleaning, schema conformance, loads, audits and referential checks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ranklane.functions.frames import top_k


def category_summary(df: DataFrame, category: str = "category", price: str = "price", active: str = "is_active", count_col: str = "item_id") -> DataFrame:
    """Active rows per raw category value: ``item_category, item_count, average_price`` (null is its own group)."""
    return (
        df.filter(F.col(active) == F.lit(True))
        .groupBy(F.col(category).alias("item_category"))
        .agg(F.count(F.col(count_col)).alias("item_count"), F.avg(F.col(price).cast("double")).alias("average_price"))
    )


def price_tier(price: Column) -> Column:
    """Premium above 1000, Mid-range 500..1000 inclusive, otherwise Economy (null too)."""
    return F.when(price > 1000, "Premium").when(price.between(500, 1000), "Mid-range").otherwise("Economy")


def dearest_per_group(df: DataFrame, group: str, n: int = 10) -> DataFrame:
    """The n dearest rows per raw group value; ties by lower item id then later update; null prices last."""
    order = [F.col("price").desc_nulls_last(), F.col("item_id").asc(), F.col("updated_at").desc_nulls_last()]
    return top_k(df, [group], order, n, "_pos").drop("_pos")


def tier_summary(rows: DataFrame) -> DataFrame:
    price = F.col("price").cast("double")
    return rows.groupBy(price_tier(price).alias("price_tier")).agg(
        F.count(F.lit(1)).alias("item_count"),
        F.avg(price).alias("average_price"),
        F.max(price).alias("max_price"),
        F.min(price).alias("min_price"),
    )


def conform_schema(df: DataFrame, expected: T.StructType) -> DataFrame:
    """Add expected columns that are missing as typed nulls; keep every existing column."""
    out = df
    for field in expected.fields:
        if field.name not in df.columns:
            out = out.withColumn(field.name, F.lit(None).cast(field.dataType))
    return out


def latest_row_per_key(df: DataFrame, key: str, order_cols: Sequence[str]) -> DataFrame:
    """One row per key: the greatest ``order_cols`` tuple, a null counting as older than any value.

    Aggregated with ``max_by`` so each task ships one row per key; exact copies
    collapse to one row.
    """
    others = [c for c in df.columns if c != key]
    ordering = F.struct(*[part for c in order_cols for part in (F.col(c).isNotNull(), F.col(c))])
    picked = F.max_by(F.struct(*[F.col(c) for c in others]), ordering).alias("_row")
    return df.groupBy(key).agg(picked).select(key, *[F.col(f"_row.{c}").alias(c) for c in others])


def clean_catalog(df: DataFrame, key: str = "item_id") -> DataFrame:
    """One row per item (latest update wins, null oldest), null category -> 'unknown', null price and stock -> 0."""
    order = [c for c in ("updated_at", "price", "stock_quantity", "is_active", "category") if c in df.columns]
    latest = latest_row_per_key(df, key, order)
    return latest.fillna({"category": "unknown"}).withColumn(
        "price", F.coalesce(F.col("price").cast("double"), F.lit(0.0))
    ).withColumn("stock_quantity", F.coalesce(F.col("stock_quantity"), F.lit(0)))


def merge_sources(spark: SparkSession, paths: Sequence[str], skip_unreadable: bool = False) -> tuple[DataFrame, list[str]]:
    """Bag union by column name of several Parquet extracts, with ``source_index``.

    A source that cannot be read raises unless ``skip_unreadable``; skipped
    paths are returned so the caller can report them.
    """
    frames, skipped = [], []
    for i, path in enumerate(paths):
        try:
            frame = spark.read.parquet(path)
            frame.schema  # resolves the files now so a bad source fails here
        except Exception:
            if not skip_unreadable:
                raise
            skipped.append(path)
            continue
        frames.append(frame.withColumn("source_index", F.lit(i)))
    if not frames:
        raise ValueError("no readable source")
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame, allowMissingColumns=True)
    return out, skipped


def reconcile(source: DataFrame, target: DataFrame, price: str = "price") -> DataFrame:
    """One report row: row counts, negative and null prices in the target, and a pass flag."""
    s = source.agg(F.count(F.lit(1)).alias("source_rows"))
    t = target.agg(
        F.count(F.lit(1)).alias("target_rows"),
        F.count_if(F.col(price) < 0).alias("negative_price_rows"),
        F.count_if(F.col(price).isNull()).alias("null_price_rows"),
    )
    r = s.crossJoin(t)
    return r.select(
        "source_rows",
        "target_rows",
        (F.col("source_rows") == F.col("target_rows")).alias("counts_match"),
        "negative_price_rows",
        "null_price_rows",
        (F.col("target_rows") == 0).alias("target_empty"),
        ((F.col("source_rows") == F.col("target_rows")) & (F.col("negative_price_rows") == 0) & (F.col("target_rows") != 0)).alias("passed"),
    )


def unique_violations(df: DataFrame, col: str) -> DataFrame:
    """Rows whose non-null value of ``col`` occurs on more than one row (one-row table)."""
    dup = df.filter(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") > 1)
    return dup.agg(F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("violations"))


def orphans(child: DataFrame, child_col: str, parent: DataFrame, parent_col: str) -> DataFrame:
    """One-row table: child rows whose non-null key matches no parent, and their distinct keys."""
    keys = parent.select(F.col(parent_col).alias("_k")).distinct()
    lonely = child.select(F.col(child_col).alias("_k")).filter(F.col("_k").isNotNull()).join(keys, "_k", "left_anti")
    return lonely.agg(F.count(F.lit(1)).alias("orphan_rows"), F.countDistinct("_k").alias("orphan_keys"))
