"""DataFrame idioms used across operators."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ranklane.session import materialize


def _cols(cols: Sequence[str | Column]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cols]


def with_rank(df: DataFrame, partition_by: Sequence[str], order_by: Sequence[str | Column], rank_col: str = "rank") -> DataFrame:
    """Add a 1-based ``row_number`` per partition in the given order."""
    w = Window.partitionBy(*partition_by).orderBy(*_cols(order_by))
    return df.withColumn(rank_col, F.row_number().over(w))


def top_k(
    df: DataFrame,
    partition_by: Sequence[str],
    order_by: Sequence[str | Column],
    k: int,
    rank_col: str = "rank",
) -> DataFrame:
    """The first ``k`` rows per partition.

    The filter sits right next to ``row_number`` so Spark plans a
    ``WindowGroupLimit``: each task keeps only its local top ``k`` per key before
    the shuffle, so a hot key ships at most ``k`` rows per map task. Without a
    partition key the top ``k`` is an ``orderBy().limit()`` (every task keeps its
    own top ``k``; only those rows meet in one place), then numbered.
    """
    if not partition_by:
        head = df.orderBy(*_cols(order_by)).limit(k)
        return with_rank(head, [], order_by, rank_col)
    return with_rank(df, partition_by, order_by, rank_col).filter(F.col(rank_col) <= k)


def latest_by(df: DataFrame, keys: Sequence[str], order_by: Sequence[str], value_cols: Sequence[str] | None = None) -> DataFrame:
    """One row per key: the row whose ``order_by`` tuple is greatest.

    Written as an aggregate (``max_by`` over a struct) rather than a window so the
    map side pre-aggregates: each task ships one row per key, whatever the key's
    size.
    """
    value_cols = list(value_cols) if value_cols is not None else [c for c in df.columns if c not in keys]
    order = F.struct(*[F.col(c) for c in order_by])
    picked = F.max_by(F.struct(*[F.col(c) for c in value_cols]), order).alias("_row")
    return df.groupBy(*keys).agg(picked).select(*keys, *[F.col(f"_row.{c}").alias(c) for c in value_cols])


def descending_prefix_sums(
    df: DataFrame,
    order_col: str,
    value_cols: Sequence[str],
    group_cols: Sequence[str] = (),
    buckets: int = 64,
) -> DataFrame:
    """Running sums of ``value_cols`` over rows in descending ``order_col``, per group.

    Adds ``cum_<col>`` = sum over the group's rows with order value >= this row's
    value, for a table with one row per (group, distinct order value). Computed
    without a window over a whole group: rows are cut into score ranges at
    approximate quantiles (per group), each range is summed, the few range
    totals are accumulated, and a window inside each range finishes the sum. A
    large group is therefore spread over ``buckets`` tasks.
    """
    groups = list(group_cols)
    fractions = [i / buckets for i in range(1, buckets)]
    x = F.col(order_col)
    cut_agg = F.percentile_approx(x, fractions, 1000).alias("_cuts")
    cuts = df.groupBy(*groups).agg(cut_agg) if groups else df.agg(cut_agg)
    joined = df.join(cuts, groups) if groups else df.crossJoin(F.broadcast(cuts))
    bucketed = joined.withColumn("_b", F.size(F.filter(F.col("_cuts"), lambda c: c < x))).drop("_cuts")
    totals = bucketed.groupBy(*groups, "_b").agg(*[F.sum(c).alias(f"_t_{c}") for c in value_cols])
    above = Window.partitionBy(*groups).orderBy(F.col("_b").desc()).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        *groups, "_b", *[F.coalesce(F.sum(f"_t_{c}").over(above), F.lit(0)).alias(f"_o_{c}") for c in value_cols]
    )
    inside = Window.partitionBy(*groups, "_b").orderBy(x.desc()).rowsBetween(Window.unboundedPreceding, 0)
    out = bucketed.join(offsets, [*groups, "_b"])
    for c in value_cols:
        out = out.withColumn(f"cum_{c}", F.col(f"_o_{c}") + F.sum(c).over(inside))
    return out.drop("_b", *[f"_o_{c}" for c in value_cols])


def spread_rows(df: DataFrame) -> DataFrame:
    """Round-robin the rows over the cluster when the input has fewer partitions than cores.

    For CPU-heavy per-row work (JSON parsing, long-text regexes) on inputs that
    arrive as a few large files. Inputs that already span at least one
    partition per core are returned unchanged, so large tables pay no shuffle.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(parallelism) if df.rdd.getNumPartitions() < parallelism else df


def ordered_positions(df: DataFrame, value_col: str, id_col: str, out: str = "position") -> DataFrame:
    """1-based positions in (value descending, id ascending) order without a global window.

    The rows are sorted in ranges of value and id, so that equal values may span
    several ranges, and written once; each range then starts after the sum of
    the ones before it. Only one count per range reaches the driver.
    """
    order = [F.col(value_col).desc(), F.col(id_col).asc()]
    placed = df.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("_at", F.monotonically_increasing_id())
    placed = materialize(placed, "ordered").withColumn("_range", F.shiftright("_at", 33))
    counts = sorted((r["_range"], r["count"]) for r in placed.groupBy("_range").count().collect())
    before, rows = 0, []
    for name, n in counts:
        rows.append((name, before - (name << 33) + 1))
        before += n
    starts = F.broadcast(df.sparkSession.createDataFrame(rows, "_range long, _start long"))
    return placed.join(starts, "_range").withColumn(out, F.col("_at") + F.col("_start")).drop("_at", "_range", "_start")


def cut_into_ranges(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """``df`` cut into ranges of similar size by key and order, numbered in ``_range`` and written once.

    A key with very many rows spans several ranges, so no task has to hold it
    whole. Each range goes on with at most one key of the range before it.
    """
    return materialize(df.repartitionByRange(*_cols(keys), *_cols(order)).withColumn("_range", F.spark_partition_id()), "ranges")


def running_sums(df: DataFrame, keys: Sequence[str], order: Sequence[str], values: Sequence[str]) -> DataFrame:
    """Replace each of ``values`` (never null) by its sum over the key's rows up to this one, in ascending ``order``.

    Sums run inside ranges of rows. What a key brings along from earlier ranges is
    one row per range at most, and is broadcast.
    """
    placed = cut_into_ranges(df, keys, order)
    inside = Window.partitionBy("_range", *keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.partitionBy(*keys).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    totals = placed.groupBy("_range", *keys).agg(*[F.sum(v).alias(v) for v in values])
    carried = totals.select("_range", *keys, *[F.sum(v).over(earlier).alias(f"_{v}") for v in values]).filter(F.col(f"_{values[0]}").isNotNull())
    summed = placed.select("_range", *[c for c in df.columns if c not in values], *[F.sum(v).over(inside).alias(v) for v in values])
    whole = [(F.col(v) + F.coalesce(f"_{v}", F.lit(0))).alias(v) for v in values]
    return summed.join(F.broadcast(carried), ["_range", *keys], "left").select(*[c for c in df.columns if c not in values], *whole)
