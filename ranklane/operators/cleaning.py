"""Cleaning, imputation, outlier and scaling operators.

Every statistic is computed by one aggregate over the whole column and joined
back as a one-row table (a *stats join*), never with an unpartitioned window.
Statistics tables are returned by ``fit_*`` functions so new data can be scaled
with the same numbers.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ranklane.functions.frames import descending_prefix_sums
from ranklane.session import materialize


def deduplicate(df: DataFrame) -> DataFrame:
    """Whole-row distinct; nulls compare equal."""
    return df.dropDuplicates()


def exact_quantiles(df: DataFrame, col: str, discrete: dict[str, float] | None = None, interpolated: dict[str, float] | None = None) -> DataFrame:
    """One-row table of exact quantiles of the non-null values of ``col``, by output name.

    A discrete quantile is the smallest value whose cumulative share reaches the
    wanted one; an interpolated one lies between two neighbours in order. Equal
    values are counted first, and running counts are built per value range, so
    no task holds all values. The row is written as a table, so later plans stay small.
    """
    x = F.col(col).cast("double")
    counts = df.select(x.alias("_x")).filter(F.col("_x").isNotNull()).groupBy("_x").agg(F.count(F.lit(1)).alias("_c"))
    counts = materialize(counts, "value_counts")
    running = descending_prefix_sums(counts.withColumn("_down", -F.col("_x")), "_down", ["_c"])
    rows = running.crossJoin(F.broadcast(counts.agg(F.sum("_c").alias("_n"))))

    def at(place: Column) -> Column:
        """The value at a zero-based place in ascending order."""
        return F.min(F.when(F.col("cum__c") > place, F.col("_x")))

    out = [at(F.ceil(F.col("_n") * F.lit(q)) - 1).alias(name) for name, q in (discrete or {}).items()]
    for name, q in (interpolated or {}).items():
        place = (F.col("_n") - 1) * F.lit(q)
        low, high, part = at(F.floor(place)), at(F.ceil(place)), F.max(place - F.floor(place))
        out.append((low + part * (high - low)).alias(name))
    return materialize(rows.agg(*out), "quantiles")


def impute_numeric(df: DataFrame, col: str, strategy: str = "mean", out: str | None = None) -> DataFrame:
    """Fill nulls with the column mean, discrete median ("median") or interpolated median ("median_interpolated")."""
    out = out or col
    x = F.col(col).cast("double")
    if strategy == "mean":
        stats = df.agg(F.avg(x).alias("_fill"))
    elif strategy == "median":
        stats = exact_quantiles(df, col, discrete={"_fill": 0.5})
    elif strategy == "median_interpolated":
        stats = exact_quantiles(df, col, interpolated={"_fill": 0.5})
    else:
        raise ValueError(f"unknown imputation strategy {strategy!r}")
    return df.crossJoin(F.broadcast(stats)).withColumn(out, F.coalesce(x, F.col("_fill"))).drop("_fill")


def mode_value(df: DataFrame, col: str) -> DataFrame:
    """One-row table with the most frequent non-null value of ``col`` (ties: smallest value)."""
    counts = df.filter(F.col(col).isNotNull()).groupBy(col).count()
    return counts.agg(F.min_by(F.col(col), F.struct(-F.col("count"), F.col(col))).alias("_mode"))


def impute_mode(df: DataFrame, col: str, out: str | None = None) -> DataFrame:
    """Fill nulls with the most frequent value (ties: smallest in binary order)."""
    out = out or col
    return df.crossJoin(F.broadcast(mode_value(df, col))).withColumn(out, F.coalesce(F.col(col), F.col("_mode"))).drop("_mode")


def standardize_text(col: str | Column) -> Column:
    """Lower-case and strip all outer white space (tabs and newlines too); inner space is kept."""
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_replace(F.lower(c), r"^\s+|\s+$", "")


def fit_moments(df: DataFrame, col: str) -> DataFrame:
    """One-row table: min, max, mean, population and sample deviation, sum of squares, quartiles."""
    x = F.col(col).cast("double")
    quartiles = exact_quantiles(df, col, {"q1_disc": 0.25, "q3_disc": 0.75}, {"q1_interp": 0.25, "q3_interp": 0.75})
    moments = df.agg(
        F.min(x).alias("min"),
        F.max(x).alias("max"),
        F.avg(x).alias("mean"),
        F.stddev_pop(x).alias("sd_pop"),
        F.stddev_samp(x).alias("sd_samp"),
        F.sum(x * x).alias("sum_sq"),
    )
    return moments.crossJoin(F.broadcast(quartiles))


def with_stats(df: DataFrame, stats: DataFrame, prefix: str = "_s_") -> DataFrame:
    """Attach a one-row statistics table to every row (broadcast; its size is one row)."""
    renamed = stats.select(*[F.col(c).alias(prefix + c) for c in stats.columns])
    return df.crossJoin(F.broadcast(renamed))


def outlier_flags(df: DataFrame, x: str, z_threshold: float = 3.0) -> DataFrame:
    """IQR keep flag, population z-score, z outlier flag and the value with outliers replaced by the mean."""
    s = with_stats(df, fit_moments(df, x))
    q1, q3 = F.col("_s_q1_interp"), F.col("_s_q3_interp")
    iqr = q3 - q1
    sd = F.col("_s_sd_pop")
    z = F.when(sd != 0, (F.col(x) - F.col("_s_mean")) / sd)
    return s.select(
        *df.columns,
        F.col(x).between(q1 - 1.5 * iqr, q3 + 1.5 * iqr).alias("iqr_keep"),
        z.alias("z"),
        F.coalesce(F.abs(z) > z_threshold, F.lit(False)).alias("z_outlier"),
        F.when(F.abs(z) >= z_threshold, F.col("_s_mean")).otherwise(F.col(x)).alias("replaced"),
    )


def equal_width_bins(df: DataFrame, col: str, bins: int, prefix: str) -> DataFrame:
    """Right-closed equal-width bins over [min, max]; the minimum falls in bin 1.

    Adds ``<prefix>_bin``, ``bin_lower`` and ``bin_upper`` (null for null input).
    """
    x = F.col(col).cast("double")
    stats = df.agg(F.min(x).alias("_lo"), F.max(x).alias("_hi"))
    lo, hi = F.col("_lo"), F.col("_hi")
    width = (hi - lo) / F.lit(float(bins))
    raw = F.ceil((x - lo) / width)
    b = F.when(x.isNull(), None).when(hi == lo, 1).otherwise(F.least(F.lit(bins), F.greatest(F.lit(1), raw)).cast("int"))
    lower = F.when(hi == lo, lo).otherwise(lo + (b - 1) * width)
    upper = F.when(hi == lo, lo).otherwise(lo + b * width)
    return (
        df.crossJoin(F.broadcast(stats))
        .withColumn(f"{prefix}_bin", b.cast("int"))
        .withColumn("bin_lower", F.when(b.isNotNull(), lower))
        .withColumn("bin_upper", F.when(b.isNotNull(), upper))
        .drop("_lo", "_hi")
    )


def scale_columns(df: DataFrame, x: str, stats: DataFrame) -> DataFrame:
    """Min-max, sample z-score, discrete-quartile robust, log1p and column-L2 scaling of ``x`` with fitted stats.

    Each scaler leaves the value unchanged where its denominator is 0 or undefined.
    """
    s = with_stats(df, stats)
    v = F.col(x)
    rng = F.col("_s_max") - F.col("_s_min")
    sd = F.col("_s_sd_samp")
    iqr = F.col("_s_q3_disc") - F.col("_s_q1_disc")
    norm = F.sqrt(F.col("_s_sum_sq"))
    return s.select(
        *df.columns,
        F.when(rng != 0, (v - F.col("_s_min")) / rng).otherwise(v).alias("minmax"),
        F.when(sd.isNotNull() & (sd != 0), (v - F.col("_s_mean")) / sd).otherwise(v).alias("zscore"),
        F.when(iqr != 0, (v - F.col("_s_q1_disc")) / iqr).otherwise(v).alias("robust"),
        F.log1p(v).alias("log1p"),
        F.when(norm != 0, v / norm).otherwise(v).alias("l2"),
    )


def scale_bounded(col: str | Column, lo: float, hi: float) -> Column:
    """(x - lo)/(hi - lo) clamped to [0, 1]; lo = hi gives 0; NaN stays NaN; null stays null."""
    if lo > hi:
        raise ValueError("lower bound is above upper bound")
    c = (F.col(col) if isinstance(col, str) else col).cast("double")
    if lo == hi:
        return F.when(c.isNull(), None).when(F.isnan(c), F.lit(float("nan"))).otherwise(F.lit(0.0))
    scaled = (c - F.lit(lo)) / F.lit(hi - lo)
    # least/greatest skip nulls, so a null input is handled before clamping.
    return F.when(c.isNull(), F.lit(None).cast("double")).when(F.isnan(c), F.lit(float("nan"))).otherwise(
        F.greatest(F.lit(0.0), F.least(F.lit(1.0), scaled))
    )


def minmax_by_group(df: DataFrame, col: str, group: str, out: str = "scaled") -> DataFrame:
    """Min-max scale within each group (null-safe group key); constant groups keep the value."""
    x = F.col(col).cast("double")
    stats = df.groupBy(F.col(group).alias("_g")).agg(F.min(x).alias("_gmin"), F.max(x).alias("_gmax"))
    joined = df.join(stats, df[group].eqNullSafe(stats["_g"]), "left")
    rng = F.col("_gmax") - F.col("_gmin")
    return joined.withColumn(out, F.when(rng != 0, (x - F.col("_gmin")) / rng).otherwise(x)).drop("_g", "_gmin", "_gmax")


def label_codes(df: DataFrame, col: str) -> DataFrame:
    """Dictionary of zero-based codes for the distinct non-null values in binary sort order.

    The values are dealt out in ranges; each range is numbered on its own, after the sizes of the ranges before it.
    """
    values = df.select(col).filter(F.col(col).isNotNull()).distinct()
    ranges = materialize(values.repartitionByRange(col).withColumn("_range", F.spark_partition_id()), "label_ranges")
    sizes = ranges.groupBy("_range").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_range", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    place = F.row_number().over(Window.partitionBy("_range").orderBy(col)) - 1
    return ranges.withColumn("_place", place).join(offsets, "_range").select(col, (F.col("_offset") + F.col("_place")).cast("int").alias("_code"))


def label_encode(df: DataFrame, col: str, out: str) -> DataFrame:
    codes = label_codes(df, col).withColumnRenamed("_code", out)
    return df.join(codes, col, "left").select(*df.columns, out) if col in df.columns else df


def zscore_pop(df: DataFrame, col: str, out: str, zero_when_constant: bool = True) -> DataFrame:
    x = F.col(col).cast("double")
    stats = df.agg(F.avg(x).alias("_m"), F.stddev_pop(x).alias("_sd"))
    z = F.when(F.col("_sd") != 0, (x - F.col("_m")) / F.col("_sd")).otherwise(F.lit(0.0) if zero_when_constant else x)
    return df.crossJoin(F.broadcast(stats)).withColumn(out, z).drop("_m", "_sd")


def drop_missing(df: DataFrame, subset: Sequence[str]) -> DataFrame:
    return df.dropna(subset=list(subset))


def group_quantiles(df: DataFrame, col: str, group: str, wanted: dict[str, float]) -> DataFrame:
    """Exact discrete quantiles of the non-null values of ``col`` per group, by output name; ``_g`` is the group, null included.

    Equal values are counted first, and running counts are built per group and
    value range, so a group that holds most rows is still spread over tasks.
    """
    x = F.col(col).cast("double")
    # As a struct, a null group is a key like any other.
    counts = df.filter(x.isNotNull()).groupBy(F.struct(F.col(group).alias("g")).alias("_k"), (-x).alias("_down")).agg(F.count(F.lit(1)).alias("_c"))
    counts = materialize(counts, "group_value_counts")
    running = descending_prefix_sums(counts, "_down", ["_c"], ["_k"]).join(counts.groupBy("_k").agg(F.sum("_c").alias("_n")), "_k")
    at = lambda q: F.min(F.when(F.col("cum__c") >= F.ceil(F.col("_n") * F.lit(q)), -F.col("_down")))
    return running.groupBy("_k").agg(*[at(q).alias(name) for name, q in wanted.items()]).withColumn("_g", F.col("_k.g")).drop("_k")


def scale_by_group(df: DataFrame, col: str, group: str, method: str = "minmax", out: str = "scaled") -> DataFrame:
    """Min-max, population z-score or first-quartile robust scaling within each group (null-safe key).

    A group whose denominator is 0 keeps its values; null values stay null.
    """
    x = F.col(col).cast("double")
    if method == "robust":
        stats = group_quantiles(df, col, group, {"_q1": 0.25, "_q3": 0.75})
    else:
        stats = df.groupBy(F.col(group).alias("_g")).agg(F.min(x).alias("_min"), F.max(x).alias("_max"), F.avg(x).alias("_mean"), F.stddev_pop(x).alias("_sd"))
    joined = df.join(stats, df[group].eqNullSafe(stats["_g"]), "left")
    rng = F.col("_gmax") - F.col("_gmin")
    return joined.withColumn(out, F.when(rng != 0, (x - F.col("_gmin")) / rng).otherwise(x)).drop("_g", "_gmin", "_gmax")


def label_codes(df: DataFrame, col: str) -> DataFrame:
    """Dictionary of zero-based codes for the distinct non-null values in binary sort order.

    The values are dealt out in ranges; each range is numbered on its own, after the sizes of the ranges before it.
    """
    values = df.select(col).filter(F.col(col).isNotNull()).distinct()
    ranges = materialize(values.repartitionByRange(col).withColumn("_range", F.spark_partition_id()), "label_ranges")
    sizes = ranges.groupBy("_range").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_range", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    place = F.row_number().over(Window.partitionBy("_range").orderBy(col)) - 1
    return ranges.withColumn("_place", place).join(offsets, "_range").select(col, (F.col("_offset") + F.col("_place")).cast("int").alias("_code"))


def label_encode(df: DataFrame, col: str, out: str) -> DataFrame:
    codes = label_codes(df, col).withColumnRenamed("_code", out)
    return df.join(codes, col, "left").select(*df.columns, out) if col in df.columns else df


def zscore_pop(df: DataFrame, col: str, out: str, zero_when_constant: bool = True) -> DataFrame:
    x = F.col(col).cast("double")
    stats = df.agg(F.avg(x).alias("_m"), F.stddev_pop(x).alias("_sd"))
    z = F.when(F.col("_sd") != 0, (x - F.col("_m")) / F.col("_sd")).otherwise(F.lit(0.0) if zero_when_constant else x)
    return df.crossJoin(F.broadcast(stats)).withColumn(out, z).drop("_m", "_sd")


def drop_missing(df: DataFrame, subset: Sequence[str]) -> DataFrame:
    return df.dropna(subset=list(subset))


def scale_by_group(df: DataFrame, col: str, group: str, method: str = "minmax", out: str = "scaled") -> DataFrame:
    """Min-max, population z-score or first-quartile robust scaling within each group (null-safe key).

    A group whose denominator is 0 keeps its values; null values stay null.
    """
    x = F.col(col).cast("double")
    stats = df.groupBy(F.col(group).alias("_g")).agg(
        F.min(x).alias("_min"), F.max(x).alias("_max"), F.avg(x).alias("_mean"), F.stddev_pop(x).alias("_sd"),
        F.expr(f"percentile_disc(0.25) WITHIN GROUP (ORDER BY CAST(`{col}` AS DOUBLE))").alias("_q1"),
        F.expr(f"percentile_disc(0.75) WITHIN GROUP (ORDER BY CAST(`{col}` AS DOUBLE))").alias("_q3"),
    )
    joined = df.join(stats, df[group].eqNullSafe(stats["_g"]), "left")
    if method == "minmax":
        num, den = x - F.col("_min"), F.col("_max") - F.col("_min")
    elif method == "zscore":
        num, den = x - F.col("_mean"), F.col("_sd")
    elif method == "robust":
        num, den = x - F.col("_q1"), F.col("_q3") - F.col("_q1")
    else:
        raise ValueError(f"unknown scaling method {method!r}")
    scaled = F.when(den.isNotNull() & (den != 0), num / den).otherwise(x)
    return joined.withColumn(out, scaled).drop("_g", "_min", "_max", "_mean", "_sd", "_q1", "_q3")


def filter_iqr(df: DataFrame, col: str) -> DataFrame:
    """Rows whose value lies in [q1 - 1.5 IQR, q3 + 1.5 IQR] (interpolated quartiles); null values are kept."""
    x = F.col(col).cast("double")
    stats = exact_quantiles(df, col, interpolated={"_q1": 0.25, "_q3": 0.75})
    iqr = F.col("_q3") - F.col("_q1")
    keep = x.isNull() | x.between(F.col("_q1") - 1.5 * iqr, F.col("_q3") + 1.5 * iqr)
    return df.crossJoin(F.broadcast(stats)).filter(keep).drop("_q1", "_q3")


STRATEGIES = ("mean", "median", "drop")
METHODS = ("minmax", "zscore", "robust", "log", "l2")


def fill_missing(df: DataFrame, columns: Sequence[str], strategy: str) -> DataFrame:
    """Missing numbers filled with the column's mean or median, or ("drop") rows with a null in any listed column left out.

    Names of strategies are taken in any case; listed columns that the table lacks are skipped.
    """
    strategy = strategy.lower()
    if strategy not in STRATEGIES:
        raise ValueError(f"unknown missing-value strategy {strategy!r}")
    present = [c for c in columns if c in df.columns]
    df = df.withColumns({c: F.col(c).cast("double") for c in present})
    if strategy == "drop":
        return df.dropna(subset=present) if present else df
    for c in present:
        df = impute_numeric(df, c, strategy)
    return df


def scale_by_method(df: DataFrame, columns: Sequence[str], method: str) -> DataFrame:
    """Numbers scaled by a method named in any case; a value stays as it is where the divisor is 0 or undefined.

    Listed columns that the table lacks are skipped.
    """
    method = method.lower()
    if method not in METHODS:
        raise ValueError(f"unknown scaling method {method!r}")
    present = [c for c in columns if c in df.columns]
    fitted = df
    for c in present:
        x = F.col(c)
        if method == "log":
            df = df.withColumn(c, F.when(x > -1, F.log1p(x)))
            continue
        if method == "robust":
            stats = exact_quantiles(fitted, c, {"_shift": 0.25, "_q3": 0.75}).select("_shift", (F.col("_q3") - F.col("_shift")).alias("_divisor"))
        else:
            shift, divisor = {
                "minmax": (F.min(x), F.max(x) - F.min(x)), "zscore": (F.avg(x), F.stddev_samp(x)), "l2": (F.lit(0.0), F.sqrt(F.sum(x * x))),
            }[method]
            stats = fitted.agg(shift.alias("_shift"), divisor.alias("_divisor"))
        scaled = F.when(F.col("_divisor") != 0, (x - F.col("_shift")) / F.col("_divisor")).otherwise(x)
        df = df.crossJoin(F.broadcast(stats)).withColumn(c, scaled).drop("_shift", "_divisor")
    return df
