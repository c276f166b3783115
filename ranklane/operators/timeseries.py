"""Per-series window features: lag, trailing mean, block means, trend and threshold anomalies.

Every operator runs over ``Window.partitionBy(key).orderBy(order)``, so the
series of one key is processed by one task in order while all keys run in
parallel. A series is bounded by its number of points (days here), not by the
number of raw events behind them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def series_features(series: DataFrame, key: str, order: str, value: str, lag: int, window: int, period: int) -> DataFrame:
    """Adds ``i`` (0-based position), ``lag_<lag>``, ``rolling_mean_<window>`` and ``period_mean_<period>``.

    The rolling mean covers the ``window`` previous points, excluding the current
    one, and is null until that many exist. The period mean is emitted at
    positions i > 0 with i % period = 0 and averages the preceding full block.
    """
    w = Window.partitionBy(key).orderBy(order)
    i = F.row_number().over(w) - 1
    trailing = F.avg(F.col(value)).over(w.rowsBetween(-window, -1))
    block = F.avg(F.col(value)).over(w.rowsBetween(-period, -1))
    return (
        series.withColumn("i", i.cast("int"))
        .withColumn(f"lag_{lag}", F.lag(F.col(value), lag).over(w))
        .withColumn(f"rolling_mean_{window}", F.when(F.col("i") >= window, trailing))
        .withColumn(f"period_mean_{period}", F.when((F.col("i") > 0) & (F.col("i") % period == 0), block))
    )


def trend_and_anomalies(series: DataFrame, key: str, order: str, value: str, threshold: float) -> DataFrame:
    """Per key: points, least-squares slope of value against position, points above threshold, first such point."""
    w = Window.partitionBy(key).orderBy(order)
    indexed = series.withColumn("_i", (F.row_number().over(w) - 1).cast("double"))
    v = F.col(value).cast("double")
    return indexed.groupBy(key).agg(
        F.count(F.lit(1)).cast("int").alias("n_points"),
        F.when(F.count(F.lit(1)) >= 2, F.regr_slope(v, F.col("_i"))).alias("slope"),
        F.count_if(v > threshold).cast("int").alias("anomaly_days"),
        F.min(F.when(v > threshold, F.col(order))).alias("first_anomaly_day"),
    )


def threshold_flags(df: DataFrame, value: str, lo: float | None = None, hi: float | None = None) -> DataFrame:
    """Rows whose value falls outside [lo, hi] (either bound optional); works on batch and streaming frames."""
    cond = F.lit(False)
    if lo is not None:
        cond = cond | (F.col(value) < lo)
    if hi is not None:
        cond = cond | (F.col(value) > hi)
    return df.filter(cond)
