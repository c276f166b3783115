"""Relational sources and sinks over JDBC: pages, partitioned range reads, several queries at once, appends."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession


def read_page(spark: SparkSession, url: str, query: str, order_by: str, limit: int = 1000, offset: int = 0,
              properties: Mapping[str, str] | None = None) -> DataFrame:
    """One page of a query's result in a stated order (ANSI OFFSET / FETCH), pushed to the database."""
    page = f"(SELECT * FROM ({query}) q ORDER BY {order_by} OFFSET {int(offset)} ROWS FETCH NEXT {int(limit)} ROWS ONLY) page"
    return spark.read.jdbc(url, page, properties=dict(properties or {}))


def read_partitioned(spark: SparkSession, url: str, table_or_query: str, column: str, lower: int, upper: int,
                     num_partitions: int, fetchsize: int = 1000, properties: Mapping[str, str] | None = None) -> DataFrame:
    """A table or ``(query) alias`` read in ``num_partitions`` parallel range scans on a numeric column.

    Rows outside [lower, upper) still arrive (in the first and last range);
    the bounds only decide how the ranges are cut.
    """
    props = {"fetchsize": str(fetchsize), **dict(properties or {})}
    return spark.read.jdbc(url, table_or_query, column=column, lowerBound=lower, upperBound=upper,
                           numPartitions=num_partitions, properties=props)


def read_many(spark: SparkSession, url: str, queries: Mapping[str, str], properties: Mapping[str, str] | None = None) -> dict[str, DataFrame]:
    """Several queries against one database, each as its own lazy DataFrame keyed by name."""
    return {name: spark.read.jdbc(url, f"({q}) {name}", properties=dict(properties or {})) for name, q in queries.items()}


def append_rows(df: DataFrame, url: str, table: str, batchsize: int = 500, properties: Mapping[str, str] | None = None) -> None:
    """Insert rows into a database table in batches, one connection per task."""
    df.write.jdbc(url, table, mode="append", properties={"batchsize": str(batchsize), **dict(properties or {})})
