"""Parquet scans of the raw extracts.

Each table is one Parquet dataset under a base folder. Reads are lazy; Catalyst
prunes columns and pushes filters into the scan for every query built on them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Scan ``<base_dir>/<name>.parquet`` with its stored schema."""
    return spark.read.parquet(table_path(base_dir, name))
