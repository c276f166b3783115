"""Format conversion and storage listings: CSV <-> JSON round trips and file inventories."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# How timestamps are written to text formats: UTC wall clock with microseconds.
TEXT_TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"


def write_csv(df: DataFrame, path: str) -> None:
    """CSV with a header; timestamps as UTC text; nulls as empty fields."""
    (
        df.write.mode("errorifexists")
        .option("header", True)
        .option("timestampFormat", TEXT_TIMESTAMP_FORMAT)
        .option("timeZone", "UTC")
        .csv(path)
    )


def read_csv_as_strings(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """A CSV with a header read with every column as a string; an empty field is null."""
    schema = T.StructType([T.StructField(c, T.StringType()) for c in columns])
    return spark.read.option("header", True).option("multiLine", True).schema(schema).csv(path)


def csv_to_json(spark: SparkSession, csv_path: str, json_path: str, columns: list[str]) -> DataFrame:
    """Convert CSV records to JSON records with every value a string; returns the JSON read back."""
    read_csv_as_strings(spark, csv_path, columns).write.mode("errorifexists").option("ignoreNullFields", False).json(json_path)
    schema = T.StructType([T.StructField(c, T.StringType()) for c in columns])
    return spark.read.schema(schema).json(json_path)


def json_to_csv(spark: SparkSession, json_path: str, csv_path: str, columns: list[str]) -> DataFrame:
    """Convert JSON records back to CSV with a header; returns the CSV read back as strings."""
    schema = T.StructType([T.StructField(c, T.StringType()) for c in columns])
    spark.read.schema(schema).json(json_path).select(*columns).write.mode("errorifexists").option("header", True).csv(csv_path)
    return read_csv_as_strings(spark, csv_path, columns)


def bag_difference_count(a: DataFrame, b: DataFrame) -> int:
    """Rows in a but not b plus rows in b but not a, counting multiplicity (0 means equal bags)."""
    return a.exceptAll(b).count() + b.exceptAll(a).count()


def file_inventory(spark: SparkSession, prefix: str) -> DataFrame:
    """Every file under ``prefix`` with its size and modification time, plus the total bytes on each row.

    Uses the ``binaryFile`` source with only the metadata columns selected, so
    file contents are never read.
    """
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .load(prefix)
        .select("path", F.col("length").alias("bytes"), F.col("modificationTime").alias("modified_at"))
    )
    total = files.agg(F.sum("bytes").alias("total_bytes"), F.count(F.lit(1)).alias("files"))
    return files.crossJoin(F.broadcast(total))


def read_json_records(spark: SparkSession, path: str, schema: T.StructType | str, multiline: bool = True) -> DataFrame:
    """JSON record arrays (or one record per line with ``multiline=False``) read with an explicit schema."""
    return spark.read.schema(schema).option("multiLine", multiline).json(path)


def keyed_object_rows(df: DataFrame, json_col: str, value_schema: str, key_name: str = "key") -> DataFrame:
    """Rows from a JSON object keyed by id (``{"<id>": {...}, ...}``): one row per entry with the key as a column."""
    entries = F.from_json(F.col(json_col), f"map<string,{value_schema}>")
    return df.select(F.explode(entries).alias(key_name, "_value")).select(key_name, "_value.*")
