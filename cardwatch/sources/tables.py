"""Batch table readers and writers."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(os.path.join(data_dir, f"{name}.parquet"))


def scan_table(spark: SparkSession, path: str, schema=None) -> DataFrame:
    """Parquet when the path ends in .parquet, otherwise header CSV."""
    if path.rstrip("/").endswith(".parquet"):
        return spark.read.parquet(path)
    reader = spark.read.option("header", "true")
    reader = reader.schema(schema) if schema is not None else reader.option("inferSchema", "true")
    return reader.csv(path)


def scan_csv(spark: SparkSession, path: str, schema=None) -> DataFrame:
    """Header CSV; types are given, or inferred when ``schema`` is None."""
    reader = spark.read.option("header", "true")
    reader = reader.schema(schema) if schema is not None else reader.option("inferSchema", "true")
    return reader.csv(path)


def scan_jdbc(spark: SparkSession, url: str, table: str, properties: dict | None = None,
              partition_column: str | None = None, lower_bound=None, upper_bound=None,
              num_partitions: int | None = None) -> DataFrame:
    """Read a database table; a partition column splits the read into ranges."""
    props = dict(properties or {})
    if partition_column:
        return spark.read.jdbc(url, table, column=partition_column, lowerBound=lower_bound,
                               upperBound=upper_bound, numPartitions=num_partitions,
                               properties=props)
    return spark.read.jdbc(url, table, properties=props)


def write_csv(df: DataFrame, path: str) -> bool:
    """Write a header CSV; write nothing when there are no rows.

    Returns whether anything was written.
    """
    if df.isEmpty():
        return False
    df.write.mode("overwrite").option("header", "true").csv(path)
    return True


def write_report(df: DataFrame, path: str) -> None:
    """Write a small report as JSON lines."""
    df.coalesce(1).write.mode("overwrite").json(path)
