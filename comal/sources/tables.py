"""Typed scans of the operational tables (one Parquet dataset per table)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from comal.schemas import TABLES


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Scan table ``name`` below ``root`` with its declared schema.

    Column pruning and filters on the returned frame reach the Parquet scan."""
    return spark.read.schema(TABLES[name]).parquet(table_path(root, name))


def write_days(rows: DataFrame, path: str) -> DataFrame:
    """Write a table as one folder per day and return it as written. Output is
    split by size: several tasks write a large day, one writes many small ones."""
    rows.hint("rebalance", F.col("day")).write.partitionBy("day").parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path).select(*rows.columns)


class Tables:
    """Lazy accessor: ``Tables(spark, root).plan_lines`` scans on demand."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name not in TABLES:
            raise AttributeError(name)
        return read_table(self.spark, self.root, name)
