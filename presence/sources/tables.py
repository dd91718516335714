"""Scan input tables with their declared schemas (no inference)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from presence.schemas import INPUT_TABLES
from presence.session import input_path


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One input table of ``data_dir`` read with its explicit schema.

    Column pruning and filters reach the Parquet scan, so later selections
    read only the columns they use.
    """
    schema = INPUT_TABLES[name]
    return spark.read.schema(schema).parquet(input_path(data_dir, name))


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, data_dir, n) for n in names]


def register_views(spark: SparkSession, tables: dict[str, DataFrame]) -> None:
    """Expose DataFrames to SQL under the given names."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
