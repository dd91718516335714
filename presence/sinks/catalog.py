"""Named tables in the session catalog, which SQL users can query and count as they are.

Tables are partitioned, and every change replaces whole partitions at once: a stopped
job leaves the old ones.  Partitions that lose their last row are dropped.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from presence.sinks.tables import absent_rows, by_partition


def create_table(spark: SparkSession, name: str, schema: StructType, partition_by: str) -> None:
    """Create the table with its declared schema unless it exists."""
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema)
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({columns}) USING parquet "
              f"OPTIONS ('partitionOverwriteMode' 'dynamic') PARTITIONED BY (`{partition_by}`)")


def partition_column(spark: SparkSession, name: str) -> str:
    return next(c.name for c in spark.catalog.listColumns(name) if c.isPartition)


def _files(rows: DataFrame, column: str) -> dict:
    """One data file of each partition that ``rows`` has: a bounded set, such as days."""
    return dict(rows.groupBy(column).agg(F.min("_metadata.file_path")).collect())


def _replace(df: DataFrame, name: str, old: DataFrame) -> None:
    """Put ``df``, grouped for the writer, in the place of the partitions of the table that ``old`` has rows of."""
    spark, column = df.sparkSession, partition_column(df.sparkSession, name)
    before = _files(old, column)
    df.select(*spark.table(name).columns).write.insertInto(name, overwrite=True)
    after = _files(spark.table(name).where(F.col(column).isin(*before)), column) if before else {}
    for value, file in before.items():
        if after.get(value) == file:  # not written again, so it has no rows now
            literal = str(value).replace("\\", "\\\\").replace("'", "\\'")
            spark.sql(f"ALTER TABLE {name} DROP IF EXISTS PARTITION (`{column}` = '{literal}')")


def replace_table_days(df: DataFrame, name: str, start: dt.date, end: dt.date) -> None:
    """Replace days ``start``..``end`` of a table that is partitioned by day.  Other days stay untouched."""
    column = partition_column(df.sparkSession, name)
    inside = F.col(column).between(F.lit(start), F.lit(end))
    _replace(by_partition(df.where(inside), column), name, df.sparkSession.table(name).where(inside))


def add_absent(df: DataFrame, name: str, key: list[str]) -> None:
    """Append the rows of ``df`` whose key isn't in the table yet.

    ``df`` may hold copies of a row if the partition column is part of the key; otherwise it has one row per key.
    """
    table, column = df.sparkSession.table(name), partition_column(df.sparkSession, name)
    if column in key:
        new = absent_rows(df, table, key, column)
    else:
        new = by_partition(df.join(table.select(*key), key, "left_anti"), column)
    new.select(*table.columns).write.insertInto(name)


def erase_rows(spark: SparkSession, name: str, condition: Column) -> int:
    """Erase the rows that meet ``condition`` and rewrite only the partitions that have any.  Returns their number.

    The rows that stay go from file to file without an exchange: a file has rows of one partition only.
    """
    table, column = spark.table(name), partition_column(spark, name)
    counts = {r[0]: r["count"] for r in table.where(condition).groupBy(column).count().collect()}
    if counts:
        touched = table.where(F.col(column).isin(*counts))
        _replace(touched.where(~F.coalesce(condition, F.lit(False))), name, touched)
    return sum(counts.values())
