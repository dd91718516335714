"""Idempotent writers for Parquet tables.

Day-partitioned facts are replaced one day partition at a time with dynamic
partition overwrite: a rerun rewrites the same partitions with the same rows,
and days outside the replaced range are never touched.  Dynamic overwrite
leaves a partition alone when it receives no rows, so every replaced day also
receives one *day marker* row whose key column is NULL.  The marker keeps the
partition present (an emptied day is cleared, not left stale) and records that
the day was loaded; :func:`read_day_table` hides markers from readers.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.utils import AnalysisException


def _day_spine(spark: SparkSession, start: dt.date, end: dt.date, col: str) -> DataFrame:
    return spark.range(1).select(
        F.explode(F.sequence(F.lit(start), F.lit(end))).alias(col))


def replace_days(df: DataFrame, path: str, start: dt.date, end: dt.date,
                 date_col: str = "date_id", only_days: list[dt.date] | None = None,
                 key_col: str = "badge_id") -> None:
    """Replace days ``start``..``end`` (both included) of a day-partitioned table.

    Creates the table when absent.  Rows of ``df`` outside the range are
    ignored, so other days stay untouched.  With ``only_days``, just those
    days of the range are replaced.  ``key_col`` must never be NULL in real
    rows; it is NULL in the day markers.
    """
    if end < start:
        return
    spark = df.sparkSession
    rows = df.where(F.col(date_col).between(F.lit(start), F.lit(end)))
    if only_days is not None:
        rows = rows.where(F.col(date_col).isin(*only_days))
        markers = spark.createDataFrame([(d,) for d in only_days], f"{date_col} date")
    else:
        markers = _day_spine(spark, start, end, date_col)
    for field in rows.schema.fields:
        if field.name != date_col:
            markers = markers.withColumn(field.name, F.lit(None).cast(field.dataType))
    out = rows.unionByName(markers.select(*rows.columns))
    (by_partition(out, date_col)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(date_col)
        .parquet(path))


def by_partition(df: DataFrame, col: str) -> DataFrame:
    """Group rows by a partition column before a partitioned write.

    The rebalance hint lets adaptive execution write about one file per
    partition value while still splitting a value that holds a large share of
    the rows over several tasks, instead of one file per task and value.
    """
    return df.hint("rebalance", col)


def read_day_table(spark: SparkSession, path: str, key_col: str = "badge_id") -> DataFrame:
    """Rows of a day-partitioned table, without day markers."""
    return spark.read.parquet(path).where(F.col(key_col).isNotNull())


def loaded_days(spark: SparkSession, path: str, date_col: str = "date_id") -> DataFrame:
    """Days a day-partitioned table holds, including days with only a marker."""
    return spark.read.parquet(path).select(date_col).distinct()


def full_refresh(df: DataFrame, path: str, partition_by: str | None = None) -> None:
    """Empty the table and load ``df`` (overwrite of the whole location)."""
    if partition_by:
        df = by_partition(df, partition_by)
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.parquet(path)


def table_exists(spark: SparkSession, path: str) -> bool:
    try:
        spark.read.parquet(path).schema
        return True
    except AnalysisException:
        return False


def stored_table(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """A written table read with its declared schema.

    A partitioned table without rows has no file that could tell its columns.
    """
    return spark.read.schema(schema).parquet(path)


def absent_rows(df: DataFrame, stored: DataFrame | None, key: list[str], partition_by: str,
                task_rows: int = 500_000) -> DataFrame:
    """Rows of ``df`` whose key ``stored`` doesn't have, without copies and ready for a partitioned write.

    ``partition_by`` is one of the ``key`` columns.  The new rows and the stored keys meet in
    one exchange, which also groups the rows for the writer: by partition value, and within
    large ones by slices of about ``task_rows`` rows.  The number of tasks follows the number
    of rows, since keys shrink too much in an exchange for its size to tell what a task must sort.
    """
    spark = df.sparkSession
    sizes = dict(df.groupBy(partition_by).count().collect())  # a bounded set, such as days
    rows = df.withColumn("_new", F.lit(1))
    if stored is not None:
        stored = stored.where(F.col(partition_by).isin(*sizes)).dropna(subset=key)
        held = dict(stored.groupBy(partition_by).count().collect())
        if held:
            sizes = {value: n + held.get(value, 0) for value, n in sizes.items()}
            rows = rows.unionByName(stored.select(*key).withColumn("_new", F.lit(0)), allowMissingColumns=True)
    slices = 1 + max(sizes.values(), default=0) // task_rows
    tasks = max(spark.sparkContext.defaultParallelism, 1 + sum(sizes.values()) // task_rows)
    others = [c for c in df.columns if c not in key]
    rest = [c for c in key if c != partition_by]
    same_key = Window.partitionBy(partition_by, "_slice", *rest).orderBy("_new", *others)
    row = F.struct("_new", *others)
    return (rows.withColumn("_slice", F.pmod(F.xxhash64(*rest), F.lit(slices)))
            .repartition(tasks, partition_by, "_slice")
            .withColumn("_absent", F.first("_new").over(same_key) == 1)
            .withColumn("_copy", F.lag(row).over(same_key).eqNullSafe(row))
            .where(F.col("_absent") & ~F.col("_copy")).select(*df.columns))


def append_absent(df: DataFrame, path: str, key: list[str],
                  partition_by: str | None = None) -> None:
    """Append rows whose key is not yet in the table (existing rows win).

    Rerunning with the same input appends nothing, so a stopped load can simply be
    run again.  When the partition column is part of the key, ``df`` may hold copies
    of a row, and only the partitions the new rows fall in are read for the
    comparison, so a small batch does not read the whole table.  Otherwise ``df``
    must hold one row per key.
    """
    existing = df.sparkSession.read.parquet(path) if table_exists(df.sparkSession, path) else None
    if partition_by and partition_by in key:
        absent_rows(df, existing, key, partition_by).write.mode("append").partitionBy(partition_by).parquet(path)
        return
    new = df if existing is None else df.join(existing.select(*key), key, "left_anti")
    if partition_by:
        new = by_partition(new, partition_by)
    writer = new.write.mode("append")
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.parquet(path)


def register_table(spark: SparkSession, name: str, path: str, key_col: str | None = None) -> None:
    """Name a written Parquet table in the session catalog for SQL users.

    The name is a view of the files, so it also shows partitions written later.  With
    ``key_col``, day markers (rows without it) are hidden, and counts are true.
    """
    rows = f" WHERE `{key_col}` IS NOT NULL" if key_col else ""
    spark.sql(f"CREATE OR REPLACE VIEW {name} AS SELECT * FROM parquet.`{path}`{rows}")
