"""Copy tables to and from a relational database over JDBC.

Reads are split into parallel range scans on a numeric or date column, so a
large table is not pulled through one connection; writes are batched per
task.  The database's JDBC driver must be on the Spark classpath.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_jdbc(spark: SparkSession, url: str, table: str, properties: dict[str, str] | None = None,
              partition_column: str | None = None, lower_bound: int | str | None = None,
              upper_bound: int | str | None = None, num_partitions: int | None = None) -> DataFrame:
    """Read ``table``; with a partition column and bounds, in parallel range scans."""
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    if partition_column is not None:
        reader = (reader.option("partitionColumn", partition_column)
                  .option("lowerBound", str(lower_bound)).option("upperBound", str(upper_bound))
                  .option("numPartitions", str(num_partitions or 8)))
    return reader.load()


def write_jdbc(df: DataFrame, url: str, table: str, mode: str = "append",
               properties: dict[str, str] | None = None, batch_size: int = 50_000,
               num_partitions: int | None = None, truncate: bool = True) -> None:
    """Write ``df`` to ``table``.  ``mode="overwrite"`` empties the table first
    (by TRUNCATE when ``truncate``, keeping its definition) and loads it."""
    out = df.coalesce(num_partitions) if num_partitions else df
    writer = (out.write.format("jdbc").mode(mode).option("url", url).option("dbtable", table)
              .option("batchsize", str(batch_size)).option("truncate", str(truncate).lower()))
    for key, value in (properties or {}).items():
        writer = writer.option(key, value)
    writer.save()
