"""Reading documents and keeping intermediate tables, shared by the operators."""

from __future__ import annotations

from collections.abc import Callable
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from presence.session import table_location

#: White space that separates words: space, tab, line feed, vertical tab, form feed, return.
WORD = r"[^\x20\x09-\x0D]+"

_written: list[str] = []


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ``documents`` table of a data folder."""
    return read(spark, data_dir, "documents")


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{table}.parquet")


def bounded_batches(spark: SparkSession) -> None:
    """Keep what reaches a Python worker at once small, however long the texts are."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "1000")
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(4 << 20))


def written(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as a table in the shared work folder and read it back.

    Later steps start from these files, so a lost executor costs them nothing
    that came before.  :func:`remove_written` removes them when no result needs them any more.
    """
    spark = df.sparkSession
    path = table_location(spark, name)
    _written.append(path)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def remove_written(spark: SparkSession) -> int:
    """Remove the tables that :func:`written` made in this process; returns their number.

    Results are computed from these tables, so save what is wanted first.
    """
    count = len(_written)
    while _written:
        path = spark._jvm.org.apache.hadoop.fs.Path(_written[-1])
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)
        _written.pop()
    return count


def shuffled_anew(df: DataFrame, *keys: str) -> DataFrame:
    """Hide that an aggregate is already partitioned by its integer ``keys``.

    A join then shuffles both of its sides, which lets adaptive execution split
    the partition of a very frequent key.
    """
    return df.withColumns({k: F.bitwise_not(F.bitwise_not(k)) for k in keys})


class Recent(dict):
    """A table that computes missing values and remembers the recently used ones.

    When it has ``size`` entries, they become the older half of the table and the
    former older half is forgotten; what is used again and again thus stays.
    """

    def __init__(self, compute: Callable[[Any], Any], size: int = 250_000) -> None:
        super().__init__()
        self.compute, self.size, self.older = compute, size, {}

    def __missing__(self, key: Any) -> Any:
        found = self.older.get(key)
        if found is None:
            found = self.compute(key)
        if len(self) >= self.size:
            self.older = self.copy()
            self.clear()
        self[key] = found
        return found
