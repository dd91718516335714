"""Shared pieces of the streaming jobs: the swipe stream, the event table the
streams maintain, and running a stream until its input is drained."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from presence.operators.ingest import with_event_date
from presence.schemas import BADGE_SWIPES
from presence.sinks.tables import append_absent, table_exists


def swipe_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The swipe log read as a stream of Parquet files.

    ``source`` is a folder of Parquet files or a glob matching files and
    folders; new files are picked up as they land.
    """
    reader = spark.readStream.schema(BADGE_SWIPES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(source)


def table_source(data_dir: str, table: str) -> str:
    """A glob matching one table of a data folder, whether a file or a folder."""
    return f"{data_dir.rstrip('/')}/{table}.parque[t]"


def stored_events(spark: SparkSession, table: str, days: list | None = None) -> DataFrame | None:
    """Events already in the stream's event table (only the given event dates,
    read by partition pruning), or None before the first batch."""
    if not table_exists(spark, table):
        return None
    stored = spark.read.parquet(table)
    if days is not None:
        stored = stored.where(F.col("event_date").isin(*days))
    return stored.select("event_id", "badge_id", "event_time", "event_type", "ingested_at")


def with_stored(spark: SparkSession, table: str, batch_events: DataFrame,
                days: list | None = None, unique: bool = True) -> DataFrame:
    """Batch events together with the stored ones (of ``days`` when given).

    With ``unique`` the result holds one row per event_id; consumers that
    are unaffected by copies can skip that shuffle over the stored events.
    """
    stored = stored_events(spark, table, days)
    both = batch_events if stored is None else stored.unionByName(batch_events)
    return both.distinct() if unique else both


def append_events(events: DataFrame, table: str) -> None:
    """Append events not yet stored (by event date and id), partitioned by date."""
    append_absent(with_event_date(events), table, ["event_date", "event_id"],
                  partition_by="event_date")


def run_until_drained(query: StreamingQuery) -> None:
    """Wait for an available-now query to finish; raise its error if it failed."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def valid_swipe_rows(batch: DataFrame) -> DataFrame:
    """Rows with badge and time set, one per event_id (copies are identical)."""
    return batch.where(F.col("badge_id").isNotNull() & F.col("event_time").isNotNull()).distinct()
