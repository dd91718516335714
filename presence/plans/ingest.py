"""Ingest jobs: load reader logs into the canonical event table.

Rows are validated against the table's rules; rejected rows go to a
quarantine table with the first rule they break.  Valid rows are appended,
partitioned by event date, only when their event_id is not yet present, so
a rerun or a restart after a stop adds no event twice.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from presence.operators.facts import strict_daily_fact
from presence.operators.ingest import (
    first_broken_rule, repaired_type, validate_swipes, validate_text_swipes, with_event_date,
)
from presence.plans.loads import TERM, _day_rows
from presence.session import configure, table_location
from presence.sinks.tables import append_absent, replace_days, stored_table
from presence.sources.tables import read_table
from presence.sources.text_times import parse_day_first_time, parse_text_time

EVENT_TABLE_COLUMNS = ["event_id", "badge_id", "event_time", "event_type", "ingested_at"]


def load_events(valid: DataFrame, rejected: DataFrame, table: str, quarantine: str) -> None:
    """Append new valid events (one per event_id) and new rejected rows."""
    append_absent(with_event_date(valid), table, ["event_date", "event_id"],
                  partition_by="event_date")
    append_absent(rejected.distinct(), quarantine, ["event_id"])


def ingest_badge_swipes(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """Load the main reader log into the event table; rejects go to ``<table>_quarantine``."""
    configure(spark)
    table = table or table_location(spark, "events")
    valid, rejected = validate_swipes(read_table(spark, data_dir, "badge_swipes"))
    load_events(valid, rejected, table, f"{table}_quarantine")
    return stored_table(spark, table, valid.schema).select(*EVENT_TABLE_COLUMNS)


def ingest_text_swipes(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """Load the annex export (text times) into the event table; rejects go to
    ``<table>_quarantine`` with their reason."""
    configure(spark)
    table = table or table_location(spark, "events")
    valid, rejected = validate_text_swipes(read_table(spark, data_dir, "swipe_exports"))
    valid = valid.withColumn("ingested_at", F.lit(None).cast("timestamp_ntz"))
    load_events(valid, rejected, table, f"{table}_quarantine")
    return stored_table(spark, table, valid.schema).select("event_id", "badge_id", "event_time", "event_type")


def both_sites_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid events of the main log and the annex export together, one per id."""
    main, _ = validate_swipes(read_table(spark, data_dir, "badge_swipes"))
    annex, _ = validate_text_swipes(read_table(spark, data_dir, "swipe_exports"))
    cols = ["event_id", "badge_id", "event_time", "event_type"]
    return main.select(*cols).unionByName(annex.select(*cols))


def combined_sites_daily_attendance(spark: SparkSession, data_dir: str,
                                    start: dt.date = TERM[0], end: dt.date = TERM[1],
                                    table: str | None = None) -> DataFrame:
    """Strict daily attendance over both reader logs, so visits that enter in
    one building and leave from the other pair correctly."""
    configure(spark)
    table = table or table_location(spark, "fact_attendance_daily_sites")
    replace_days(strict_daily_fact(both_sites_events(spark, data_dir), start, end), table, start, end)
    return _day_rows(spark, table, start, end)


def load_both_logs(spark: SparkSession, data_dir: str, base: str) -> None:
    """Load both reader logs into ``<base>/events``; each log's rejects go to a table of its own."""
    valid, rejected = validate_swipes(read_table(spark, data_dir, "badge_swipes"))
    load_events(valid, rejected, f"{base}/events", f"{base}/rejected_main")
    valid, rejected = validate_text_swipes(read_table(spark, data_dir, "swipe_exports"))
    valid = valid.withColumn("ingested_at", F.lit(None).cast("timestamp_ntz"))
    load_events(valid, rejected, f"{base}/events", f"{base}/rejected_annex")


def replay_quarantined_swipes(spark: SparkSession, data_dir: str, base: str | None = None) -> DataFrame:
    """Repair rejected swipes whose meaning is plain and add them to the event table.

    Types such as ' in' or 'EXIT' and day-first times are plain.  Swipes that stay
    rejected go to ``<base>/quarantine`` with the first rule they still break.
    """
    configure(spark)
    base = base or table_location(spark, "replay")
    load_both_logs(spark, data_dir, base)
    text = F.col("event_time")
    main = spark.read.parquet(f"{base}/rejected_main").withColumn("source", F.lit("main"))
    annex = (spark.read.parquet(f"{base}/rejected_annex").withColumn("source", F.lit("annex"))
             .withColumn("event_time", F.coalesce(parse_text_time(text), parse_day_first_time(text)))
             .withColumn("ingested_at", F.lit(None).cast("timestamp_ntz")))
    replayed = (main.unionByName(annex).withColumn("event_type", repaired_type(F.col("event_type")))
                .withColumn("reason", first_broken_rule(F.col("event_time").isNotNull())))
    repaired = F.col("reason").isNull()
    append_absent(with_event_date(replayed.where(repaired).select(*EVENT_TABLE_COLUMNS)), f"{base}/events",
                  ["event_date", "event_id"], partition_by="event_date")
    append_absent(replayed.where(~repaired), f"{base}/quarantine", ["source", "event_id"])
    return replayed.select("source", "event_id", "badge_id", "event_time", "event_type", repaired.alias("repaired"))
