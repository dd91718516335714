"""Streaming jobs.  Each reads the swipe log as a stream and keeps a table
current; the ``(spark, data_dir)`` wrappers run it until the input is drained
(available-now trigger) and return the table.

Writes inside ``foreachBatch`` are ordered so that replaying a batch after a
failure gives the same tables: derived rows for the batch's days are
recomputed from stored events plus the batch, and only then are the batch's
events appended (skipping ids already stored).  Progress is kept in the
checkpoint folder, so a stopped stream resumes where it left off.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from presence.functions.time import MICROS_PER_HOUR, hour_bucket, micros_between
from presence.operators.events import valid_events
from presence.operators.late import day_summary, days_reached, merge_day_summaries, strict_fact_of_days
from presence.operators.overstays import deadline, overstays
from presence.plans.loads import TERM
from presence.session import configure, table_location
from presence.sinks.tables import (
    append_absent, full_refresh, read_day_table, replace_days, table_exists,
)
from presence.schemas import DAILY_FACT_COLUMNS
from presence.streaming.common import (
    append_events, run_until_drained, stored_events, swipe_stream, table_source, valid_swipe_rows,
    with_stored,
)

EVENT_COLS = ["event_id", "badge_id", "event_time", "event_type"]
LATE_LIMIT_HOURS = 48
DAILY_FACT_SCHEMA = ("badge_id string, date_id date, total_hours double, total_sessions bigint, "
                     "first_in_time timestamp_ntz, last_out_time timestamp_ntz, avg_session_hours double")
OVERSTAY_SCHEMA = "event_id bigint, badge_id string, in_time timestamp_ntz, alert_at timestamp_ntz"
EPOCH = dt.datetime(1970, 1, 1)


def _locations(spark: SparkSession, name: str, base: str | None) -> dict[str, str]:
    base = base or table_location(spark, name)
    return {k: f"{base}/{k}" for k in ("checkpoint", "events", "output", "quarantine", "summary", "due", "waiting")}


def _start(stream: DataFrame, process, checkpoint: str, output_mode: str = "append"):
    return (stream.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint)
            .foreachBatch(process).trigger(availableNow=True).start())


def strict_fact_batch_writer(events_table: str, fact_table: str, start: dt.date, end: dt.date,
                             summary_table: str):
    """foreachBatch body keeping the strict daily fact current.

    Each batch adds its own part to a per-badge-day summary.  The summary gives
    the days the new events can change and the sessions that cross midnight; raw
    events are read only for those days (partition pruning).

    A batch writes no part of the summary but its own, and parts merge by
    minimum and maximum.  So a stop at any step loses nothing that an earlier
    batch left, and the replay puts the batch's own part right.
    """

    def process(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        rows = valid_swipe_rows(batch).persist()
        if rows.isEmpty():
            rows.unpersist()
            return
        # Copies change no first or last event, and rows as they arrived shrink most before the exchange.
        (day_summary(valid_events(batch)).withColumn("batch_id", F.lit(batch_id).cast("bigint")).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(summary_table))
        summary = merge_day_summaries(spark.read.parquet(summary_table).drop("batch_id"))
        new = spark.read.parquet(summary_table).where(F.col("batch_id") == batch_id).drop("batch_id")
        own = summary.join(new.select("badge_id").distinct(), "badge_id", "left_semi")
        changed = days_reached(new, own, start, end)
        days = sorted(r.date_id for r in changed.collect())
        if days:
            events = rows.select(*EVENT_COLS)
            stored = stored_events(spark, events_table, days)
            if stored is not None:
                events = events.unionByName(stored.select(*EVENT_COLS))
            replace_days(strict_fact_of_days(events, summary, days), fact_table, days[0], days[-1], only_days=days)
        append_events(rows, events_table)
        rows.unpersist()

    return process


def streaming_daily_attendance_strict(spark: SparkSession, data_dir: str,
                                      start: dt.date = TERM[0], end: dt.date = TERM[1],
                                      base: str | None = None) -> DataFrame:
    """Keep the strict daily fact current from the swipe stream, late swipes included."""
    return stream_strict_fact(spark, table_source(data_dir, "badge_swipes"), start, end, base)


def stream_strict_fact(spark: SparkSession, source: str, start: dt.date = TERM[0],
                       end: dt.date = TERM[1], base: str | None = None,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Drain the swipe files at ``source`` into the strict fact kept under ``base``."""
    configure(spark)
    loc = _locations(spark, "stream_daily_strict", base)
    stream = swipe_stream(spark, source, max_files_per_trigger)
    writer = strict_fact_batch_writer(loc["events"], loc["output"], start, end, loc["summary"])
    run_until_drained(_start(stream, writer, loc["checkpoint"]))
    if not table_exists(spark, loc["output"]):  # no swipe of these days yet
        return spark.createDataFrame([], DAILY_FACT_SCHEMA)
    return read_day_table(spark, loc["output"]).where(
        F.col("date_id").between(F.lit(start), F.lit(end))).select(*DAILY_FACT_COLUMNS)


def streaming_open_sessions(spark: SparkSession, data_dir: str, base: str | None = None) -> DataFrame:
    """Live who-is-inside table: badges whose latest swipe is an entry.

    The latest event per badge is streaming aggregation state (a max over
    (time, id, type), which copies cannot change); each batch rewrites the
    table from the complete state.
    """
    return stream_open_sessions(spark, table_source(data_dir, "badge_swipes"), base)


def stream_open_sessions(spark: SparkSession, source: str, base: str | None = None,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    configure(spark)
    loc = _locations(spark, "stream_open_sessions", base)
    stream = swipe_stream(spark, source, max_files_per_trigger)
    latest = (stream.where(F.col("badge_id").isNotNull() & F.col("event_time").isNotNull())
              .groupBy("badge_id").agg(F.max(F.struct("event_time", "event_id", "event_type")).alias("e")))

    def process(batch: DataFrame, batch_id: int) -> None:
        inside = batch.where(F.col("e.event_type") == "IN").select(
            "badge_id", F.col("e.event_id").alias("event_id"), F.col("e.event_time").alias("in_time"))
        full_refresh(inside, loc["output"])

    run_until_drained(_start(latest, process, loc["checkpoint"], output_mode="complete"))
    return spark.read.parquet(loc["output"])


def hourly_counts(events: DataFrame) -> DataFrame:
    """Swipes per clock hour of event_time, split into IN, OUT and other types."""
    hour = F.timestamp_add("HOUR", hour_bucket("event_time"), F.lit(EPOCH).cast("timestamp_ntz"))
    return events.groupBy(hour.alias("window_start")).agg(
        F.count_if(F.col("event_type") == "IN").alias("ins"),
        F.count_if(F.col("event_type") == "OUT").alias("outs"),
        F.count_if(F.col("event_type").isNull() | ~F.col("event_type").isin("IN", "OUT")).alias("others"))


def streaming_hourly_swipe_counts(spark: SparkSession, data_dir: str,
                                  base: str | None = None) -> DataFrame:
    """Swipe counts per clock hour from the stream, updated as late swipes arrive."""
    return stream_hourly_counts(spark, table_source(data_dir, "badge_swipes"), base)


def stream_hourly_counts(spark: SparkSession, source: str, base: str | None = None,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    configure(spark)
    loc = _locations(spark, "stream_hourly_counts", base)
    stream = swipe_stream(spark, source, max_files_per_trigger)

    def process(batch: DataFrame, batch_id: int) -> None:
        spark_ = batch.sparkSession
        rows = valid_swipe_rows(batch).persist()
        days = sorted(r.d for r in rows.select(F.to_date("event_time").alias("d")).distinct().collect())
        if days:
            events = with_stored(spark_, loc["events"], rows, days=days).where(
                F.to_date("event_time").isin(*days))
            counts = hourly_counts(events).withColumn("date_id", F.to_date("window_start"))
            replace_days(counts, loc["output"], days[0], days[-1], key_col="window_start",
                         only_days=days)
        append_events(rows, loc["events"])
        rows.unpersist()

    run_until_drained(_start(stream, process, loc["checkpoint"]))
    if not table_exists(spark, loc["output"]):  # no swipe yet
        return spark.createDataFrame([], "window_start timestamp_ntz, ins bigint, outs bigint, others bigint")
    return read_day_table(spark, loc["output"], key_col="window_start").select(
        "window_start", "ins", "outs", "others")


def streaming_late_swipe_quarantine(spark: SparkSession, data_dir: str,
                                    limit_hours: int = LATE_LIMIT_HOURS,
                                    base: str | None = None) -> DataFrame:
    """Divert swipes logged more than ``limit_hours`` after their time to a
    quarantine table; the rest go to the event table."""
    return stream_late_quarantine(spark, table_source(data_dir, "badge_swipes"), limit_hours, base)


def stream_late_quarantine(spark: SparkSession, source: str, limit_hours: int = LATE_LIMIT_HOURS,
                           base: str | None = None,
                           max_files_per_trigger: int | None = None) -> DataFrame:
    configure(spark)
    loc = _locations(spark, "stream_late_quarantine", base)
    stream = swipe_stream(spark, source, max_files_per_trigger)

    def process(batch: DataFrame, batch_id: int) -> None:
        rows = batch.where(F.col("event_time").isNotNull()).distinct().persist()
        delay = micros_between("event_time", "ingested_at")
        late = delay > F.lit(limit_hours * MICROS_PER_HOUR)
        append_absent(rows.where(late).withColumn(
            "delay_hours", delay.cast("double") / F.lit(float(MICROS_PER_HOUR))),
            loc["quarantine"], ["event_id"])
        append_events(rows.where(~late), loc["events"])
        rows.unpersist()

    run_until_drained(_start(stream, process, loc["checkpoint"]))
    return spark.read.parquet(loc["quarantine"]).select(
        "event_id", "badge_id", "event_time", "event_type", "ingested_at", "delay_hours")


def streaming_overstay_alerts(spark: SparkSession, data_dir: str, hours: int = 12, base: str | None = None) -> DataFrame:
    """An alert for each entry after which the badge isn't swiped again for ``hours``."""
    return stream_overstay_alerts(spark, table_source(data_dir, "badge_swipes"), hours, base)


def stream_overstay_alerts(spark: SparkSession, source: str, hours: int = 12, base: str | None = None,
                           max_files_per_trigger: int | None = None) -> DataFrame:
    """Drain the swipe files at ``source``, which land in order of ingestion, into the alerts kept under ``base``.

    The latest ingestion time seen is the clock.  Between batches only the swipes whose
    deadline it hasn't passed are kept, since no others can raise or answer an alert.
    They alternate between two folders, so a replayed batch finds what the batch before
    it left.  An alert due at the very moment of the clock stays provisional: another
    swipe may still arrive at that moment.
    """
    configure(spark)
    loc = _locations(spark, "stream_overstay_alerts", base)
    stream = swipe_stream(spark, source, max_files_per_trigger)
    columns = [*EVENT_COLS, "ingested_at"]

    def process(batch: DataFrame, batch_id: int) -> None:
        spark_ = batch.sparkSession
        kept, left = (f"{loc['waiting']}/{n % 2}" for n in (batch_id, batch_id + 1))
        latest = lambda df: df.agg(F.max("ingested_at")).first()[0] or EPOCH
        moment = lambda t: F.lit(str(t)).cast("timestamp_ntz")
        now, rows = latest(batch), batch.select(*columns)
        if batch_id:
            waiting = spark_.read.parquet(left)
            before = latest(waiting)
            # Repeated deliveries of what was decided before are older than the clock.
            rows = waiting.unionByName(rows.where(deadline(hours) >= moment(before)))
            now = max(now, before)
        rows, clock = rows.where(F.col("ingested_at").isNotNull()).persist(), moment(now)
        events = valid_swipe_rows(rows)
        alerts = overstays(events, hours).where(F.col("alert_at") <= clock).persist()
        append_absent(alerts.where(F.col("alert_at") < clock).withColumn("alert_date", F.to_date("alert_at")),
                      loc["output"], ["alert_date", "event_id"], partition_by="alert_date")
        full_refresh(alerts.where(F.col("alert_at") == clock), loc["due"])
        tick = spark_.range(1).select(*(F.lit(None).cast(rows.schema[c].dataType).alias(c) for c in EVENT_COLS),
                                      clock.alias("ingested_at"))
        full_refresh(events.where(deadline(hours) >= clock).unionByName(tick), kept)
        alerts.unpersist()
        rows.unpersist()

    run_until_drained(_start(stream, process, loc["checkpoint"]))
    columns = [c.split()[0] for c in OVERSTAY_SCHEMA.split(", ")]
    found = [spark.read.parquet(loc[t]).select(*columns) for t in ("output", "due") if table_exists(spark, loc[t])]
    return reduce(DataFrame.unionByName, found, spark.createDataFrame([], OVERSTAY_SCHEMA))
