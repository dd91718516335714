"""Fact loads: daily strict, weekly imputed, envelope and monthly facts,
catch-up over a range, and repair after late swipes.

Every load is safe to rerun: day-partitioned facts replace whole day
partitions, the envelope and monthly facts are refreshed in full.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from presence.operators.events import valid_events
from presence.operators.facts import (
    envelope_daily_fact, imputed_daily_fact, monthly_fact_rows, session_list,
    strict_daily_fact,
)
from presence.operators.keys import dense_keys
from presence.operators.late import affected_days, day_summary, late_events, strict_fact_of_days
from presence.operators.nightly import published_daily_fact
from presence.schemas import DAILY_FACT_COLUMNS, MONTHLY_FACT_COLUMNS
from presence.session import configure, table_location
from presence.sinks.tables import full_refresh, read_day_table, replace_days, stored_table
from presence.sources.tables import read_table

TERM = (dt.date(2024, 9, 1), dt.date(2025, 4, 8))
LATE_CUTOFF = dt.datetime(2025, 1, 1)


def load_strict_days(swipes: DataFrame, table: str, start: dt.date, end: dt.date) -> None:
    """Rebuild days start..end of the strict fact table (create if absent)."""
    replace_days(strict_daily_fact(swipes, start, end), table, start, end)


def load_imputed_days(swipes: DataFrame, table: str, start: dt.date, end: dt.date,
                      literal: bool = False) -> None:
    """Rebuild days start..end of the imputed fact table (create if absent)."""
    replace_days(imputed_daily_fact(swipes, start, end, literal), table, start, end)


def _day_rows(spark: SparkSession, table: str, start: dt.date, end: dt.date) -> DataFrame:
    return (read_day_table(spark, table)
            .where(F.col("date_id").between(F.lit(start), F.lit(end)))
            .select(*DAILY_FACT_COLUMNS))


def daily_attendance_strict(spark: SparkSession, data_dir: str,
                            ds: dt.date = dt.date(2024, 10, 15),
                            table: str | None = None) -> DataFrame:
    """Daily load: rebuild day ``ds`` of the strict fact from IN -> OUT sessions."""
    configure(spark)
    table = table or table_location(spark, "fact_attendance_daily")
    load_strict_days(read_table(spark, data_dir, "badge_swipes"), table, ds, ds)
    return _day_rows(spark, table, ds, ds)


def weekly_attendance_imputed(spark: SparkSession, data_dir: str,
                              ds: dt.date = dt.date(2024, 11, 3),
                              table: str | None = None, literal: bool = False) -> DataFrame:
    """Weekly load: rebuild ds..ds+6 under the imputing policy with empty-day rows."""
    configure(spark)
    table = table or table_location(spark, "fact_attendance_daily_imputed")
    end = ds + dt.timedelta(days=6)
    load_imputed_days(read_table(spark, data_dir, "badge_swipes"), table, ds, end, literal)
    return _day_rows(spark, table, ds, end)


def weekly_attendance_imputed_literal(spark: SparkSession, data_dir: str,
                                      ds: dt.date = dt.date(2024, 11, 3),
                                      table: str | None = None) -> DataFrame:
    """The weekly load in literal mode: an open session followed by a later
    non-exit swipe also puts a zero or negative piece on every day up to that
    swipe, for comparison with loads that behave this way."""
    return weekly_attendance_imputed(spark, data_dir, ds, table, literal=True)


def backfill_strict_range(spark: SparkSession, data_dir: str,
                          start: dt.date = TERM[0], end: dt.date = TERM[1],
                          table: str | None = None) -> DataFrame:
    """Catch-up: every day of start..end of the strict fact, in one job.

    Equal to running the daily load once per day; emptied days are cleared
    and days outside the range are untouched.
    """
    configure(spark)
    table = table or table_location(spark, "fact_attendance_daily")
    load_strict_days(read_table(spark, data_dir, "badge_swipes"), table, start, end)
    return _day_rows(spark, table, start, end)


def backfill_imputed_range(spark: SparkSession, data_dir: str,
                           start: dt.date = TERM[0], end: dt.date = TERM[1],
                           table: str | None = None) -> DataFrame:
    """Catch-up under the imputing policy, equal to the union of weekly runs."""
    configure(spark)
    table = table or table_location(spark, "fact_attendance_daily_imputed")
    load_imputed_days(read_table(spark, data_dir, "badge_swipes"), table, start, end)
    return _day_rows(spark, table, start, end)


def nightly_attendance_loads(spark: SparkSession, data_dir: str,
                             start: dt.date = TERM[0], end: dt.date = TERM[1],
                             table: str | None = None) -> DataFrame:
    """The strict fact as each night's load published it, from the swipes known by then.

    The load of a day runs at its end and no later load changes the day.  One
    night is ``start`` = ``end``; a longer range gives what its nights would
    have written one after the other, in one job.
    """
    configure(spark)
    table = table or table_location(spark, "fact_attendance_nightly")
    fact = published_daily_fact(read_table(spark, data_dir, "badge_swipes"), start, end)
    replace_days(fact, table, start, end)
    return _day_rows(spark, table, start, end)


def repair_late_days(swipes: DataFrame, late: DataFrame, table: str,
                     start: dt.date, end: dt.date) -> list[dt.date]:
    """Rewrite only the strict-fact days that the ``late`` events can change.

    Other days' events count only through a summary of each badge's days.
    Returns the rewritten days.  The set is bounded by the range length, so
    it is collected to plan the rewrite.
    """
    summary = day_summary(valid_events(swipes))
    own = summary.join(late.select("badge_id").distinct(), "badge_id", "left_semi")
    changed = affected_days(late, None, start, end, own)
    days = sorted(r.date_id for r in changed.collect())
    if not days:
        return days
    fact = strict_fact_of_days(valid_events(swipes), summary, days)
    replace_days(fact, table, days[0], days[-1], only_days=days)
    return days


def late_swipe_reload(spark: SparkSession, data_dir: str,
                      cutoff: dt.datetime = LATE_CUTOFF,
                      start: dt.date = TERM[0], end: dt.date = TERM[1],
                      table: str | None = None) -> DataFrame:
    """Build the strict fact from swipes ingested before ``cutoff``, then repair
    it with the later swipes, rewriting only the days they can affect."""
    configure(spark)
    table = table or table_location(spark, "fact_attendance_daily")
    swipes = read_table(spark, data_dir, "badge_swipes")
    early = swipes.where(F.col("ingested_at") < F.lit(cutoff).cast("timestamp_ntz"))
    load_strict_days(early, table, start, end)
    repair_late_days(swipes, late_events(swipes, cutoff), table, start, end)
    return _day_rows(spark, table, start, end)


def late_swipe_impact(spark: SparkSession, data_dir: str,
                      cutoff: dt.datetime = LATE_CUTOFF,
                      start: dt.date = TERM[0], end: dt.date = TERM[1]) -> DataFrame:
    """Strict fact rows that change once late swipes arrive, before and after."""
    configure(spark)
    swipes = read_table(spark, data_dir, "badge_swipes")
    early = swipes.where(F.col("ingested_at") < F.lit(cutoff).cast("timestamp_ntz"))
    return changed_rows(strict_daily_fact(early, start, end), strict_daily_fact(swipes, start, end))


def changed_rows(before: DataFrame, after: DataFrame) -> DataFrame:
    """Rows of the strict daily fact that differ between two states of it."""
    joined = before.alias("b").join(after.alias("a"), ["badge_id", "date_id"], "full")
    same = (F.col("b.total_hours").eqNullSafe(F.col("a.total_hours"))
            & F.col("b.total_sessions").eqNullSafe(F.col("a.total_sessions"))
            & F.col("b.first_in_time").eqNullSafe(F.col("a.first_in_time"))
            & F.col("b.last_out_time").eqNullSafe(F.col("a.last_out_time")))
    return joined.where(~same).select(
        "badge_id", "date_id",
        F.col("b.total_hours").alias("hours_before"), F.col("a.total_hours").alias("hours_after"),
        F.col("b.total_sessions").alias("sessions_before"),
        F.col("a.total_sessions").alias("sessions_after"))


def daily_attendance_envelope(spark: SparkSession, data_dir: str,
                              table: str | None = None) -> DataFrame:
    """Envelope fact: per badge and day, first IN to last OUT; replaces the table."""
    configure(spark)
    table = table or table_location(spark, "fact_attendance_envelope")
    fact = envelope_daily_fact(read_table(spark, data_dir, "badge_swipes"))
    full_refresh(fact, table, partition_by="date_id")
    return stored_table(spark, table, fact.schema).select(*DAILY_FACT_COLUMNS)


def monthly_attendance_fact(spark: SparkSession, data_dir: str,
                            table: str | None = None) -> DataFrame:
    """Monthly fact with ``fact_id`` surrogate keys; empties the table and loads it."""
    configure(spark)
    table = table or table_location(spark, "fact_attendance_monthly")
    rows = monthly_fact_rows(read_table(spark, data_dir, "badge_swipes"),
                             read_table(spark, data_dir, "teachers"))
    keyed = dense_keys(rows, ["badge_id", "year", "month"], name="fact_id")
    full_refresh(keyed.select(*MONTHLY_FACT_COLUMNS), table)
    return spark.read.parquet(table).select(*MONTHLY_FACT_COLUMNS)


def attendance_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every IN with its following swipe and the hours between them."""
    configure(spark)
    return session_list(read_table(spark, data_dir, "badge_swipes"),
                        read_table(spark, data_dir, "teachers"))
