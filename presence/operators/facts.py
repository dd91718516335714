"""The four definitions of hours attended, and the session list behind one.

* strict   - only IN followed by OUT, split at midnight (daily load)
* imputed  - also closes exit-less sessions at midnight and marks empty days
             (weekly load); ``literal=True`` also puts zero or negative pieces
             of an open session on later days up to its next swipe
* envelope - last OUT minus first IN of each day
* monthly  - IN to the next swipe of any kind, booked to the IN's month

They disagree on ordinary input by design, so they share only the pairing.
All durations are summed as whole microseconds and divided once.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from presence.functions.time import (
    MICROS_PER_HOUR, day_start, micros_between, micros_to_hours, next_midnight,
    round_hours_half_up,
)
from presence.operators.events import (
    events_for_range, paired_events, role_flag, valid_events, with_next_event,
)
from presence.schemas import DAILY_FACT_COLUMNS

NO_ATTENDANCE = "NO_ATTENDANCE"
ENVELOPE_CALENDAR = (dt.date(2024, 1, 1), dt.date(2025, 12, 31))


def paired_events_for_range(swipes: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Valid, de-duplicated events needed for days start..end, with successors."""
    events = valid_events(swipes).select("event_id", "badge_id", "event_time", "event_type")
    return with_next_event(events_for_range(events, start, end))


def _explode_days(df: DataFrame, first_day: F.Column, last_day: F.Column,
                  start: dt.date, end: dt.date) -> DataFrame:
    """One row per day of [first_day, last_day] clipped to [start, end].

    Clipping before exploding bounds the fan-out by the requested range, so a
    session spanning decades (a 1970 clock reset) costs no more than the range.
    """
    lo = F.greatest(first_day, F.lit(start))
    hi = F.least(last_day, F.lit(end))
    return (df.where(lo <= hi)
              .withColumn("date_id", F.explode(F.sequence(lo, hi))))


def strict_pieces(paired: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Positive per-day pieces of completed IN -> OUT sessions."""
    sessions = paired.where((F.col("event_type") == "IN") & (F.col("next_type") == "OUT"))
    days = _explode_days(sessions, F.to_date("event_time"), F.to_date("next_time"), start, end)
    piece_start = F.greatest(F.col("event_time"), day_start("date_id"))
    piece_end = F.least(F.col("next_time"), day_start(F.date_add("date_id", 1)))
    return (days.select("badge_id", "date_id",
                        piece_start.alias("piece_start"), piece_end.alias("piece_end"))
                .withColumn("micros", micros_between("piece_start", "piece_end"))
                .where(F.col("micros") > 0))


def strict_daily_fact(swipes: DataFrame, start: dt.date, end: dt.date,
                      keep_micros: bool = False) -> DataFrame:
    """Strict daily fact for days ``start``..``end`` (both included)."""
    return strict_fact_from_paired(paired_events_for_range(swipes, start, end), start, end,
                                   keep_micros)


def strict_fact_from_paired(paired: DataFrame, start: dt.date, end: dt.date,
                            keep_micros: bool = False) -> DataFrame:
    return strict_fact_from_pieces(strict_pieces(paired, start, end), keep_micros)


def strict_fact_from_pieces(pieces: DataFrame, keep_micros: bool = False) -> DataFrame:
    """Sum sessions' positive pieces per badge and day."""
    agg = pieces.groupBy("badge_id", "date_id").agg(
        F.sum("micros").alias("total_micros"),
        F.count(F.lit(1)).alias("total_sessions"),
        F.min("piece_start").alias("first_in_time"),
        F.max("piece_end").alias("last_out_time"),
    )
    hours = micros_to_hours("total_micros")
    cols = ["badge_id", "date_id", hours.alias("total_hours"), "total_sessions",
            "first_in_time", "last_out_time",
            (hours / F.col("total_sessions")).alias("avg_session_hours")]
    return agg.select(*cols, *(["total_micros"] if keep_micros else []))


def imputed_pieces(paired: DataFrame, start: dt.date, end: dt.date,
                   literal: bool = False) -> DataFrame:
    """Per-day pieces of every IN under the imputing policy (zero pieces kept)."""
    ins = paired.where(F.col("event_type") == "IN")
    has_next = F.col("next_time").isNotNull()
    is_open = ~has_next | (F.col("next_type").isNotNull() & (F.col("next_type") != "OUT"))
    in_day = F.to_date("event_time")
    if literal:
        # Literal mode also spreads an open session with a later next event
        # over every day up to that event's date.
        last_day = F.when(is_open & ~has_next, in_day).otherwise(F.to_date("next_time"))
    else:
        last_day = F.when(is_open, in_day).otherwise(F.to_date("next_time"))
    days = _explode_days(ins.withColumn("_open", is_open), in_day, last_day, start, end)
    piece_start = F.greatest(F.col("event_time"), day_start("date_id"))
    piece_end = F.when(F.col("_open"), next_midnight("event_time")).otherwise(
        F.least(F.col("next_time"), day_start(F.date_add("date_id", 1))))
    return (days.select("badge_id", "date_id",
                        piece_start.alias("piece_start"), piece_end.alias("piece_end"))
                .withColumn("micros", micros_between("piece_start", "piece_end")))


def imputed_daily_fact(swipes: DataFrame, start: dt.date, end: dt.date,
                       literal: bool = False, keep_micros: bool = False) -> DataFrame:
    """Imputed daily fact for days ``start``..``end`` with empty-day markers.

    A day with no pieces gets one ``NO_ATTENDANCE`` row (0 hours, 0 sessions,
    NULL times, mean 0).
    """
    return imputed_fact_from_paired(paired_events_for_range(swipes, start, end), start, end,
                                    literal, keep_micros)


def imputed_fact_from_paired(paired: DataFrame, start: dt.date, end: dt.date,
                             literal: bool = False, keep_micros: bool = False) -> DataFrame:
    """Imputed daily fact from events already paired with their successors."""
    pieces = imputed_pieces(paired, start, end, literal)
    nonzero = F.col("micros") != 0
    agg = pieces.groupBy("badge_id", "date_id").agg(
        F.sum("micros").alias("total_micros"),
        F.count_if(F.col("micros") > 0).alias("total_sessions"),
        F.min("piece_start").alias("first_in_time"),
        F.max("piece_end").alias("last_out_time"),
        F.sum(F.when(nonzero, F.col("micros"))).alias("_nz_micros"),
        F.count_if(nonzero).alias("_nz_count"),
    )
    fact = agg.select(
        "badge_id", "date_id", micros_to_hours("total_micros").alias("total_hours"),
        "total_sessions", "first_in_time", "last_out_time",
        F.coalesce(F.try_divide(F.col("_nz_micros"), F.col("_nz_count") * F.lit(float(MICROS_PER_HOUR))),
                   F.lit(0.0)).alias("avg_session_hours"),
        "total_micros",
    )
    spark = paired.sparkSession
    # Days of the range are a bounded set (the range length), so broadcasting
    # them is safe whatever the data volume.
    spine = spark.range(1).select(F.explode(F.sequence(F.lit(start), F.lit(end))).alias("date_id"))
    busy = fact.select("date_id").distinct()
    empty = spine.join(F.broadcast(busy), "date_id", "left_anti").select(
        F.lit(NO_ATTENDANCE).alias("badge_id"), "date_id",
        F.lit(0.0).alias("total_hours"), F.lit(0).cast("long").alias("total_sessions"),
        F.lit(None).cast("timestamp_ntz").alias("first_in_time"),
        F.lit(None).cast("timestamp_ntz").alias("last_out_time"),
        F.lit(0.0).alias("avg_session_hours"), F.lit(0).cast("long").alias("total_micros"))
    out = fact.unionByName(empty)
    return out if keep_micros else out.drop("total_micros")


def envelope_daily_fact(swipes: DataFrame, calendar: tuple[dt.date, dt.date] = ENVELOPE_CALENDAR,
                        keep_micros: bool = False) -> DataFrame:
    """Envelope daily fact: per badge and day, first IN to last OUT of that day.

    A single partial aggregate per (badge, day): no pairing is needed and
    copies of an event cannot change a min or max, so no de-duplication
    shuffle either.  Days outside ``calendar`` give no rows.
    """
    events = valid_events(swipes)
    day = F.to_date("event_time")
    agg = (events.withColumn("date_id", day)
                 .where(F.col("date_id").between(F.lit(calendar[0]), F.lit(calendar[1])))
                 .groupBy("badge_id", "date_id").agg(
                     F.min(F.when(F.col("event_type") == "IN", F.col("event_time"))).alias("first_in_time"),
                     F.max(F.when(F.col("event_type") == "OUT", F.col("event_time"))).alias("last_out_time")))
    micros = micros_between("first_in_time", "last_out_time")
    hours = micros_to_hours(micros)
    cols = ["badge_id", "date_id", hours.alias("total_hours"),
            F.lit(1).cast("long").alias("total_sessions"),
            "first_in_time", "last_out_time", hours.alias("avg_session_hours")]
    if keep_micros:
        cols.append(micros.alias("total_micros"))
    return agg.select(*cols)


def session_list(swipes: DataFrame, teachers: DataFrame) -> DataFrame:
    """Every IN that has a next event, with that event's time and the hours between."""
    paired = paired_events(swipes)
    sessions = paired.where((F.col("event_type") == "IN") & F.col("next_id").isNotNull())
    sessions = sessions.select(
        "event_id", "badge_id", F.col("event_time").alias("in_time"),
        F.col("next_time").alias("out_time"))
    return role_flag(sessions, teachers).select(
        "event_id", "badge_id", "person_type", "in_time", "out_time",
        micros_to_hours(micros_between("in_time", "out_time")).alias("session_hours"))


def monthly_fact_rows(swipes: DataFrame, teachers: DataFrame) -> DataFrame:
    """Monthly fact without surrogate keys: per badge and IN month, hours and sessions.

    Sessions are aggregated per (badge, month) before the teacher lookup, so
    the join sees one row per person-month rather than one per session.
    """
    return monthly_fact_from_paired(paired_events(swipes), teachers)


def monthly_fact_from_paired(paired: DataFrame, teachers: DataFrame) -> DataFrame:
    """Monthly fact rows from events already paired with their successors."""
    sessions = paired.where((F.col("event_type") == "IN") & F.col("next_id").isNotNull())
    agg = (sessions.withColumn("micros", micros_between("event_time", "next_time"))
                   .groupBy("badge_id", F.year("event_time").alias("year"),
                            F.month("event_time").alias("month"))
                   .agg(F.sum("micros").alias("total_micros"),
                        F.count(F.lit(1)).alias("session_count")))
    return role_flag(agg, teachers).select(
        "badge_id", "person_type", F.col("year").cast("int").alias("year"),
        F.col("month").cast("int").alias("month"),
        round_hours_half_up("total_micros").alias("total_hours"), "session_count")


def daily_columns(df: DataFrame) -> DataFrame:
    return df.select(*DAILY_FACT_COLUMNS)
