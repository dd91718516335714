"""Attendance analytics beyond the fixed reports: streaks, occupancy,
headcounts, policy comparison, roll-ups, profiles, sampling and reshaping."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from presence.functions.time import (
    MICROS_PER_HOUR, hour_bucket, micros_between,
)
from presence.operators import dimensions as D
from presence.operators.events import EVENT_COLUMNS, clean_events, neighbours_within, valid_events
from presence.operators.reshape import expand_by_count, sample_by_day_type, sessions_to_events
from presence.operators.facts import (
    NO_ATTENDANCE, envelope_daily_fact, imputed_fact_from_paired, monthly_fact_from_paired,
    paired_events_for_range, session_list, strict_daily_fact, strict_fact_from_paired,
)
from presence.plans.loads import TERM
from presence.session import configure
from presence.sources.tables import read_table

EPOCH = dt.datetime(1970, 1, 1)


def _swipes(spark, data_dir):
    configure(spark)
    return read_table(spark, data_dir, "badge_swipes")


def attendance_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each badge's longest run of consecutive days with an IN swipe.

    Entry days are first reduced to distinct (badge, day) pairs, so a badge
    contributes at most one row per calendar day to the per-badge window:
    its size is bounded by the time span, not by the number of swipes.
    """
    events = valid_events(_swipes(spark, data_dir))
    days = (events.where(F.col("event_type") == "IN")
                  .select("badge_id", F.to_date("event_time").alias("day")).distinct())
    by_day = Window.partitionBy("badge_id").orderBy("day")
    islands = days.withColumn("_island", F.date_sub("day", F.row_number().over(by_day).cast("int")))
    runs = islands.groupBy("badge_id", "_island").agg(
        F.count(F.lit(1)).alias("streak_days"), F.min("day").alias("streak_start"),
        F.max("day").alias("streak_end"))
    best = Window.partitionBy("badge_id").orderBy(F.desc("streak_days"), "streak_start")
    return (runs.withColumn("_r", F.row_number().over(best)).where(F.col("_r") == 1)
                .select("badge_id", "streak_days", "streak_start", "streak_end"))


def hourly_occupancy(spark: SparkSession, data_dir: str,
                     start: dt.date = TERM[0], end: dt.date = TERM[1]) -> DataFrame:
    """Distinct badges on site during each clock hour of start..end.

    A completed session occupies every hour slot it overlaps for more than
    zero time.  Sessions are clipped to the range before they are exploded
    into hours, which bounds the fan-out by the range length.
    """
    # Only sessions overlapping the range matter: pair the range's events
    # plus each badge's boundary events instead of all history.
    paired = paired_events_for_range(_swipes(spark, data_dir), start, end)
    sessions = paired.where((F.col("event_type") == "IN") & (F.col("next_type") == "OUT")
                            & (micros_between("event_time", "next_time") > 0))
    lo = F.lit((start - EPOCH.date()).days * 24).cast("long")
    hi = F.lit(((end + dt.timedelta(days=1)) - EPOCH.date()).days * 24 - 1).cast("long")
    first = F.greatest(hour_bucket("event_time"), lo)
    last = F.least(hour_bucket(F.timestamp_add("MICROSECOND", F.lit(-1), F.col("next_time"))), hi)
    slots = (sessions.where(first <= last)
                     .select("badge_id", F.explode(F.sequence(first, last)).alias("slot"))
                     .distinct())
    per_slot = slots.groupBy("slot").agg(F.count(F.lit(1)).alias("people"))
    return per_slot.select(
        F.timestamp_add("HOUR", F.col("slot"), F.lit(EPOCH).cast("timestamp_ntz")).alias("slot_start"),
        "people")


def department_daily_headcount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct rostered people swiping per day, role and department."""
    configure(spark)
    events = valid_events(read_table(spark, data_dir, "badge_swipes"))
    present = events.select("badge_id", F.to_date("event_time").alias("day")).distinct()
    roster = D.people(read_table(spark, data_dir, "students"),
                      read_table(spark, data_dir, "teachers")).select("badge_id", "role", "department")
    joined = present.join(roster, "badge_id")
    return joined.groupBy("day", "role", "department").agg(
        F.countDistinct("badge_id").alias("people"))


def _range_months(df: DataFrame, date_col: str) -> DataFrame:
    return (df.withColumn("year", F.year(date_col).cast("int"))
              .withColumn("month", F.month(date_col).cast("int")))


def attendance_policy_comparison(spark: SparkSession, data_dir: str,
                                 start: dt.date = TERM[0], end: dt.date = TERM[1]) -> DataFrame:
    """Per badge and month of the range, hours under each attendance policy.

    The four policies are stacked into one table with one populated column
    each and combined by a single grouped sum, instead of three full outer
    joins; a policy without rows (or with only NULL hours) stays NULL.
    """
    swipes = _swipes(spark, data_dir)
    teachers = read_table(spark, data_dir, "teachers")
    null_micros = F.lit(None).cast("long")
    null_hours = F.lit(None).cast("double")

    def stack(df, micros_col, which):
        cols = {"strict": null_micros, "imputed": null_micros, "envelope": null_micros}
        cols[which] = F.col(micros_col)
        return df.select("badge_id", "year", "month",
                         cols["strict"].alias("strict"), cols["imputed"].alias("imputed"),
                         cols["envelope"].alias("envelope"), null_hours.alias("monthly"))

    # One pairing plan serves three policies (Spark reuses its shuffles):
    # events of the range widened to whole months, plus each badge's boundary
    # events, pair exactly for every session starting in those months.
    first_day = start.replace(day=1)
    last_day = (end.replace(day=28) + dt.timedelta(days=4)).replace(day=1) - dt.timedelta(days=1)
    paired = paired_events_for_range(swipes, first_day, last_day)
    strict = _range_months(strict_fact_from_paired(paired, start, end, keep_micros=True), "date_id")
    imputed = _range_months(imputed_fact_from_paired(paired, start, end, keep_micros=True)
                            .where(F.col("badge_id") != NO_ATTENDANCE), "date_id")
    envelope = _range_months(envelope_daily_fact(swipes, keep_micros=True)
                             .where(F.col("date_id").between(F.lit(start), F.lit(end))), "date_id")
    in_months = F.to_date("event_time").between(F.lit(first_day), F.lit(last_day))
    monthly = monthly_fact_from_paired(paired.where(in_months), teachers).select(
        "badge_id", "year", "month", null_micros.alias("strict"), null_micros.alias("imputed"),
        null_micros.alias("envelope"), F.col("total_hours").alias("monthly"))
    stacked = (stack(strict, "total_micros", "strict")
               .unionByName(stack(imputed, "total_micros", "imputed"))
               .unionByName(stack(envelope, "total_micros", "envelope"))
               .unionByName(monthly))
    return stacked.groupBy("badge_id", "year", "month").agg(
        _summed_hours("strict").alias("strict_hours"),
        _summed_hours("imputed").alias("imputed_hours"),
        _summed_hours("envelope").alias("envelope_hours"),
        F.sum("monthly").alias("monthly_hours"))


def _summed_hours(micros_col: str) -> F.Column:
    return F.sum(micros_col).cast("double") / F.lit(float(MICROS_PER_HOUR))


def daily_to_monthly_rollup(spark: SparkSession, data_dir: str,
                            start: dt.date = TERM[0], end: dt.date = TERM[1]) -> DataFrame:
    """The strict daily fact rolled up to person-months."""
    return person_months(_swipes(spark, data_dir), start, end)


def person_months(swipes: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Attended days, hours and sessions per badge and month of ``start``..``end``."""
    return months_of_days(strict_daily_fact(swipes, start, end, keep_micros=True))


def months_of_days(fact: DataFrame) -> DataFrame:
    """Attended days, hours and sessions per badge and month from the strict daily fact with its microseconds."""
    agg = _range_months(fact, "date_id").groupBy("badge_id", "year", "month").agg(
        F.count(F.lit(1)).alias("days"), F.sum("total_micros").alias("micros"),
        F.sum("total_sessions").alias("total_sessions"))
    hours = F.col("micros").cast("double") / F.lit(float(MICROS_PER_HOUR))
    return agg.select("badge_id", "year", "month", "days", hours.alias("total_hours"),
                      "total_sessions", (hours / F.col("days")).alias("avg_hours_per_day"))


def person_attendance_profile(spark: SparkSession, data_dir: str,
                              start: dt.date = TERM[0], end: dt.date = TERM[1]) -> DataFrame:
    """One strict-attendance summary per rostered person, absentees included."""
    fact = strict_daily_fact(_swipes(spark, data_dir), start, end, keep_micros=True)
    per_badge = fact.groupBy("badge_id").agg(
        F.count(F.lit(1)).alias("days_present"), F.sum("total_micros").alias("micros"),
        F.min("date_id").alias("first_day"), F.max("date_id").alias("last_day"))
    roster = D.people(read_table(spark, data_dir, "students"), read_table(spark, data_dir, "teachers"))
    joined = roster.join(per_badge, "badge_id", "left")
    hours = F.coalesce(F.col("micros").cast("double") / F.lit(float(MICROS_PER_HOUR)), F.lit(0.0))
    return joined.select(
        "role", "badge_id", "name", "department",
        F.coalesce(F.col("days_present"), F.lit(0)).cast("long").alias("days_present"),
        hours.alias("total_hours"),
        (F.col("micros").cast("double") / F.lit(float(MICROS_PER_HOUR)) / F.col("days_present"))
        .alias("avg_hours_per_day"),
        "first_day", "last_day")


def sample_swipes_by_day_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """A repeatable sample of swipes: 90% of weekdays, 50% of Saturdays, no Sundays."""
    swipes = _swipes(spark, data_dir).where(F.col("event_time").isNotNull())
    kept = sample_by_day_type(swipes)
    return kept.select("event_id", "badge_id", "event_time", "event_type").distinct()


def sessions_to_swipes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild an event log from the session list: an IN and an OUT per session."""
    sessions = session_list(_swipes(spark, data_dir), read_table(spark, data_dir, "teachers"))
    return sessions_to_events(sessions)


def badge_activity_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per badge and day with swipes: first and last swipe, swipes,
    entries and exits (one per event_id).  The compact daily summary that
    monitoring reads instead of the raw log."""
    events = valid_events(_swipes(spark, data_dir)).select(*EVENT_COLUMNS).withColumn("day", F.to_date("event_time"))
    # Copies go after the exchange by badge and day, so no task keeps a table of all its events.
    return neighbours_within(events, "badge_id", "day").groupBy("badge_id", "day").agg(
        F.min("event_time").alias("first_swipe"), F.max("event_time").alias("last_swipe"),
        F.count(F.lit(1)).alias("swipes"),
        F.count_if(F.col("event_type") == "IN").alias("ins"),
        F.count_if(F.col("event_type") == "OUT").alias("outs"))


def entries_by_hour_of_day(spark: SparkSession, data_dir: str,
                           start: dt.date = TERM[0], end: dt.date = TERM[1]) -> DataFrame:
    """The daily rhythm over the term: per clock hour of the day (0-23),
    entries, exits and distinct badges swiping in that hour on any day."""
    events = clean_events(_swipes(spark, data_dir)).where(
        F.to_date("event_time").between(F.lit(start), F.lit(end)))
    per_badge = events.groupBy(F.hour("event_time").alias("hour_of_day"), "badge_id").agg(
        F.count_if(F.col("event_type") == "IN").alias("ins"),
        F.count_if(F.col("event_type") == "OUT").alias("outs"))
    return per_badge.groupBy("hour_of_day").agg(
        F.sum("ins").alias("entries"), F.sum("outs").alias("exits"),
        F.count(F.lit(1)).alias("badges")).orderBy("hour_of_day")


def weekday_attendance(swipes: DataFrame, people: DataFrame, start: dt.date, end: dt.date,
                       open_percent: int = 10) -> tuple[DataFrame, DataFrame]:
    """The weekdays on which each of ``people`` (one row per badge) enters, and the school days.

    School days are the weekdays on which at least ``open_percent`` percent of the people enter.
    """
    day = F.to_date("event_time")
    entries = swipes.where((F.col("event_type") == "IN") & day.between(F.lit(start), F.lit(end))
                           & (F.weekday(day) < 5))
    attended = entries.select("badge_id", day.alias("day")).distinct().join(people, "badge_id")
    everyone = people.agg(F.count(F.lit(1))).scalar()
    school_days = (attended.groupBy("day").agg(F.count(F.lit(1)).alias("n"))
                   .where(F.col("n") * 100 >= everyone * open_percent).select("day"))
    return attended, school_days


def absence_spells(spark: SparkSession, data_dir: str, start: dt.date = TERM[0], end: dt.date = TERM[1],
                   open_percent: int = 10) -> DataFrame:
    """Each rostered person's runs of successive school days without an entry.

    School days are the weekdays on which at least ``open_percent`` percent of all
    rostered people enter.  They are numbered, so an absence is a gap in the
    numbers of the days that a person attended.
    """
    gaps, school_days = _absences(spark, data_dir, start, end, open_percent)
    return gaps.select(
        "badge_id", "person_type",
        F.element_at(school_days, (F.col("before") + 1).cast("int")).alias("first_day"),
        F.element_at(school_days, (F.col("before") + F.col("missed")).cast("int")).alias("last_day"),
        F.col("missed").alias("school_days"))


def missed_school_days(spark: SparkSession, data_dir: str, start: dt.date = TERM[0], end: dt.date = TERM[1],
                       open_percent: int = 10) -> DataFrame:
    """One row for each school day on which a rostered person didn't enter, numbered within the absence."""
    gaps, school_days = _absences(spark, data_dir, start, end, open_percent)
    return expand_by_count(gaps, "missed", "day_of_absence").select(
        "badge_id", "person_type", F.element_at(school_days, (F.col("before") + F.col("day_of_absence")).cast("int")).alias("day"),
        "day_of_absence")


def _absences(spark: SparkSession, data_dir: str, start: dt.date, end: dt.date,
              open_percent: int) -> tuple[DataFrame, F.Column]:
    """(badge_id, person_type, before, missed) of each absence, and all school days in order.

    ``before`` is the number of the last school day before the absence, from 1 (0: none).
    """
    people = D.people(read_table(spark, data_dir, "students"), read_table(spark, data_dir, "teachers")).groupBy(
        "badge_id").agg(F.max("role").alias("person_type"))  # who is in both rosters is a teacher
    attended, open_days = weekday_attendance(_swipes(spark, data_dir), people, start, end, open_percent)
    school_days = open_days.agg(F.sort_array(F.collect_list("day"))).scalar()  # at most the range's days
    numbers = attended.select("badge_id", "person_type", F.array_position(school_days, F.col("day")).alias("n")) \
        .where(F.col("n") > 0)
    after_last = people.select("badge_id", "person_type", (F.size(school_days) + 1).cast("long").alias("n"))
    before = F.lag("n", 1, 0).over(Window.partitionBy("badge_id").orderBy("n"))  # a row for each school day at most
    gaps = numbers.unionByName(after_last).withColumn("before", before).where(F.col("n") - F.col("before") > 1)
    return gaps.select("badge_id", "person_type", "before", (F.col("n") - F.col("before") - 1).alias("missed")), school_days
