"""Report jobs: trends, shares, comparisons and rankings over the facts.

Daily-fact reports read the envelope fact (first IN to last OUT of each day), person-month
rankings the monthly fact.  Each takes the stored table as ``fact``, or computes it from
the swipe log.
Roster joins match badge_id exactly and keep only matching rows; names and
departments group as exact text, NULL being its own group.
"""

from __future__ import annotations

import calendar
import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from presence.functions.time import micros_between
from presence.operators import reports as R
from presence.operators.facts import envelope_daily_fact, monthly_fact_rows
from presence.session import configure
from presence.sinks.tables import stored_table
from presence.sources.tables import read_table


def envelope_fact(spark: SparkSession, data_dir: str, fact: str | None = None) -> DataFrame:
    """The envelope daily fact with exact ``total_micros``, for reports.

    ``fact`` is the table that ``daily_attendance_envelope`` keeps; without it the fact
    is computed from the swipe log.
    """
    configure(spark)
    if fact:
        schema = "badge_id string, date_id date, total_hours double, first_in_time timestamp_ntz, last_out_time timestamp_ntz"
        return stored_table(spark, fact, schema).withColumn("total_micros", micros_between("first_in_time", "last_out_time"))
    return envelope_daily_fact(read_table(spark, data_dir, "badge_swipes"), keep_micros=True)


def monthly_fact(spark: SparkSession, data_dir: str, fact: str | None = None) -> DataFrame:
    """The monthly fact: the table that ``monthly_attendance_fact`` keeps, or computed from the swipe log."""
    configure(spark)
    if fact:
        return spark.read.parquet(fact)
    return monthly_fact_rows(read_table(spark, data_dir, "badge_swipes"),
                             read_table(spark, data_dir, "teachers"))


def monthly_hours_trend(spark: SparkSession, data_dir: str, fact: str | None = None) -> DataFrame:
    """Total hours per calendar month, for the overall trend line."""
    return R.monthly_trend(envelope_fact(spark, data_dir, fact))


def subject_hours_trend(spark: SparkSession, data_dir: str, fact: str | None = None) -> DataFrame:
    """Teachers' hours per month and subject (the teacher's department)."""
    trend = R.roster_trend(envelope_fact(spark, data_dir, fact), read_table(spark, data_dir, "teachers"),
                           "department", "subject")
    return trend.drop("micros").orderBy("year", "month", F.asc_nulls_first("subject"))


def _teacher_trend(spark: SparkSession, data_dir: str, fact: str | None = None) -> DataFrame:
    return R.roster_trend(envelope_fact(spark, data_dir, fact), read_table(spark, data_dir, "teachers"),
                          "name", "teacher_name")


def teacher_hours_trend(spark: SparkSession, data_dir: str, fact: str | None = None) -> DataFrame:
    """Hours per month and teacher name (namesakes merge)."""
    return _teacher_trend(spark, data_dir, fact).drop("micros").orderBy("year", "month", "teacher_name")


def top_teacher_hours_trend(spark: SparkSession, data_dir: str, n: int = 5, fact: str | None = None) -> DataFrame:
    """Monthly trend rows of the ``n`` teacher names with most hours overall."""
    trend = _teacher_trend(spark, data_dir, fact)
    return R.top_group_trend(trend, "teacher_name", n).drop("micros") \
        .orderBy("teacher_name", "year", "month")


def subject_hours_share(spark: SparkSession, data_dir: str, fact: str | None = None) -> DataFrame:
    """Each subject's share of all teacher hours (the distribution pie)."""
    return R.share_by_group(envelope_fact(spark, data_dir, fact), read_table(spark, data_dir, "teachers"),
                            "department", "subject")


def role_hours_comparison(spark: SparkSession, data_dir: str, fact: str | None = None) -> DataFrame:
    """Total hours of students (everyone not a teacher) versus teachers."""
    return R.role_comparison(envelope_fact(spark, data_dir, fact), read_table(spark, data_dir, "teachers"))


def top_students(spark: SparkSession, data_dir: str, k: int = 10, fact: str | None = None) -> DataFrame:
    """The ``k`` student names with the most hours."""
    return R.ranked_groups(envelope_fact(spark, data_dir, fact), read_table(spark, data_dir, "students"),
                           [("name", "student_name")], k)


def top_students_by_department(spark: SparkSession, data_dir: str, k: int = 10, fact: str | None = None) -> DataFrame:
    """The ``k`` student name-and-department groups with the most hours."""
    return R.ranked_groups(envelope_fact(spark, data_dir, fact), read_table(spark, data_dir, "students"),
                           [("name", "student_name"), ("department", "department")], k)


def top_teachers(spark: SparkSession, data_dir: str, k: int = 10, fact: str | None = None) -> DataFrame:
    """The ``k`` teacher name-and-subject groups with the most hours."""
    return R.ranked_groups(envelope_fact(spark, data_dir, fact), read_table(spark, data_dir, "teachers"),
                           [("name", "teacher_name"), ("department", "subject")], k)


def lowest_students(spark: SparkSession, data_dir: str, k: int = 5, fact: str | None = None) -> DataFrame:
    """The ``k`` student name-and-department groups with the fewest hours."""
    return R.ranked_groups(envelope_fact(spark, data_dir, fact), read_table(spark, data_dir, "students"),
                           [("name", "student_name"), ("department", "department")], k,
                           descending=False)


def lowest_teachers(spark: SparkSession, data_dir: str, k: int = 5, fact: str | None = None) -> DataFrame:
    """The ``k`` teacher name-and-subject groups with the fewest hours."""
    return R.ranked_groups(envelope_fact(spark, data_dir, fact), read_table(spark, data_dir, "teachers"),
                           [("name", "teacher_name"), ("department", "subject")], k,
                           descending=False)


def top_teachers_in_month(spark: SparkSession, data_dir: str,
                          year: int = 2024, month: int = 9, k: int = 10, fact: str | None = None) -> DataFrame:
    """The ``k`` teacher names with the most hours in one calendar month."""
    configure(spark)
    days = dt.date(year, month, 1), dt.date(year, month, calendar.monthrange(year, month)[1])
    if fact:
        daily = envelope_fact(spark, data_dir, fact).where(F.col("date_id").between(*map(F.lit, days)))
    else:
        daily = envelope_daily_fact(read_table(spark, data_dir, "badge_swipes"), days, keep_micros=True)
    return R.ranked_groups(daily, read_table(spark, data_dir, "teachers"),
                           [("name", "teacher_name")], k)


def weekday_hours_pattern(spark: SparkSession, data_dir: str, fact: str | None = None) -> DataFrame:
    """Hours and distinct dates per weekday."""
    return R.weekday_pattern(envelope_fact(spark, data_dir, fact)).orderBy("day_of_week")


def top_student_months(spark: SparkSession, data_dir: str, k: int = 10, fact: str | None = None) -> DataFrame:
    """The ``k`` highest student person-months (any non-teacher badge)."""
    monthly = monthly_fact(spark, data_dir, fact).where(F.col("person_type") == "student")
    return R.ranked_months(monthly, k).select("badge_id", "year", "month", "total_hours")


def _months_in_year(spark, data_dir, year, role, roster_name, fact):
    monthly = monthly_fact(spark, data_dir, fact).where(
        (F.col("person_type") == role) & (F.col("year") == year))
    roster = read_table(spark, data_dir, roster_name).select("badge_id", "name", "department")
    return monthly.join(roster, "badge_id")


def top_student_months_in_year(spark: SparkSession, data_dir: str,
                               year: int = 2025, k: int = 10, fact: str | None = None) -> DataFrame:
    """The ``k`` highest person-months of rostered students in ``year``, with names."""
    rows = _months_in_year(spark, data_dir, year, "student", "students", fact)
    return rows.orderBy(F.desc_nulls_last("total_hours"), "badge_id", "month").limit(k).select(
        F.col("name").alias("student_name"), "badge_id", "month", "total_hours")


def top_teacher_months_in_year(spark: SparkSession, data_dir: str,
                               year: int = 2025, k: int = 10, fact: str | None = None) -> DataFrame:
    """The ``k`` highest teacher person-months in ``year``, with names."""
    rows = _months_in_year(spark, data_dir, year, "teacher", "teachers", fact)
    return rows.orderBy(F.desc_nulls_last("total_hours"), "badge_id", "month").limit(k).select(
        F.col("name").alias("teacher_name"), "badge_id", "month", "total_hours")


def lowest_teacher_months_in_year(spark: SparkSession, data_dir: str,
                                  year: int = 2025, k: int = 10, fact: str | None = None) -> DataFrame:
    """The ``k`` lowest teacher person-months in ``year``, with name and subject."""
    rows = _months_in_year(spark, data_dir, year, "teacher", "teachers", fact)
    return rows.orderBy(F.asc_nulls_first("total_hours"), "badge_id", "month").limit(k).select(
        F.col("name").alias("teacher_name"), F.col("department").alias("subject"),
        "badge_id", "month", "total_hours")
