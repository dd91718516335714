"""Calendar and person dimensions."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from presence.functions.ids import badge_code, label_by_remainder
from presence.functions.time import date_key, day_name, day_of_week, is_weekend

# Departments assigned to placeholder people by key remainder 0..5.
DEPARTMENTS = ["Arts", "Business", "Engineering", "Law", "Medicine", "Science"]


def date_spine(spark: SparkSession, start: dt.date, end: dt.date, name: str = "date_id") -> DataFrame:
    """One row per date from ``start`` to ``end``, both included (empty if end < start)."""
    if end < start:
        return spark.createDataFrame([], f"{name} date")
    return spark.range(1).select(F.explode(F.sequence(F.lit(start), F.lit(end))).alias(name))


def dim_date(spark: SparkSession, start: dt.date, end: dt.date) -> DataFrame:
    """Date dimension: parts, Sunday-based weekday, ISO week, weekend and holiday flags."""
    d = F.col("date_id")
    return date_spine(spark, start, end).select(
        d, F.year(d).alias("year"), F.month(d).alias("month"), F.dayofmonth(d).alias("day"),
        day_of_week(d).alias("day_of_week"), F.weekofyear(d).alias("week_of_year"),
        is_weekend(d).alias("is_weekend"), F.lit(False).alias("is_holiday"))


def dim_calendar(spark: SparkSession, start: dt.date, end: dt.date) -> DataFrame:
    """Report calendar: yyyymmdd key, parts, English day name, 0/1 weekend flag."""
    d = F.col("full_date")
    return date_spine(spark, start, end, "full_date").select(
        date_key(d).alias("date_id"), d, F.year(d).alias("year"), F.month(d).alias("month"),
        F.dayofmonth(d).alias("day"), day_name(d).alias("day_name"),
        is_weekend(d).cast("int").alias("is_weekend"))


def dates_outside(swipes: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Distinct swipe dates outside start..end: swipes no calendar row will match."""
    day = F.to_date("event_time")
    return (swipes.where(F.col("event_time").isNotNull())
                  .select(day.alias("date_id"))
                  .where(~F.col("date_id").between(F.lit(start), F.lit(end)))
                  .distinct())


def placeholder_students(keys: DataFrame, key: str = "n") -> DataFrame:
    """Student rows derived from integer keys: BADGE + 6 digits, Student_n,
    department by n mod 6, year of study n mod 4 + 1."""
    n = F.col(key)
    return keys.select(
        F.lit("student").alias("role"), n.cast("long").alias("person_id"),
        badge_code("BADGE", n, 6).alias("badge_id"),
        F.concat(F.lit("Student_"), n.cast("string")).alias("name"),
        label_by_remainder(n, DEPARTMENTS).alias("department"),
        (F.pmod(n, F.lit(4)) + 1).cast("string").alias("year_or_sem"))


def placeholder_teachers(keys: DataFrame, key: str = "n") -> DataFrame:
    """Teacher rows derived from integer keys: TEACHER + 5 digits, Teacher_n,
    department by n mod 6, no year of study."""
    n = F.col(key)
    return keys.select(
        F.lit("teacher").alias("role"), n.cast("long").alias("person_id"),
        badge_code("TEACHER", n, 5).alias("badge_id"),
        F.concat(F.lit("Teacher_"), n.cast("string")).alias("name"),
        label_by_remainder(n, DEPARTMENTS).alias("department"),
        F.lit(None).cast("string").alias("year_or_sem"))


def students_as_people(students: DataFrame) -> DataFrame:
    return students.select(
        F.lit("student").alias("role"), F.col("student_id").alias("person_id"), "badge_id",
        "name", "department", "year_or_sem")


def teachers_as_people(teachers: DataFrame) -> DataFrame:
    return teachers.select(
        F.lit("teacher").alias("role"), F.col("teacher_id").alias("person_id"), "badge_id",
        "name", "department", F.lit(None).cast("string").alias("year_or_sem"))


def people(students: DataFrame, teachers: DataFrame) -> DataFrame:
    """Both rosters in one shape: role, person_id, badge_id, name, department, year_or_sem."""
    return students_as_people(students).unionByName(teachers_as_people(teachers))
