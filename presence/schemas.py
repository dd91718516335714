"""Explicit schemas of the input tables and of the tables the jobs write."""

from pyspark.sql import types as T

BADGE_SWIPES = T.StructType([
    T.StructField("event_id", T.LongType()),
    T.StructField("badge_id", T.StringType()),
    T.StructField("event_time", T.TimestampNTZType()),
    T.StructField("event_type", T.StringType()),
    T.StructField("ingested_at", T.TimestampNTZType()),
])

SWIPE_EXPORTS = T.StructType([
    T.StructField("event_id", T.LongType()),
    T.StructField("badge_id", T.StringType()),
    T.StructField("event_time", T.StringType()),
    T.StructField("event_type", T.StringType()),
])

STUDENTS = T.StructType([
    T.StructField("student_id", T.LongType()),
    T.StructField("badge_id", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("department", T.StringType()),
    T.StructField("year_or_sem", T.StringType()),
])

TEACHERS = T.StructType([
    T.StructField("teacher_id", T.LongType()),
    T.StructField("badge_id", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("department", T.StringType()),
])

ROSTER_FEED = T.StructType([
    T.StructField("feed_row_id", T.LongType()),
    T.StructField("role", T.StringType()),
    T.StructField("badge_id", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("department", T.StringType()),
    T.StructField("year_or_sem", T.StringType()),
    T.StructField("received_at", T.TimestampNTZType()),
])

INPUT_TABLES = {
    "badge_swipes": BADGE_SWIPES,
    "swipe_exports": SWIPE_EXPORTS,
    "students": STUDENTS,
    "teachers": TEACHERS,
    "roster_feed": ROSTER_FEED,
}

# Canonical event table: one row per swipe event.
EVENTS = T.StructType([
    T.StructField("event_id", T.LongType()),
    T.StructField("badge_id", T.StringType()),
    T.StructField("event_time", T.TimestampNTZType()),
    T.StructField("event_type", T.StringType()),
])

# Daily attendance fact, one row per badge and day.
DAILY_FACT_COLUMNS = [
    "badge_id", "date_id", "total_hours", "total_sessions",
    "first_in_time", "last_out_time", "avg_session_hours",
]

DAILY_FACT = T.StructType([
    T.StructField("badge_id", T.StringType()),
    T.StructField("date_id", T.DateType()),
    T.StructField("total_hours", T.DoubleType()),
    T.StructField("total_sessions", T.LongType()),
    T.StructField("first_in_time", T.TimestampNTZType()),
    T.StructField("last_out_time", T.TimestampNTZType()),
    T.StructField("avg_session_hours", T.DoubleType()),
])

MONTHLY_FACT_COLUMNS = [
    "fact_id", "badge_id", "person_type", "year", "month",
    "total_hours", "session_count",
]

PEOPLE_COLUMNS = ["role", "person_id", "badge_id", "name", "department", "year_or_sem"]
