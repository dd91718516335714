"""Profiling jobs: counts, distributions and quick looks at the swipe log."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from presence.operators.events import clean_events
from presence.operators.facts import envelope_daily_fact
from presence.plans.dimensions import CALENDAR_RANGE
from presence.operators.dimensions import dim_calendar
from presence.schemas import INPUT_TABLES
from presence.session import configure
from presence.sources.tables import read_table

LOOKUP_BADGE = "BADGE000001"


def table_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored rows of every input table, copies and invalid rows included."""
    configure(spark)
    counts = [read_table(spark, data_dir, t).agg(F.count(F.lit(1)).alias("row_count"))
              .select(F.lit(t).alias("table_name"), "row_count") for t in INPUT_TABLES]
    return reduce(DataFrame.unionByName, counts)


def swipes_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored swipe rows per exact event_type value (NULL is one group)."""
    configure(spark)
    return (read_table(spark, data_dir, "badge_swipes").groupBy("event_type")
            .agg(F.count(F.lit(1)).alias("events")))


def swipes_by_role(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored swipe rows of teachers (exact badge match) and of everyone else."""
    configure(spark)
    per_badge = (read_table(spark, data_dir, "badge_swipes").groupBy("badge_id")
                 .agg(F.count(F.lit(1)).alias("n")))
    tb = read_table(spark, data_dir, "teachers").select("badge_id").distinct() \
        .withColumn("_t", F.lit(True))
    labelled = per_badge.join(tb, "badge_id", "left").withColumn(
        "person_type", F.when(F.col("_t"), F.lit("teacher")).otherwise(F.lit("student")))
    return labelled.groupBy("person_type").agg(F.sum("n").alias("events"))


def swipes_per_day_first_days(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """Stored swipe rows per date for the ``n`` earliest dates with swipes."""
    configure(spark)
    swipes = read_table(spark, data_dir, "badge_swipes").where(F.col("event_time").isNotNull())
    per_day = swipes.groupBy(F.to_date("event_time").alias("day")).agg(
        F.count(F.lit(1)).alias("events"))
    return per_day.orderBy("day").limit(n)


def badge_swipe_lookup(spark: SparkSession, data_dir: str, badge: str = LOOKUP_BADGE) -> DataFrame:
    """All swipes of one badge (exact text), one per event_id."""
    configure(spark)
    swipes = read_table(spark, data_dir, "badge_swipes").where(F.col("badge_id") == badge)
    return swipes.select("event_id", "badge_id", "event_time", "event_type").distinct() \
        .orderBy("event_time", "event_id")


def role_swipe_preview(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """The first ``n`` teacher swipes by (event_time, event_id)."""
    configure(spark)
    events = clean_events(read_table(spark, data_dir, "badge_swipes"))
    tb = read_table(spark, data_dir, "teachers").select("badge_id").distinct()
    return events.join(tb, "badge_id", "left_semi").orderBy("event_time", "event_id").limit(n) \
        .select("event_id", "badge_id", "event_time", "event_type")


def table_preview(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The ``n`` smallest event ids of the swipe log, one row each, as stored.

    The ids are found first (copies collapse in a partial aggregate), so a
    large group of copies cannot crowd out other ids.
    """
    configure(spark)
    swipes = read_table(spark, data_dir, "badge_swipes")
    ids = swipes.select("event_id").distinct().orderBy("event_id").limit(n)
    return swipes.join(F.broadcast(ids), "event_id", "left_semi").distinct().orderBy("event_id")


def teacher_fact_row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Envelope fact rows whose badge is a teacher's (exact text)."""
    configure(spark)
    fact = envelope_daily_fact(read_table(spark, data_dir, "badge_swipes"))
    per_badge = fact.groupBy("badge_id").agg(F.count(F.lit(1)).alias("n"))
    tb = read_table(spark, data_dir, "teachers").select("badge_id").distinct()
    return per_badge.join(tb, "badge_id", "left_semi").agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("fact_rows"))


def fact_with_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Envelope fact rows with their calendar date."""
    configure(spark)
    fact = envelope_daily_fact(read_table(spark, data_dir, "badge_swipes"))
    calendar = dim_calendar(spark, *CALENDAR_RANGE).select("full_date")
    # The calendar has one row per day of a fixed range: a proven size bound.
    return fact.join(F.broadcast(calendar), fact.date_id == calendar.full_date).select(
        "badge_id", "full_date", "total_hours")
