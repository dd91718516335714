"""Approximate dashboards over the whole swipe log: distinct badges per day,
session-length quantiles and heavy-hitter cards."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from presence.operators.events import clean_events, valid_events
from presence.operators.facts import session_list
from presence.plans.loads import TERM
from presence.session import configure, table_location
from presence.sinks.tables import full_refresh
from presence.sources.tables import read_table

# HyperLogLog++ relative standard deviation: 1% keeps every day within 5%
# of the exact distinct count with a wide margin.
DISTINCT_RSD = 0.01
# Quantile sketch accuracy: rank error at most 1/10000 of a group's size.
QUANTILE_ACCURACY = 10000
HEAVY_SHARE = 0.01
# Mergeable sketches of 2^14 registers: a standard error under 1%.
SKETCH_SIZE = 14


def approx_daily_unique_badges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per swipe date: exact row count and approximate distinct badges (HLL++)."""
    configure(spark)
    swipes = valid_events(read_table(spark, data_dir, "badge_swipes"))
    return swipes.groupBy(F.to_date("event_time").alias("day")).agg(
        F.count(F.lit(1)).alias("events"),
        F.approx_count_distinct("badge_id", DISTINCT_RSD).alias("approx_badges"))


def approx_session_hours_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per role and IN month: sessions, and approximate median and 90th
    percentile of session hours from a mergeable quantile sketch."""
    configure(spark)
    sessions = session_list(read_table(spark, data_dir, "badge_swipes"),
                            read_table(spark, data_dir, "teachers"))
    q = F.percentile_approx("session_hours", [0.5, 0.9], QUANTILE_ACCURACY)
    agg = sessions.groupBy("person_type", F.year("in_time").cast("int").alias("year"),
                           F.month("in_time").cast("int").alias("month")).agg(
        F.count(F.lit(1)).alias("sessions"), q.alias("_q"))
    return agg.select("person_type", "year", "month", "sessions",
                      F.col("_q")[0].alias("p50_hours"), F.col("_q")[1].alias("p90_hours"))


def approx_heavy_badges(spark: SparkSession, data_dir: str, share: float = HEAVY_SHARE) -> DataFrame:
    """Badges holding more than ``share`` of all events.

    Per-badge counts come from one partial aggregate, which is as cheap as a
    sketch here and exact; the total is the sum of those counts.
    """
    configure(spark)
    events = clean_events(read_table(spark, data_dir, "badge_swipes"))
    per_badge = events.groupBy("badge_id").agg(F.count(F.lit(1)).alias("events"))
    total = per_badge.agg(F.sum("events")).scalar()
    return (per_badge.where(F.col("events") > F.lit(share) * total)
            .select("badge_id", "events", (F.col("events") / total).alias("share")))


def badge_sketches(swipes: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """(day, badges): a mergeable sketch of each day's distinct badges, a few KB each."""
    day = F.to_date("event_time")
    return (valid_events(swipes).where(day.between(F.lit(start), F.lit(end))).groupBy(day.alias("day"))
            .agg(F.hll_sketch_agg("badge_id", SKETCH_SIZE).alias("badges")))


def approx_active_badges(spark: SparkSession, data_dir: str, start: dt.date = TERM[0], end: dt.date = TERM[1],
                         table: str | None = None) -> DataFrame:
    """Distinct badges of each day, of the 7 and 28 days ending with it, and since ``start``.

    One sketch a day is stored; every number comes from the stored sketches alone.
    """
    configure(spark)
    table = table or table_location(spark, "badge_sketches")
    full_refresh(badge_sketches(read_table(spark, data_dir, "badge_swipes"), start, end), table)
    days = spark.range(1).select(F.explode(F.sequence(F.lit(start), F.lit(end))).alias("day"))
    sketches = days.join(spark.read.parquet(table), "day", "left")

    def active(days_back: int) -> F.Column:
        # One row a day, so the whole range is a small window.
        last = Window.partitionBy(F.lit(1)).orderBy("day").rowsBetween(days_back, Window.currentRow)
        return F.coalesce(F.hll_sketch_estimate(F.hll_union_agg("badges").over(last)), F.lit(0))

    return sketches.select("day", active(0).alias("badges_1d"), active(-6).alias("badges_7d"),
                           active(-27).alias("badges_28d"), active(Window.unboundedPreceding).alias("badges_term"))
