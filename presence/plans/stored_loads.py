"""Loads of a few days from stored swipes, without reading the history before and after them.

Stored swipes are partitioned by day.  Beside them an index has each badge's first and
last swipe of every day.  Sessions that reach into the loaded days from outside, or
out of them, start or end with such a swipe, so the index stands for all other days.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from presence.operators.events import EVENT_COLUMNS, clean_events, with_next_event
from presence.operators.facts import imputed_fact_from_paired, strict_fact_from_paired
from presence.operators.ingest import with_event_date
from presence.operators.late import day_summary, merge_day_summaries
from presence.plans.loads import _day_rows, load_strict_days
from presence.session import configure, table_location
from presence.sinks.tables import append_absent, read_day_table, replace_days, table_exists
from presence.sources.tables import read_table


def store_swipes(swipes: DataFrame, base: str) -> None:
    """Add swipes to ``<base>/events`` and ``<base>/index``; those already there change nothing.

    The index comes first and only ever widens a day, so a load that was stopped can be run again.
    """
    spark, events = swipes.sparkSession, clean_events(swipes)
    new = day_summary(events)
    days = sorted(r.date_id for r in new.select("date_id").distinct().collect())
    if not days:
        return
    if table_exists(spark, f"{base}/index"):
        old = read_day_table(spark, f"{base}/index").where(F.col("date_id").isin(*days))
        new = merge_day_summaries(new.unionByName(old))
    replace_days(new, f"{base}/index", days[0], days[-1], only_days=days)
    append_absent(with_event_date(events), f"{base}/events", ["event_date", "event_id"], partition_by="event_date")


def stored_days_paired(spark: SparkSession, base: str, start: dt.date, end: dt.date) -> DataFrame:
    """Swipes of days ``start``..``end`` with the next one of each, from those days' partitions and the index."""
    inside = spark.read.parquet(f"{base}/events").where(F.col("event_date").between(F.lit(start), F.lit(end)))
    day = F.col("date_id")
    edges = (read_day_table(spark, f"{base}/index").where((day < F.lit(start)) | (day > F.lit(end))).groupBy("badge_id")
             .agg(F.max(F.when(day < F.lit(start), F.col("last_event"))).alias("before"),
                  F.min(F.when(day > F.lit(end), F.col("first_event"))).alias("after"))
             .select("badge_id", F.explode(F.array("before", "after")).alias("event")).where("event is not null")
             .select("badge_id", "event.*"))
    return with_next_event(inside.select(*EVENT_COLUMNS).unionByName(edges.select(*EVENT_COLUMNS)))


def load_stored_days(spark: SparkSession, base: str, table: str, start: dt.date, end: dt.date, imputed: bool = False) -> None:
    """Rebuild days ``start``..``end`` of the strict (or imputed) fact table from the stored swipes."""
    fact = imputed_fact_from_paired if imputed else strict_fact_from_paired
    replace_days(fact(stored_days_paired(spark, base, start, end), start, end), table, start, end)


def daily_load_from_store(spark: SparkSession, data_dir: str, ds: dt.date = dt.date(2024, 10, 15), base: str | None = None,
                          table: str | None = None) -> DataFrame:
    """Take in new swipes, then load day ``ds`` of the strict fact from its own partition and the index."""
    configure(spark)
    base = base or table_location(spark, "stored_swipes")
    table = table or f"{base}/fact_attendance_daily"
    swipes = read_table(spark, data_dir, "badge_swipes")
    store_swipes(swipes, base)
    if table_exists(spark, f"{base}/index"):
        load_stored_days(spark, base, table, ds, ds)
    else:  # no swipe yet
        load_strict_days(swipes, table, ds, ds)
    return _day_rows(spark, table, ds, ds)
