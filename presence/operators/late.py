"""Which days late-arriving swipes can change, and the repair of those days.

A late event of a badge can only change the strict pieces of sessions it
starts, ends or splits: those lie between the badge's previous event and its
next event (in time order, among all events).  So the days a late event can
affect run from the date of the previous event to the date of the next event,
or the late event's own date when a neighbour is missing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from presence.operators.events import EVENT_COLUMNS, clean_events, neighbours_within
from presence.operators.facts import strict_fact_from_pieces, strict_pieces


def event_key() -> F.Column:
    """Sort key of an event on its badge's timeline, carrying its type."""
    return F.struct("event_time", "event_id", "event_type")


def day_summary(events: DataFrame) -> DataFrame:
    """One row per badge and active day with the day's first and last event.

    A partial aggregate, so a card with a huge share of all swipes still
    collapses to one row per day before any shuffle.  Summaries of disjoint
    or overlapping event sets merge with :func:`merge_day_summaries`.
    """
    return events.groupBy("badge_id", F.to_date("event_time").alias("date_id")).agg(
        F.min(event_key()).alias("first_event"), F.max(event_key()).alias("last_event"))


def merge_day_summaries(summaries: DataFrame) -> DataFrame:
    return summaries.groupBy("badge_id", "date_id").agg(
        F.min("first_event").alias("first_event"), F.max("last_event").alias("last_event"))


def activity_days(summary: DataFrame) -> DataFrame:
    """Add each badge's previous and next active day to a day summary.

    The per-badge window sees one row per day the badge was active: its
    size is bounded by the time span, not by how many swipes a card has.
    """
    by_day = Window.partitionBy("badge_id").orderBy("date_id")
    return (summary.withColumn("prev_day", F.lag("date_id").over(by_day))
                   .withColumn("next_day", F.lead("date_id").over(by_day)))


def affected_days(all_events: DataFrame, late_ids: DataFrame | None,
                  start: dt.date, end: dt.date, summary: DataFrame | None = None) -> DataFrame:
    """Distinct (date_id) in start..end that late events can change.

    ``all_events`` holds every clean event (early and late) or, when
    ``summary`` (the day summary of all events) is given, at least the late
    ones; ``late_ids`` the event_ids that arrived late (None: all).  For each late event,
    the days from its previous event's date to its next event's date (its
    own date where a neighbour is missing) are affected.  The neighbours'
    dates come from the day summary: the previous event is on the same day
    when the day's first event precedes the late one, else on the previous
    active day; the next event likewise.  No badge's history is sorted.  A badge's
    first and last late event of a day reach as far as all its late events of that day.
    """
    late = all_events if late_ids is None else all_events.join(late_ids, "event_id", "left_semi")
    return days_reached(day_summary(late), summary if summary is not None else day_summary(all_events), start, end)


def days_reached(late: DataFrame, summary: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Distinct (date_id) that late events can change, from their day summary and that of all events."""
    late = late.withColumnsRenamed({"first_event": "first_late", "last_event": "last_late"})
    placed = late.join(activity_days(summary), ["badge_id", "date_id"])
    day = F.col("date_id")
    first = F.when(F.col("first_event") < F.col("first_late"), day).otherwise(F.coalesce("prev_day", day))
    last = F.when(F.col("last_event") > F.col("last_late"), day).otherwise(F.coalesce("next_day", day))
    lo = F.greatest(first, F.lit(start))
    hi = F.least(last, F.lit(end))
    return (placed.where(lo <= hi)
                  .select(F.explode(F.sequence(lo, hi)).alias("date_id"))
                  .distinct())


def strict_fact_of_days(events: DataFrame, summary: DataFrame, days: list[dt.date]) -> DataFrame:
    """Strict daily fact of just ``days``, which need not be neighbours.

    ``events`` holds at least those days' events (copies allowed) and ``summary`` the
    day summary of all events.  Sessions within a day are paired from the day's
    events.  A session that crosses midnight goes from a badge's last event of one
    active day to its first of the next, so the summary alone gives it.
    """
    day = F.to_date("event_time")
    rows = events.where(day.between(F.lit(min(days)), F.lit(max(days))) & day.isin(*days)).select(*EVENT_COLUMNS)
    within = neighbours_within(rows.withColumn("date_id", day), "badge_id", "date_id").select(
        "badge_id", "event_time", "event_type", F.col("_next.time").alias("next_time"), F.col("_next.type").alias("next_type"))
    by_day = Window.partitionBy("badge_id").orderBy("date_id")
    across = summary.select("badge_id", F.col("last_event").alias("event"), F.lead("first_event").over(by_day).alias("next"))
    paired = within.unionByName(across.select(
        "badge_id", "event.event_time", "event.event_type", F.col("next.event_time").alias("next_time"),
        F.col("next.event_type").alias("next_type")))
    return strict_fact_from_pieces(strict_pieces(paired, min(days), max(days)).where(F.col("date_id").isin(*days)))


def split_by_ingestion(swipes: DataFrame, cutoff: dt.datetime) -> tuple[DataFrame, DataFrame]:
    """(early, late) swipes by ``ingested_at`` before / at-or-after ``cutoff``."""
    c = F.lit(cutoff).cast("timestamp_ntz")
    return swipes.where(F.col("ingested_at") < c), swipes.where(F.col("ingested_at") >= c)


def late_events(swipes: DataFrame, cutoff: dt.datetime) -> DataFrame:
    """Clean events ingested at or after ``cutoff``.

    Copies of an event are equal in every column, ingestion time included,
    so an event is either wholly early or wholly late.
    """
    c = F.lit(cutoff).cast("timestamp_ntz")
    return clean_events(swipes.where(F.col("ingested_at") >= c))
