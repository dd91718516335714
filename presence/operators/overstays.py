"""Entries after which a badge isn't seen again for hours."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from presence.functions.time import hour_bucket


def deadline(hours: int) -> Column:
    """The moment by which an event's badge should have been swiped again."""
    return F.timestamp_add("HOUR", F.lit(hours), F.col("event_time"))


def overstays(events: DataFrame, hours: int = 12) -> DataFrame:
    """(event_id, badge_id, in_time, alert_at) of each IN without a further swipe for ``hours``.

    ``events`` has one row per event, with ``ingested_at`` set.  Only what had arrived by
    the deadline counts: an IN that arrives after its own raises nothing, and a swipe
    that arrives later doesn't withdraw an alert.

    A swipe is known once it has both happened and arrived.  An IN is answered if the
    earliest such moment among the badge's later events is within its deadline.  That
    minimum runs within each clock hour, and a small window adds the hours after it, so
    a busy card's timeline is spread over many tasks.
    """
    rows = events.withColumns({"hour": hour_bucket("event_time"), "known": F.greatest("event_time", "ingested_at")})
    later = (Window.partitionBy("badge_id", "hour").orderBy(F.desc("event_time"), F.desc("event_id"))
             .rowsBetween(Window.unboundedPreceding, -1))
    hours_after = Window.partitionBy("badge_id").orderBy("hour").rangeBetween(1, hours)
    by_hour = rows.groupBy("badge_id", "hour").agg(F.min("known").alias("known")).select(
        "badge_id", "hour", F.min("known").over(hours_after).alias("known_after"))
    due = deadline(hours)
    entries = rows.withColumn("known", F.min("known").over(later)).where(
        (F.col("event_type") == "IN") & (F.col("ingested_at") <= due))
    answered = F.coalesce(F.least("known", "known_after") <= due, F.lit(False))
    return entries.join(by_hour, ["badge_id", "hour"]).where(~answered).select(
        "event_id", "badge_id", F.col("event_time").alias("in_time"), due.alias("alert_at"))
