"""The strict daily fact as nightly loads published it.

The load of day D runs at D's end and knows only the swipes that had arrived by then.
Its rows depend on D's own events and, for each badge, on the last event before D and
the first after it, all among the known ones.  These are gathered for every night of a
range at once, so a range costs one pass over the log and not one for each night.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from presence.functions.time import day_start, micros_between
from presence.operators.events import one_per_event, valid_events
from presence.operators.facts import strict_fact_from_pieces
from presence.operators.late import event_key


def known_events(swipes: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """(badge_id, date_id, key): the events that decide each day's sessions, as known at its end."""
    events = one_per_event(valid_events(swipes).select("event_id", "badge_id", "event_time", "event_type", "ingested_at"))
    events = events.select("badge_id", event_key().alias("key"), F.to_date("event_time").alias("day"),
                           F.to_date("ingested_at").alias("arrived")).where(F.col("arrived") <= F.lit(end))
    own = events.where((F.col("arrived") <= F.col("day")) & F.col("day").between(F.lit(start), F.lit(end))) \
        .select("badge_id", F.col("day").alias("date_id"), "key")

    # Readers whose clock runs ahead log events of days to come.
    first, last = F.greatest("arrived", F.lit(start)), F.least(F.date_sub("day", 1), F.lit(end))
    after = (events.where(first <= last).select("badge_id", F.explode(F.sequence(first, last)).alias("date_id"), "key")
             .groupBy("badge_id", "date_id").agg(F.min("key").alias("key")))

    # An event can be a later day's last one before from the day after it, or from its arrival.
    since = F.greatest(F.date_add("day", 1), "arrived", F.lit(start)).alias("date_id")
    past = events.select("badge_id", since, "key", F.lit(False).alias("needed")).where(F.col("date_id") <= F.lit(end))
    needed = own.select("badge_id", "date_id").unionByName(after.select("badge_id", "date_id")).select(
        "badge_id", "date_id", F.lit(None).cast(past.schema["key"].dataType).alias("key"), F.lit(True).alias("needed"))
    so_far = Window.partitionBy("badge_id").orderBy("date_id").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = (past.unionByName(needed).groupBy("badge_id", "date_id")
              .agg(F.max("key").alias("key"), F.max("needed").alias("needed"))
              .withColumn("key", F.max("key").over(so_far))  # a row for each day of the range at most
              .where("needed and key is not null").select("badge_id", "date_id", "key"))
    return own.unionByName(after).unionByName(before)


def published_daily_fact(swipes: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Strict daily fact of days ``start``..``end``, each from the swipes that had arrived by its end."""
    of_day = Window.partitionBy("badge_id", "date_id").orderBy("key")
    paired = known_events(swipes, start, end).withColumn("next", F.lead("key").over(of_day))
    pieces = paired.where((F.col("key.event_type") == "IN") & (F.col("next.event_type") == "OUT")).select(
        "badge_id", "date_id", F.greatest("key.event_time", day_start("date_id")).alias("piece_start"),
        F.least("next.event_time", day_start(F.date_add("date_id", 1))).alias("piece_end"))
    pieces = pieces.withColumn("micros", micros_between("piece_start", "piece_end")).where("micros > 0")
    return strict_fact_from_pieces(pieces)
