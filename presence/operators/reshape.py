"""Row-reshaping operators: repeatable sampling by day type, repeating rows,
and turning session intervals back into swipe events."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from presence.functions.sampling import uniform_draw
from presence.functions.time import day_of_week

DAY_TYPE_RATES = {"weekday": 0.9, "saturday": 0.5, "sunday": 0.0}


def sample_by_day_type(events: DataFrame, rates: dict[str, float] = DAY_TYPE_RATES,
                       key: str = "event_id", time_col: str = "event_time") -> DataFrame:
    """Keep rows whose repeatable draw falls below their weekday's rate.

    The draw depends only on ``key``, so copies of an event are kept or
    dropped together and the sample never changes between runs.
    """
    dow = day_of_week(time_col)
    rate = (F.when(dow == 0, F.lit(rates["sunday"]))
             .when(dow == 6, F.lit(rates["saturday"]))
             .otherwise(F.lit(rates["weekday"])))
    return events.where(uniform_draw(F.col(key)) < rate)


def expand_by_count(df: DataFrame, count: str | Column, out: str = "copy") -> DataFrame:
    """Repeat each row ``count`` times, numbering copies 1..count in ``out``.

    Rows with a count below 1 (or NULL) give no rows.  Generated inside the
    row's task, so no shuffle is added.
    """
    n = F.col(count) if isinstance(count, str) else count
    return df.where(n >= 1).withColumn(out, F.explode(F.sequence(F.lit(1), n.cast("int"))))


def sessions_to_events(sessions: DataFrame) -> DataFrame:
    """Each session interval becomes an IN row and an OUT row (one scan, no shuffle)."""
    pair = F.array(
        F.struct(F.col("event_id").alias("session_id"), "badge_id",
                 F.col("in_time").alias("event_time"), F.lit("IN").alias("event_type")),
        F.struct(F.col("event_id").alias("session_id"), "badge_id",
                 F.col("out_time").alias("event_time"), F.lit("OUT").alias("event_type")))
    return sessions.select(F.inline(pair))
