"""How well people attend, how many are inside at once, and who is likely to come."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from presence.functions.time import day_start
from presence.operators import dimensions as D
from presence.operators.facts import paired_events_for_range, strict_pieces
from presence.plans.analytics import weekday_attendance
from presence.plans.loads import TERM
from presence.session import configure
from presence.sources.tables import read_table, read_tables

FORECAST = (dt.date(2025, 3, 1), dt.date(2025, 4, 8))


def attendance_rates(spark: SparkSession, data_dir: str, start: dt.date = TERM[0], end: dt.date = TERM[1]) -> DataFrame:
    """Attended share of the school days, by department, role and for everybody, per month and for the range.

    Everybody on a roster counts, also those who never came.
    """
    configure(spark)
    swipes, students, teachers = read_tables(spark, data_dir, "badge_swipes", "students", "teachers")
    first = F.min(F.struct((F.col("role") == "student").alias("student"), "person_id", "role", "department"))
    people = D.people(students, teachers).groupBy("badge_id").agg(first.alias("person")).select(
        "badge_id", F.col("person.role").alias("person_type"), "person.department")
    attended, school_days = weekday_attendance(swipes, people, start, end)

    month = F.struct(F.year("day").alias("year"), F.month("day").alias("month"))
    whole = F.struct(F.lit(None).cast("int").alias("year"), F.lit(None).cast("int").alias("month"))
    by_period = lambda df: df.withColumn("period", F.explode(F.array(month, whole)))
    none = F.lit(0).cast("long")
    periods = (by_period(school_days).groupBy("period").agg(F.count(F.lit(1)).alias("days"))
               .agg(F.collect_list(F.struct("period", "days"))).scalar())  # one entry for each month
    possible = (people.groupBy("person_type", "department").agg(F.count(F.lit(1)).alias("people"))
                .withColumn("p", F.explode(periods))
                .select("person_type", "department", "p.period", "people", (F.col("people") * F.col("p.days")).alias("possible_days"),
                        none.alias("attended_days")))
    came = (by_period(attended.join(F.broadcast(school_days), "day")).groupBy("person_type", "department", "period")
            .agg(F.count(F.lit(1)).alias("attended_days"))
            .select("person_type", "department", "period", none.alias("people"), none.alias("possible_days"), "attended_days"))
    no_name = F.lit(None).cast("string")
    level = lambda name, role, department: F.struct(
        F.lit(name).alias("level"), role.alias("person_type"), department.alias("department"))
    role = F.col("person_type")
    levels = F.array(level("department", role, F.col("department")), level("role", role, no_name), level("all", no_name, no_name))
    sums = possible.unionByName(came).withColumn("group", F.explode(levels)).groupBy("group", "period").agg(
        *(F.sum(c).alias(c) for c in ("people", "possible_days", "attended_days")))
    return sums.select("group.level", "period.year", "period.month", "group.person_type", "group.department", "people",
                       "possible_days", "attended_days", F.try_divide("attended_days", "possible_days").alias("attendance_rate"))


def daily_peak_occupancy(spark: SparkSession, data_dir: str, start: dt.date = TERM[0], end: dt.date = TERM[1]) -> DataFrame:
    """Per day, the most badges inside at one moment and the earliest such moment."""
    configure(spark)
    swipes = read_table(spark, data_dir, "badge_swipes")
    return peak_occupancy(strict_pieces(paired_events_for_range(swipes, start, end), start, end))


def peak_occupancy(pieces: DataFrame) -> DataFrame:
    """(day, peak_people, peak_from) from stays that were split at midnight.

    A running sum over entries and exits gives the number inside.  It runs within each
    hour, starting from what the hours before it add up to, so a day is spread over
    24 tasks.  Who leaves at a moment and who enters at it cancel out first.
    """
    step = lambda at, n: F.struct(F.col(at).alias("at"), F.lit(n).alias("n"))
    steps = pieces.select(F.col("date_id").alias("day"), F.inline(F.array(step("piece_start", 1), step("piece_end", -1))))
    changes = (steps.where(F.col("at") < day_start(F.date_add("day", 1))).groupBy("day", "at").agg(F.sum("n").alias("n"))
               .withColumn("hour", F.hour("at")))
    earlier = Window.partitionBy("day").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    opening = changes.groupBy("day", "hour").agg(F.sum("n").alias("n")).select(
        "day", "hour", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("opening"))
    so_far = Window.partitionBy("day", "hour").orderBy("at")
    inside = changes.withColumn("n", F.sum("n").over(so_far)).join(F.broadcast(opening), ["day", "hour"])  # 24 rows a day
    return (inside.groupBy("day").agg(F.min(F.struct((-F.col("n") - F.col("opening")).alias("people"), "at")).alias("peak"))
            .select("day", (-F.col("peak.people")).alias("peak_people"), F.col("peak.at").alias("peak_from")))


def attendance_forecast(spark: SparkSession, data_dir: str, start: dt.date = FORECAST[0], end: dt.date = FORECAST[1],
                        since: dt.date = TERM[0], prior_days: float = 6.0) -> DataFrame:
    """How likely each rostered person is to come on each day of ``start``..``end``, and whether they came.

    The chance is the share of that weekday's dates since ``since`` on which the person came.
    It is drawn towards what the person's attendance on all days and everybody's on
    that weekday suggest, as if that had been seen on ``prior_days`` dates.
    Only swipes that had arrived before ``start`` count.
    """
    configure(spark)
    swipes, students, teachers = read_tables(spark, data_dir, "badge_swipes", "students", "teachers")
    people = students.select("badge_id").unionByName(teachers.select("badge_id")).distinct()
    day = F.to_date("event_time")
    entries = swipes.where(F.col("event_type") == "IN")
    known = entries.where((F.col("ingested_at") < day_start(F.lit(start))) & day.between(
        F.lit(since), F.lit(start - dt.timedelta(days=1)))).select("badge_id", day.alias("day")).distinct()
    came = entries.where(day.between(F.lit(start), F.lit(end))).select(
        "badge_id", day.alias("day"), F.lit(1).alias("came")).distinct()

    history = [since + dt.timedelta(days=i) for i in range((start - since).days)]
    dates = [max(1, sum(d.weekday() == w for d in history)) for w in range(7)]
    counts = F.array(*(F.count_if(F.weekday("day") == w) for w in range(7)))
    habits = people.join(known, "badge_id", "left").groupBy("badge_id").agg(counts.alias("days"))
    # Everybody's share of each weekday's dates, and of all dates.
    shares = [F.avg(F.col("days")[w]) for w in range(7)]
    usual = habits.agg(F.array(*(share / n for share, n in zip(shares, dates))).alias("usual")).scalar()
    everyone = habits.agg(sum(shares, F.lit(0.0))).scalar()
    coming = habits.withColumn("day", F.explode(F.sequence(F.lit(start), F.lit(end))))
    own = sum((F.col("days")[w] for w in range(7)), F.lit(0))
    weekday = F.weekday("day")
    expected = F.least(F.lit(1.0), F.coalesce(F.try_divide(F.get(usual, weekday) * own, everyone), F.lit(0.0)))
    chance = (F.get("days", weekday) + prior_days * expected) / (F.get(F.array(*map(F.lit, dates)), weekday) + prior_days)
    return coming.join(came, ["badge_id", "day"], "left").select(
        "badge_id", "day", chance.alias("chance"), F.coalesce("came", F.lit(0)).alias("came"))
