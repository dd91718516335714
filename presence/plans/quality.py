"""Data-quality jobs: rule violations, copies, unknown badges, roster drift,
and the swipe patterns that make the attendance policies disagree."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from presence.functions.time import hours_between, micros_between
from presence.operators.events import clean_events, paired_events, valid_events
from presence.operators.ingest import validate_swipes, validate_text_swipes
from presence.operators.facts import envelope_daily_fact, strict_daily_fact
from presence.operators.keys import dense_keys
from presence.plans.loads import TERM
from presence.session import configure
from presence.sources.tables import read_table

ALLOWED_TYPES = ["IN", "OUT"]
OPEN_AT = dt.datetime(2024, 12, 10, 12, 0, 0)


def violation_counts(swipes: DataFrame) -> DataFrame:
    """Rows breaking each rule of the event table; a NULL type passes the check."""
    flags = swipes.agg(
        F.count_if(F.col("badge_id").isNull()).alias("not_null_badge_id"),
        F.count_if(F.col("event_time").isNull()).alias("not_null_event_time"),
        F.count_if(F.col("event_type").isNotNull() & ~F.col("event_type").isin(*ALLOWED_TYPES))
        .alias("check_event_type"))
    repeated = (swipes.groupBy("event_id").agg(F.count(F.lit(1)).alias("n"))
                .agg(F.count_if(F.col("n") > 1).alias("primary_key_event_id")))
    rules = ["primary_key_event_id", "not_null_badge_id", "not_null_event_time", "check_event_type"]
    pk = repeated.select(F.lit(rules[0]).alias("rule"), F.col(rules[0]).cast("long").alias("violations"))
    others = flags.select(F.explode(F.array(*[
        F.struct(F.lit(r).alias("rule"), F.col(r).cast("long").alias("violations")) for r in rules[1:]
    ])).alias("v")).select("v.*")
    return pk.unionByName(others)


def constraint_violation_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule violations of the raw swipe log before it is written, one row per rule."""
    configure(spark)
    return violation_counts(read_table(spark, data_dir, "badge_swipes"))


def assign_swipe_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dense sequence numbers of swipe events in (event_time, event_id) order."""
    configure(spark)
    events = clean_events(read_table(spark, data_dir, "badge_swipes"))
    return dense_keys(events.select("event_id", "event_time"), ["event_time", "event_id"]) \
        .select("event_id", "seq")


def dedupe_swipes(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per real swipe: copies collapse, and double reads (same badge,
    time and type, NULL equal to NULL) keep the smallest event_id."""
    configure(spark)
    swipes = read_table(spark, data_dir, "badge_swipes")
    kept = swipes.groupBy("badge_id", "event_time", "event_type").agg(
        F.min("event_id").alias("event_id"),
        F.min_by("ingested_at", "event_id").alias("ingested_at"))
    return kept.select("event_id", "badge_id", "event_time", "event_type", "ingested_at")


def roster_badges(spark: SparkSession, data_dir: str) -> DataFrame:
    return (read_table(spark, data_dir, "students").select("badge_id")
            .unionByName(read_table(spark, data_dir, "teachers").select("badge_id")).distinct())


def unknown_badges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Swiping badges in neither roster (exact text), with counts and first/last seen."""
    configure(spark)
    events = clean_events(read_table(spark, data_dir, "badge_swipes"))
    per_badge = events.groupBy("badge_id").agg(
        F.count(F.lit(1)).alias("events"), F.min("event_time").alias("first_seen"),
        F.max("event_time").alias("last_seen"))
    return per_badge.join(roster_badges(spark, data_dir), "badge_id", "left_anti")


def namesakes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Names held by two or more distinct badges across both rosters."""
    configure(spark)
    s = read_table(spark, data_dir, "students").select(
        "name", "badge_id", F.lit(1).alias("is_s"), F.lit(0).alias("is_t"))
    t = read_table(spark, data_dir, "teachers").select(
        "name", "badge_id", F.lit(0).alias("is_s"), F.lit(1).alias("is_t"))
    per_badge = s.unionByName(t).groupBy("name", "badge_id").agg(
        F.max("is_s").alias("is_s"), F.max("is_t").alias("is_t"))
    per_name = per_badge.groupBy("name").agg(
        F.count(F.lit(1)).alias("badges"), F.sum("is_s").cast("long").alias("students"),
        F.sum("is_t").cast("long").alias("teachers"))
    return per_name.where(F.col("badges") >= 2)


def roster_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed records whose name or department differs from the stored roster row
    of the same badge (exact text, NULL equal only to NULL)."""
    configure(spark)
    feed = read_table(spark, data_dir, "roster_feed").distinct()
    roster = (read_table(spark, data_dir, "students").select("badge_id", "name", "department")
              .unionByName(read_table(spark, data_dir, "teachers").select("badge_id", "name", "department")))
    r = roster.select("badge_id", F.col("name").alias("roster_name"),
                      F.col("department").alias("roster_department"))
    joined = feed.join(r, "badge_id")
    differs = ~(F.col("name").eqNullSafe(F.col("roster_name"))
                & F.col("department").eqNullSafe(F.col("roster_department")))
    return joined.where(differs).select(
        "feed_row_id", "badge_id", "roster_name", F.col("name").alias("feed_name"),
        "roster_department", F.col("department").alias("feed_department"), "received_at")


def open_sessions_at(spark: SparkSession, data_dir: str, at: dt.datetime = OPEN_AT) -> DataFrame:
    """Badges on site at ``at``: their last swipe so far that day is an entry."""
    configure(spark)
    events = valid_events(read_table(spark, data_dir, "badge_swipes"))
    t = F.lit(at).cast("timestamp_ntz")
    midnight = F.lit(dt.datetime.combine(at.date(), dt.time())).cast("timestamp_ntz")
    last = events.where(F.col("event_time").between(midnight, t)).groupBy("badge_id").agg(
        F.max(F.struct("event_time", "event_id", "event_type")).alias("e"))
    return last.where(F.col("e.event_type") == "IN").select(
        "badge_id", F.col("e.event_id").alias("event_id"), F.col("e.event_time").alias("in_time"))


def incomplete_sessions_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per IN date: entries, entries closed by an OUT, and entries left open."""
    configure(spark)
    paired = paired_events(read_table(spark, data_dir, "badge_swipes"))
    ins = paired.where(F.col("event_type") == "IN")
    closed = F.col("next_type") == "OUT"
    is_open = F.col("next_id").isNull() | (F.col("next_type").isNotNull() & (F.col("next_type") != "OUT"))
    return ins.groupBy(F.to_date("event_time").alias("day")).agg(
        F.count(F.lit(1)).alias("ins"), F.count_if(closed).alias("closed_ins"),
        F.count_if(is_open).alias("open_ins"))


def overlong_sessions(spark: SparkSession, data_dir: str, hours: float = 24.0) -> DataFrame:
    """Completed IN -> OUT sessions longer than ``hours``."""
    configure(spark)
    paired = paired_events(read_table(spark, data_dir, "badge_swipes"))
    sessions = paired.where((F.col("event_type") == "IN") & (F.col("next_type") == "OUT"))
    limit = int(hours * 3_600_000_000)
    return sessions.where(micros_between("event_time", "next_time") > limit).select(
        "event_id", "badge_id", F.col("event_time").alias("in_time"),
        F.col("next_time").alias("out_time"), hours_between("event_time", "next_time").alias("hours"))


def reversed_swipe_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Envelope fact rows with negative hours: last exit before first entry."""
    configure(spark)
    fact = envelope_daily_fact(read_table(spark, data_dir, "badge_swipes"))
    return fact.where(F.col("total_hours") < 0).select(
        "badge_id", "date_id", "first_in_time", "last_out_time", "total_hours")


def late_arrival_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per swipe date: events, events logged 24 hours or more late, and the
    largest delay in hours."""
    configure(spark)
    swipes = read_table(spark, data_dir, "badge_swipes").where(F.col("event_time").isNotNull())
    one = swipes.select("event_id", "event_time", "ingested_at").distinct()
    delay = micros_between("event_time", "ingested_at")
    return one.groupBy(F.to_date("event_time").alias("day")).agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(delay >= 24 * 3_600_000_000).alias("late_events"),
        (F.max(delay) / F.lit(3_600_000_000.0)).alias("max_delay_hours"))


def visit_length_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Completed sessions by length band, role and month of the entry.

    Sessions are counted per badge before the roster join, so a busy card
    reaches it as a few rows.
    """
    configure(spark)
    paired = paired_events(read_table(spark, data_dir, "badge_swipes"))
    sessions = paired.where((F.col("event_type") == "IN") & (F.col("next_type") == "OUT"))
    length, hour = micros_between("event_time", "next_time"), 3_600_000_000
    band = (F.when(length < hour, "under 1 h").when(length < 4 * hour, "1-4 h").when(length < 8 * hour, "4-8 h")
            .when(length <= 24 * hour, "8-24 h").otherwise("over 24 h"))
    by_badge = sessions.groupBy(
        "badge_id", F.year("event_time").cast("int").alias("year"), F.month("event_time").cast("int").alias("month"),
        band.alias("length_band")).agg(F.count(F.lit(1)).alias("sessions"))
    teachers = read_table(spark, data_dir, "teachers").select("badge_id").distinct().withColumn("known", F.lit(True))
    role = F.when(F.col("known"), "teacher").otherwise("student").alias("person_type")
    found = by_badge.join(teachers, "badge_id", "left").groupBy(role, "year", "month", "length_band").agg(
        F.sum("sessions").alias("sessions"))
    month = Window.partitionBy("person_type", "year", "month")  # a row for each band
    return found.withColumn("share", F.col("sessions") / F.sum("sessions").over(month))


def roster_coverage(spark: SparkSession, data_dir: str, start: dt.date = TERM[0], end: dt.date = TERM[1]) -> DataFrame:
    """Per day, how much of all swipes and strict hours belongs to rostered people."""
    configure(spark)
    swipes = read_table(spark, data_dir, "badge_swipes")
    day = F.to_date("event_time").alias("day")
    # Copies are equal in every column, so distinct rows are distinct swipes.
    rows = (swipes.select("event_id", "badge_id", "event_time")
            .where(F.to_date("event_time").between(F.lit(start), F.lit(end))).distinct()
            .groupBy(day, "badge_id").agg(F.count(F.lit(1)).alias("swipes"), F.lit(0.0).alias("hours")))
    hours = strict_daily_fact(swipes, start, end).select(
        F.col("date_id").alias("day"), "badge_id", F.lit(0).cast("bigint").alias("swipes"), F.col("total_hours").alias("hours"))
    roster = (read_table(spark, data_dir, "students").select("badge_id")
              .unionByName(read_table(spark, data_dir, "teachers").select("badge_id")).distinct()
              .withColumn("known", F.lit(True)))
    known = lambda c: F.coalesce(F.sum(F.when(F.col("known"), F.col(c))), F.lit(0))
    found = rows.unionByName(hours).join(roster, "badge_id", "left").groupBy("day").agg(
        F.sum("swipes").alias("swipes"), known("swipes").cast("bigint").alias("rostered_swipes"),
        F.sum("hours").alias("hours"), known("hours").cast("double").alias("rostered_hours"))
    return found.select("day", "swipes", "rostered_swipes", F.try_divide("rostered_swipes", "swipes").alias("swipe_share"),
                        "hours", "rostered_hours", F.try_divide("rostered_hours", "hours").alias("hours_share"))


def double_site_presence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions of one badge in the main building and the annex that overlap.

    Sessions of one log never overlap each other.  So when a session starts, the
    only one that can be open at the other site is the latest that started there.
    It is looked up among the day's sessions and the last one of earlier days.
    """
    configure(spark)
    main, _ = validate_swipes(read_table(spark, data_dir, "badge_swipes"))
    annex, _ = validate_text_swipes(read_table(spark, data_dir, "swipe_exports"))

    def sessions(events: DataFrame, site: str) -> DataFrame:
        found = paired_events(events).where(
            (F.col("event_type") == "IN") & (F.col("next_type") == "OUT") & (F.col("next_time") > F.col("event_time")))
        session = F.struct(F.col("event_time").alias("start"), F.col("next_time").alias("end"), "event_id")
        sites = [session.alias(s) if s == site else F.lit(None).cast(
            "struct<start: timestamp_ntz, end: timestamp_ntz, event_id: bigint>").alias(s) for s in ("main", "annex")]
        return found.select("badge_id", F.to_date("event_time").alias("day"), *sites)

    started = sessions(main, "main").unionByName(sessions(annex, "annex"))
    lasts = started.groupBy("badge_id", "day").agg(F.max("main").alias("main"), F.max("annex").alias("annex"))
    earlier = Window.partitionBy("badge_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)  # a row a day
    carried = lasts.select("badge_id", "day", F.max("main").over(earlier).alias("main"),
                           F.max("annex").over(earlier).alias("annex"), F.lit(True).alias("carried"))
    rows = started.withColumn("carried", F.lit(False)).unionByName(carried)
    # Of two sessions that start together, the annex one comes second and finds the other.
    so_far = Window.partitionBy("badge_id", "day").orderBy(
        F.desc("carried"), F.coalesce("main.start", "annex.start"), F.col("main").isNull()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    both = rows.select("badge_id", "carried", F.last("main", True).over(so_far).alias("main"),
                       F.last("annex", True).over(so_far).alias("annex"),
                       F.coalesce("main.start", "annex.start").alias("start"))
    end = F.least("main.end", "annex.end")
    return both.where(~F.col("carried") & F.col("main").isNotNull() & F.col("annex").isNotNull()
                      & (end > F.col("start"))).select(
        "badge_id", F.col("main.event_id").alias("main_event_id"), F.col("annex.event_id").alias("annex_event_id"),
        F.col("start").alias("overlap_start"), end.alias("overlap_end"), hours_between("start", end).alias("overlap_hours"))


def key_violations(rows: DataFrame, table: str, rule: str, key: list[str], filled: tuple[str, ...] = ()) -> DataFrame:
    """(table_name, rule, violations): keys on more than one row, and rows without a ``filled`` column.

    Keys with a NULL don't count as repeated.
    """
    groups = rows.groupBy(*key).agg(F.count(F.lit(1)).alias("n"))
    repeated = (F.col("n") > 1) & F.forall(F.array(*[F.col(c).isNotNull() for c in key]), lambda known: known)
    missing = {f"not_null_{c}": F.coalesce(F.sum(F.when(F.col(c).isNull(), F.col("n"))), F.lit(0)) for c in filled}
    counts = groups.agg(F.count_if(repeated).alias(rule), *[n.alias(name) for name, n in missing.items()])
    return counts.unpivot([], [rule, *missing], "rule", "violations").select(
        F.lit(table).alias("table_name"), "rule", "violations")


def warehouse_constraint_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule violations of the dimensions, the roster feed and the daily fact before they are written."""
    configure(spark)
    students, teachers, feed = (read_table(spark, data_dir, t) for t in ("students", "teachers", "roster_feed"))
    fact = strict_daily_fact(read_table(spark, data_dir, "badge_swipes"), *TERM)
    badge = ("unique_badge_id", ["badge_id"], ("badge_id",))
    checks = [
        key_violations(students, "students", "primary_key_student_id", ["student_id"]),
        key_violations(students, "students", *badge),
        key_violations(teachers, "teachers", "primary_key_teacher_id", ["teacher_id"]),
        key_violations(teachers, "teachers", *badge),
        key_violations(feed, "roster_feed", *badge),
        key_violations(fact, "fact_attendance_daily", "primary_key_badge_id_date_id", ["badge_id", "date_id"],
                       ("badge_id", "date_id")),
    ]
    return reduce(DataFrame.unionByName, checks)
