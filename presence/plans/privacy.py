"""Named attendance tables, and the erasure of one person from all of them."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from presence.operators.facts import strict_daily_fact
from presence.operators.ingest import validate_swipes, validate_text_swipes, with_event_date
from presence.plans.dimensions import load_people_dimensions, usable_feed
from presence.plans.loads import TERM
from presence.session import configure
from presence.sinks.catalog import add_absent, create_table, erase_rows, replace_table_days
from presence.sources.tables import read_table

TABLES = ["events", "rejected_events", "people", "rejected_people", "daily_attendance"]


def badge_digest(badge: Column) -> Column:
    """A hash of a badge without outer spaces and with A-Z in lower case."""
    return F.sha2(F.translate(F.btrim(badge), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), 256)


def store_attendance_tables(spark: SparkSession, data_dir: str, database: str) -> None:
    """Load both reader logs, the people and the daily fact into the named tables of ``database``.

    Loading again adds only what is new.  People who were erased stay out: the
    ``erased`` table has hashes of their badges.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    create_table(spark, f"{database}.erased", spark.createDataFrame([], "badge string, erased_on date").schema, "erased_on")
    erased = spark.table(f"{database}.erased").select("badge")

    def allowed(df: DataFrame) -> DataFrame:
        return df.join(F.broadcast(erased), badge_digest(F.col("badge_id")) == F.col("badge"), "left_anti")

    def store(df: DataFrame, name: str, key: list[str], partition_by: str) -> None:
        create_table(spark, f"{database}.{name}", df.schema, partition_by)
        add_absent(allowed(df), f"{database}.{name}", key)

    main, bad_main = validate_swipes(read_table(spark, data_dir, "badge_swipes"))
    annex, bad_annex = validate_text_swipes(read_table(spark, data_dir, "swipe_exports"))
    columns = ["event_id", "badge_id", "event_time", "event_type"]
    store(with_event_date(main.select(*columns).unionByName(annex.select(*columns))), "events",
          ["event_date", "event_id"], "event_date")
    rejected = [df.select(F.lit(log).alias("log"), "event_id", "badge_id", F.col("event_time").cast("string").alias("event_time"),
                          "event_type", "reason").distinct() for log, df in (("main", bad_main), ("annex", bad_annex))]
    store(rejected[0].unionByName(rejected[1]), "rejected_events", ["log", "event_id"], "log")
    store(load_people_dimensions(spark, data_dir), "people", ["role", "badge_id"], "role")
    _, feed = usable_feed(read_table(spark, data_dir, "roster_feed"))
    store(feed, "rejected_people", ["feed_row_id"], "reason")

    fact = strict_daily_fact(spark.table(f"{database}.events"), *TERM)
    create_table(spark, f"{database}.daily_attendance", fact.schema, "date_id")
    replace_table_days(fact, f"{database}.daily_attendance", *TERM)


def erase_person_records(spark: SparkSession, data_dir: str, badge: str = "TEACHER00001",
                         database: str | None = None) -> DataFrame:
    """Store the attendance tables, erase one person from each of them and count what went.

    Outer spaces and the case of A-Z in ``badge`` don't matter.  Without a
    ``database`` the tables get a new one.
    """
    configure(spark)
    database = database or f"attendance_{uuid.uuid4().hex[:12]}"
    store_attendance_tables(spark, data_dir, database)
    # The hash comes first: a load after a stop must not bring anybody back.
    mark = spark.range(1).select(badge_digest(F.lit(badge)).alias("badge"), F.current_date().alias("erased_on"))
    add_absent(mark, f"{database}.erased", ["badge"])
    mine = badge_digest(F.col("badge_id")) == badge_digest(F.lit(badge))
    counts = []
    for name in TABLES:
        gone = erase_rows(spark, f"{database}.{name}", mine)
        left = spark.table(f"{database}.{name}").count()
        counts.append((name, left + gone, gone, left))
    return spark.createDataFrame(counts, "table_name string, rows_before bigint, rows_erased bigint, rows_left bigint")
