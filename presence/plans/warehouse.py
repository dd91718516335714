"""The whole star schema in one run, from the raw logs and the roster feed."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from presence.operators.facts import strict_daily_fact
from presence.plans.dimensions import build_dim_calendar, load_people_dimensions
from presence.plans.ingest import load_both_logs
from presence.plans.loads import TERM
from presence.schemas import BADGE_SWIPES, DAILY_FACT_COLUMNS
from presence.session import configure, table_location
from presence.sinks.tables import read_day_table, replace_days, stored_table


def build_attendance_warehouse(spark: SparkSession, data_dir: str, start: dt.date = TERM[0], end: dt.date = TERM[1],
                               base: str | None = None) -> DataFrame:
    """Load events, people, calendar and daily fact; returns the fact with its people and dates.

    The tables are kept below ``base``: events (and each log's rejected rows), people,
    dim_calendar and fact_attendance_daily.  Running again leaves them the same.
    """
    configure(spark)
    base = base or table_location(spark, "warehouse")
    load_both_logs(spark, data_dir, base)
    people = load_people_dimensions(spark, data_dir, f"{base}/people")
    calendar = build_dim_calendar(spark, data_dir, table=f"{base}/dim_calendar")
    fact_table = f"{base}/fact_attendance_daily"
    replace_days(strict_daily_fact(stored_table(spark, f"{base}/events", BADGE_SWIPES), start, end), fact_table, start, end)

    fact = read_day_table(spark, fact_table).where(F.col("date_id").between(F.lit(start), F.lit(end)))
    # One person for each badge: students before teachers, then the smallest id.
    holder = people.groupBy("badge_id").agg(F.min(F.struct(
        "role", "person_id", "name", "department", "year_or_sem")).alias("person"))
    dates = calendar.select("full_date", "year", "month", "day_name", "is_weekend")
    return fact.join(holder, "badge_id", "left").join(dates, F.col("date_id") == F.col("full_date"), "left").select(
        "badge_id", "date_id", "person.role", "person.name", "person.department", "person.year_or_sem",
        "year", "month", "day_name", "is_weekend", *DAILY_FACT_COLUMNS[2:])
