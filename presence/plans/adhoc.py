"""Ad-hoc SQL over the named event, dimension and fact tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from presence.operators.dimensions import dim_calendar, dim_date, people
from presence.operators.facts import envelope_daily_fact, monthly_fact_rows, strict_daily_fact
from presence.plans.dimensions import CALENDAR_RANGE, DIM_DATE_RANGE
from presence.plans.loads import TERM
from presence.schemas import DAILY_FACT_COLUMNS, INPUT_TABLES
from presence.session import configure
from presence.sources.tables import read_table

DEPARTMENT_MONTHS = """
SELECT p.role, p.department, c.year, c.month,
       count(DISTINCT f.badge_id) AS people,
       count(*) AS attended_days,
       round(sum(f.total_hours), 2) AS hours
FROM fact_attendance_daily f
JOIN people p ON p.badge_id = f.badge_id
JOIN dim_calendar c ON c.full_date = f.date_id
GROUP BY p.role, p.department, c.year, c.month
"""


def register_tables(spark: SparkSession, data_dir: str) -> list[str]:
    """Register input tables, dimensions and facts as temporary views.

    Views are lazy: a fact is only computed when a statement reads it.
    Returns the registered names.
    """
    configure(spark)
    views = {name: read_table(spark, data_dir, name) for name in INPUT_TABLES}
    swipes, teachers = views["badge_swipes"], views["teachers"]
    views["people"] = people(views["students"], teachers)
    views["dim_calendar"] = dim_calendar(spark, *CALENDAR_RANGE)
    views["dim_date"] = dim_date(spark, *DIM_DATE_RANGE)
    views["fact_attendance_daily"] = strict_daily_fact(swipes, *TERM).select(*DAILY_FACT_COLUMNS)
    views["fact_attendance_envelope"] = envelope_daily_fact(swipes)
    views["fact_attendance_monthly"] = monthly_fact_rows(swipes, teachers)
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return list(views)


def run_sql(spark: SparkSession, data_dir: str, text: str, args: dict | None = None) -> DataFrame:
    """Run an analyst's SQL text (with optional named parameters) over the tables."""
    register_tables(spark, data_dir)
    return spark.sql(text, args=args) if args else spark.sql(text)


def adhoc_sql(spark: SparkSession, data_dir: str, text: str = DEPARTMENT_MONTHS) -> DataFrame:
    """Ad-hoc SQL; by default strict hours, people and attended days per role,
    department and month."""
    return run_sql(spark, data_dir, text)
