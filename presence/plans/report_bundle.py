"""The published attendance report: every chart's table in one long table,
with a line of commentary on each section's leading row."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from presence.operators import reports as R
from presence.plans.reports import envelope_fact
from presence.session import configure
from presence.sources.tables import read_table

REPORT_COLUMNS = ["section", "position", "label", "hours", "share", "note"]


def _section(df: DataFrame, section: str, label: Column, hours: str, order: list[Column],
             share: Column | None = None, lead: str = "") -> DataFrame:
    """Rows of one chart table with their position and a note on the first row.

    Each section is already aggregated to a handful of rows, so numbering
    them in one window partition is cheap.
    """
    pos = F.row_number().over(Window.partitionBy(F.lit(section)).orderBy(*order))
    rows = df.select(F.lit(section).alias("section"), pos.alias("position"),
                     label.cast("string").alias("label"), F.col(hours).cast("double").alias("hours"),
                     (share if share is not None else F.lit(None).cast("double")).alias("share"))
    name = F.coalesce(F.col("label"), F.lit("(none)"))
    note = F.when(F.col("hours").isNull(), F.format_string(f"{lead} %s, without known hours", name)).otherwise(
        F.format_string(f"{lead} %s with %.1f hours", name, F.col("hours")))
    return rows.withColumn("note", F.when(F.col("position") == 1, note))


def attendance_report(fact: DataFrame, students: DataFrame, teachers: DataFrame) -> DataFrame:
    trend = R.monthly_trend(fact)
    subjects = R.roster_trend(fact, teachers, "department", "subject")
    top_trend = R.top_group_trend(R.roster_trend(fact, teachers, "name", "teacher_name"), "teacher_name", 5)
    subject = R.share_by_group(fact, teachers, "department", "subject")
    roles = R.role_comparison(fact, teachers)
    tops = R.ranked_groups(fact, students, [("name", "student_name")], 10)
    top_t = R.ranked_groups(fact, teachers, [("name", "teacher_name"), ("department", "subject")], 10)
    low_s = R.ranked_groups(fact, students, [("name", "student_name"), ("department", "department")], 5,
                            descending=False)
    weekday = R.weekday_pattern(fact)
    parts = [
        _section(trend, "monthly_trend", F.col("month_label"), "hours",
                 [F.desc_nulls_last("hours"), "year", "month"], lead="Busiest month:"),
        _section(subjects, "subject_trend", F.concat_ws(" / ", "month_label", "subject"), "total_hours",
                 [F.desc_nulls_last("total_hours"), "year", "month", F.asc_nulls_first("subject")],
                 lead="Busiest month of a subject:"),
        _section(top_trend, "top_teacher_trend", F.concat_ws(" / ", "month_label", "teacher_name"), "total_hours",
                 [F.desc_nulls_last("total_hours"), "year", "month", "teacher_name"],
                 lead="Busiest month of a top teacher:"),
        _section(subject, "subject_share", F.col("subject"), "total_hours",
                 [F.desc_nulls_last("total_hours"), F.asc_nulls_first("subject")], F.col("share"),
                 lead="Largest subject:"),
        _section(roles, "role_comparison", F.col("person_type"), "total_hours",
                 [F.desc_nulls_last("total_hours"), "person_type"], lead="Most hours:"),
        _section(tops, "top_students", F.col("student_name"), "total_hours",
                 [F.desc_nulls_last("total_hours"), F.asc_nulls_first("student_name")],
                 lead="Top student:"),
        _section(top_t, "top_teachers", F.concat_ws(" / ", "teacher_name", "subject"), "total_hours",
                 [F.desc_nulls_last("total_hours"), F.asc_nulls_first("teacher_name"), F.asc_nulls_first("subject")],
                 lead="Top teacher:"),
        _section(low_s, "lowest_students", F.concat_ws(" / ", "student_name", "department"),
                 "total_hours", [F.asc_nulls_first("total_hours"), F.asc_nulls_first("student_name"),
                                F.asc_nulls_first("department")], lead="Fewest hours:"),
        _section(weekday, "weekday_pattern", F.col("day_name"), "total_hours",
                 [F.desc_nulls_last("total_hours"), "day_of_week"], lead="Busiest weekday:"),
    ]
    return reduce(DataFrame.unionByName, parts).select(*REPORT_COLUMNS)


def final_attendance_report(spark: SparkSession, data_dir: str, fact: str | None = None) -> DataFrame:
    """Trend, share, comparison and ranking tables of the published report."""
    configure(spark)
    return attendance_report(envelope_fact(spark, data_dir, fact), read_table(spark, data_dir, "students"),
                             read_table(spark, data_dir, "teachers")).orderBy("section", "position")
