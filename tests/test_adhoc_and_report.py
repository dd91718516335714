"""Ad-hoc SQL and the bundled report."""

import datetime as dt

from pyspark.sql import functions as F

from presence.plans import reports
from presence.plans.adhoc import adhoc_sql, run_sql
from presence.plans.report_bundle import attendance_report, final_attendance_report
from tests.compare import assert_matches_sql

STATEMENT = """
SELECT s.department, count(*) AS swipes, count(DISTINCT b.badge_id) AS badges
FROM badge_swipes b JOIN students s ON s.badge_id = b.badge_id
WHERE b.event_type = 'IN'
GROUP BY s.department
"""


def test_run_sql_matches_duckdb(spark, odd, duck_odd):
    assert_matches_sql(run_sql(spark, odd, STATEMENT), duck_odd, STATEMENT)


def test_run_sql_with_parameters(spark, odd, duck_odd):
    got = run_sql(spark, odd, "SELECT count(*) AS n FROM badge_swipes WHERE badge_id = :b",
                  args={"b": "VISITOR0001"}).first().n
    want = duck_odd.execute("SELECT count(*) FROM badge_swipes WHERE badge_id = 'VISITOR0001'").fetchone()[0]
    assert got == want


def test_default_adhoc_statement_reads_the_facts(spark, odd):
    df = adhoc_sql(spark, odd)
    assert df.columns == ["role", "department", "year", "month", "people", "attended_days", "hours"]
    assert df.where(F.col("people") <= 0).count() == 0


def test_report_sections_equal_their_reports(spark, odd):
    report = final_attendance_report(spark, odd).cache()
    sections = {r.section for r in report.select("section").distinct().collect()}
    assert sections == {"monthly_trend", "subject_share", "role_comparison", "top_students",
                        "top_teachers", "lowest_students", "weekday_pattern", "subject_trend",
                        "top_teacher_trend"}
    trend = {(r.label, round(r.hours, 6)) for r in report.where(F.col("section") == "monthly_trend").collect()
             if r.hours is not None}
    want = {(r.month_label, round(r.hours, 6)) for r in reports.monthly_hours_trend(spark, odd).collect()
            if r.hours is not None}
    assert trend == want
    top = [r.label for r in report.where(F.col("section") == "top_students").orderBy("position").collect()]
    assert top == [r.student_name for r in reports.top_students(spark, odd).collect()]
    notes = report.where(F.col("note").isNotNull()).groupBy("section").agg(
        F.count(F.lit(1)).alias("n"), F.max("position").alias("p")).collect()
    assert all(r.n == 1 and r.p == 1 for r in notes)


def test_trend_sections_on_hand_worked_rows(spark):
    """Made-up people: six teachers, of whom the one with the fewest hours has no trend."""
    hour = 3_600_000_000
    fact = spark.createDataFrame(
        [(f"T{i}", dt.date(2024, 9, 2), (i + 1) * hour) for i in range(6)] + [("T5", dt.date(2024, 10, 1), 9 * hour)],
        "badge_id string, date_id date, total_micros long")
    teachers = spark.createDataFrame([(f"T{i}", f"N{i}", "Law" if i < 4 else "Arts") for i in range(6)],
                                     "badge_id string, name string, department string")
    rows = attendance_report(fact, teachers.limit(0), teachers).collect()
    trend = lambda section: [(r.label, r.hours) for r in sorted(rows, key=lambda r: r.position) if r.section == section]
    assert trend("subject_trend") == [("2024-9 / Arts", 11.0), ("2024-9 / Law", 10.0), ("2024-10 / Arts", 9.0)]
    assert trend("top_teacher_trend") == [("2024-10 / N5", 9.0), ("2024-9 / N5", 6.0), ("2024-9 / N4", 5.0),
                                          ("2024-9 / N3", 4.0), ("2024-9 / N2", 3.0), ("2024-9 / N1", 2.0)]
