"""Calendars and placeholder people."""

import datetime as dt

from pyspark.sql import functions as F

from presence.operators.dimensions import (
    dim_calendar, dim_date, placeholder_students, placeholder_teachers,
)


def test_dim_date(spark):
    rows = {r.date_id: r for r in dim_date(spark, dt.date(2026, 1, 1), dt.date(2027, 12, 31)).collect()}
    assert len(rows) == 730
    assert sum(r.is_weekend for r in rows.values()) == 208
    jan4 = rows[dt.date(2026, 1, 4)]
    assert (jan4.day_of_week, jan4.week_of_year, jan4.is_weekend, jan4.is_holiday) == (0, 1, True, False)
    jan1 = rows[dt.date(2027, 1, 1)]
    assert (jan1.year, jan1.day_of_week, jan1.week_of_year) == (2027, 5, 53)


def test_dim_calendar(spark):
    cal = dim_calendar(spark, dt.date(2024, 1, 1), dt.date(2025, 12, 31))
    assert cal.count() == 731
    assert cal.where(F.col("is_weekend") == 1).count() == 208
    leap = cal.where(F.col("date_id") == 20240229).first()
    assert (leap.full_date, leap.day_name, leap.is_weekend) == (dt.date(2024, 2, 29), "Thursday", 0)


def test_placeholders(spark):
    keys = spark.createDataFrame([(1,), (2000,), (150,)], "n long")
    s = {r.person_id: r for r in placeholder_students(keys).collect()}
    assert (s[1].badge_id, s[1].name, s[1].department, s[1].year_or_sem) == \
        ("BADGE000001", "Student_1", "Business", "2")
    assert (s[2000].badge_id, s[2000].name, s[2000].department, s[2000].year_or_sem) == \
        ("BADGE002000", "Student_2000", "Engineering", "1")
    t = {r.person_id: r for r in placeholder_teachers(keys).collect()}
    assert (t[150].badge_id, t[150].name, t[150].department, t[150].year_or_sem) == \
        ("TEACHER00150", "Teacher_150", "Arts", None)


def test_long_keys_are_not_cut(spark):
    keys = spark.createDataFrame([(1234567,)], "n long")
    assert placeholder_students(keys).first().badge_id == "BADGE1234567"


def test_expand_by_count_and_sessions_to_events(spark):
    from presence.operators.reshape import expand_by_count, sessions_to_events
    df = spark.createDataFrame([("a", 3), ("b", 0), ("c", None)], "k string, n int")
    assert sorted((r.k, r.copy) for r in expand_by_count(df, "n").collect()) == [("a", 1), ("a", 2), ("a", 3)]
    s = spark.createDataFrame([(7, "B1", dt.datetime(2026, 1, 5, 9), dt.datetime(2026, 1, 5, 17))],
                              "event_id long, badge_id string, in_time timestamp_ntz, out_time timestamp_ntz")
    rows = sorted(tuple(r) for r in sessions_to_events(s).collect())
    assert rows == [(7, "B1", dt.datetime(2026, 1, 5, 9), "IN"), (7, "B1", dt.datetime(2026, 1, 5, 17), "OUT")]


def test_register_table_exposes_partitions(spark, tmp_path):
    from presence.sinks.tables import register_table, replace_days
    path = str(tmp_path / "fact")
    df = spark.createDataFrame([("B1", dt.date(2026, 1, 5), 1.0)], "badge_id string, date_id date, h double")
    replace_days(df, path, dt.date(2026, 1, 5), dt.date(2026, 1, 6))
    register_table(spark, "registered_fact_check", path, "badge_id")
    assert spark.sql("SELECT count(*) FROM registered_fact_check").first()[0] == 1
