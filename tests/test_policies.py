"""The four attendance definitions on hand-made timelines (cases A-K)."""

import datetime as dt

from pyspark.sql import functions as F

from presence.operators.facts import (
    envelope_daily_fact, imputed_daily_fact, monthly_fact_rows, strict_daily_fact,
)
from tests import cases as C


def test_strict_policy(spark):
    got = strict_daily_fact(C.case_frame(spark), dt.date(2026, 1, 1), dt.date(2026, 2, 28))
    assert C.same(C.as_dict(got.collect()), C.STRICT)


def test_strict_policy_single_days_agree_with_range(spark):
    swipes = C.case_frame(spark)
    whole = C.as_dict(strict_daily_fact(swipes, dt.date(2026, 1, 1), dt.date(2026, 2, 28)).collect())
    for day in [C.d(5), C.d(6), C.d(7), C.d(31), C.d(1, 2)]:
        one = C.as_dict(strict_daily_fact(swipes, day, day).collect())
        assert C.same(one, {k: v for k, v in whole.items() if k[1] == day})


def test_imputed_policy_week(spark):
    got = imputed_daily_fact(C.case_frame(spark), *C.WEEK)
    assert C.same(C.as_dict(got.collect()), C.IMPUTED)


def test_imputed_literal_leaks_negative_hours_for_case_e(spark):
    swipes = C.case_frame(spark, {"E": C.CASES["E"]})
    got = imputed_daily_fact(swipes, *C.WEEK, literal=True).where(F.col("badge_id") == "CASE_E")
    assert C.same(C.as_dict(got.collect()), {("CASE_E", k): v for k, v in C.LITERAL_E.items()})


def test_literal_changes_only_case_e(spark):
    swipes = C.case_frame(spark)
    plain = C.as_dict(imputed_daily_fact(swipes, *C.WEEK).collect())
    literal = C.as_dict(imputed_daily_fact(swipes, *C.WEEK, literal=True).collect())
    assert {k for k in set(plain) | set(literal) if plain.get(k) != literal.get(k)} <= {
        ("CASE_E", C.d(6)), ("CASE_E", C.d(7)), ("CASE_E", C.d(8))}


def test_envelope_policy(spark):
    got = envelope_daily_fact(C.case_frame(spark), calendar=(dt.date(2026, 1, 1), dt.date(2026, 12, 31)))
    assert C.same(C.as_dict(got.collect()), C.ENVELOPE)


def test_envelope_drops_days_outside_calendar(spark):
    assert envelope_daily_fact(C.case_frame(spark)).count() == 0


def test_monthly_policy(spark):
    teachers = spark.createDataFrame([(1, "CASE_A", "Made Up", "Law")],
                                     "teacher_id long, badge_id string, name string, department string")
    rows = monthly_fact_rows(C.case_frame(spark), teachers).collect()
    got = {r.badge_id: (r.total_hours, r.session_count) for r in rows if (r.year, r.month) == (2026, 1)}
    assert got == {k: (float(h), s) for k, (h, s) in C.MONTHLY.items()}
    roles = {r.badge_id: r.person_type for r in rows}
    assert roles["CASE_A"] == "teacher" and roles["CASE_B"] == "student"


def test_monthly_rounds_halves_up(spark):
    # 1.005 hours = 3618 seconds; a double round would give 1.0.
    rows = [(1, "B1", dt.datetime(2026, 1, 5, 9), "IN", None),
            (2, "B1", dt.datetime(2026, 1, 5, 10, 0, 18), "OUT", None)]
    swipes = spark.createDataFrame(rows, C.BADGE_SWIPES)
    teachers = spark.createDataFrame([], "teacher_id long, badge_id string, name string, department string")
    assert monthly_fact_rows(swipes, teachers).first().total_hours == 1.01


def test_copies_and_double_reads(spark):
    rows = C.case_rows({"A": C.CASES["A"]})
    swipes = spark.createDataFrame(rows + rows[:2], C.BADGE_SWIPES)
    got = strict_daily_fact(swipes, C.d(5), C.d(5))
    assert C.same(C.as_dict(got.collect()), {("CASE_A", C.d(5)): C.STRICT[("CASE_A", C.d(5))]})
