"""Physical plans: no nested-loop or cartesian joins and no Python UDFs in the
fact builders; filters and column pruning reach the scan."""

import datetime as dt

import pytest

from presence.operators.facts import envelope_daily_fact, imputed_daily_fact, strict_daily_fact
from presence.plans import reports
from presence.sources.tables import read_table

BAD = ["BroadcastNestedLoopJoin", "CartesianProduct", "BatchEvalPython", "ArrowEvalPython"]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("build", [
    lambda s: strict_daily_fact(s, dt.date(2024, 10, 1), dt.date(2024, 10, 7)),
    lambda s: imputed_daily_fact(s, dt.date(2024, 10, 1), dt.date(2024, 10, 7)),
    lambda s: imputed_daily_fact(s, dt.date(2024, 10, 1), dt.date(2024, 10, 7), literal=True),
    lambda s: envelope_daily_fact(s),
])
def test_fact_plans_have_no_slow_operators(spark, sf001, build):
    plan = _plan(build(read_table(spark, sf001, "badge_swipes")))
    assert not [b for b in BAD if b in plan]


def test_scan_reads_only_needed_columns(spark, sf001):
    plan = _plan(envelope_daily_fact(read_table(spark, sf001, "badge_swipes")))
    assert "ingested_at" not in plan.split("ReadSchema:")[1].split("\n")[0]


def test_badge_filter_reaches_the_scan(spark, sf001):
    from presence.plans.profile import badge_swipe_lookup
    plan = _plan(badge_swipe_lookup(spark, sf001))
    assert "PushedFilters: [IsNotNull(badge_id), EqualTo(badge_id,BADGE000001)]" in plan


def test_report_plan_has_no_slow_operators(spark, sf001):
    plan = _plan(reports.top_students(spark, sf001))
    assert not [b for b in BAD if b in plan]
