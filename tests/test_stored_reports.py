"""Reports over stored facts equal those over the swipe log."""

import inspect

import pytest

from presence.plans.loads import daily_attendance_envelope, monthly_attendance_fact
from presence.plans.registry import JOBS

REPORTS = [name for name, job in JOBS.items() if "fact" in inspect.signature(job).parameters]


@pytest.fixture(scope="module")
def facts(spark, odd, tmp_path_factory):
    folder = tmp_path_factory.mktemp("facts")
    daily_attendance_envelope(spark, odd, f"{folder}/daily")
    monthly_attendance_fact(spark, odd, f"{folder}/monthly")
    return folder


@pytest.mark.parametrize("name", REPORTS)
def test_report_over_the_stored_fact(spark, odd, facts, name):
    kind = "monthly" if "months" in name else "daily"
    stored = JOBS[name](spark, odd, fact=f"{facts}/{kind}")
    assert "badge_swipes" not in stored._jdf.queryExecution().toString()
    assert sorted(map(str, stored.collect())) == sorted(map(str, JOBS[name](spark, odd).collect()))


def test_every_report_takes_a_stored_fact():
    assert len(REPORTS) >= 17
