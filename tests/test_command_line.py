"""Loads started from the command line keep one table from run to run."""

import pytest

from presence.__main__ import main
from presence.sinks.tables import read_day_table


def test_two_days_in_two_runs_go_to_one_table(spark, odd, tmp_path):
    table = f"{tmp_path}/daily"
    for day in ("2024-10-15", "2024-10-16"):
        assert main(["daily_attendance_strict", odd, "--ds", day, "--table", table, "--rows", "1"]) == 0
    days = {str(r.date_id) for r in read_day_table(spark, table).select("date_id").distinct().collect()}
    assert days == {"2024-10-15", "2024-10-16"}


def test_options_a_job_lacks_are_refused(odd):
    with pytest.raises(SystemExit):
        main(["swipes_by_type", odd, "--ds", "2024-10-15"])
