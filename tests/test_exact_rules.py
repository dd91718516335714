"""Rules that only rare input shows, each with a hand-worked result."""

import datetime as dt
import os
import shutil
import tempfile

import pytest

from presence.functions.time import round_hours_half_up
from presence.operators.facts import strict_daily_fact
from presence.operators.reports import share_by_group
from presence.plans.loads import late_swipe_impact
from presence.plans.quality import roster_coverage, visit_length_distribution
from presence.schemas import INPUT_TABLES
from presence.sinks.tables import read_day_table
from presence.streaming import jobs
from tests import cases as C


def test_hours_round_half_up_to_the_microsecond(spark):
    micros = [3_618_000_000, 3_617_999_999, 3_617_999_983, 0, 18_000_000]
    got = spark.createDataFrame([(m,) for m in micros], "m long").select(round_hours_half_up("m")).collect()
    assert [r[0] for r in got] == [1.01, 1.0, 1.0, 0.0, 0.01]


def test_shares_of_no_hours_are_null(spark):
    fact = spark.createDataFrame([("T1", dt.date(2024, 9, 2), 0)], "badge_id string, date_id date, total_micros long")
    roster = spark.createDataFrame([("T1", "Law")], "badge_id string, department string")
    assert [tuple(r) for r in share_by_group(fact, roster, "department", "subject").collect()] == [("Law", 0.0, None)]


@pytest.fixture(scope="module")
def small(spark):
    """A made-up term: a rostered student, a teacher and a visitor."""
    t = lambda d, h, m=0: dt.datetime(2024, 10, d, h, m)
    visits = [("BADGE000001", t(1, 8), t(1, 8, 59)), ("BADGE000001", t(1, 9), t(1, 13)), ("VISITOR", t(1, 0), t(2, 0)),
              ("VISITOR", t(3, 0), t(4, 0, 1)), ("TEACHER00001", t(1, 8), t(1, 16))]
    rows = [(2 * i + k, b, at, kind, at) for i, (b, a, z) in enumerate(visits) for k, (at, kind) in enumerate(((a, "IN"), (z, "OUT")))]
    rows += [rows[0], (90, None, t(1, 7), "IN", t(1, 7)), (91, "BADGE000001", t(9, 7), None, t(9, 7))]
    folder = tempfile.mkdtemp(prefix="presence-small-")
    people = {"students": [(1, "BADGE000001", "A", "Law", "1")], "teachers": [(1, "TEACHER00001", "B", "Law")]}
    for name, data in {"badge_swipes": rows, **people}.items():
        spark.createDataFrame(data, INPUT_TABLES[name]).write.parquet(f"{folder}/{name}.parquet")
    return folder


def test_visit_lengths(spark, small):
    got = {(r.person_type, r.length_band): (r.sessions, r.share) for r in visit_length_distribution(spark, small).collect()}
    assert got == {("student", "under 1 h"): (1, 0.25), ("student", "4-8 h"): (1, 0.25), ("student", "8-24 h"): (1, 0.25),
                   ("student", "over 24 h"): (1, 0.25), ("teacher", "8-24 h"): (1, 1.0)}


def test_roster_coverage(spark, small):
    got = {r.day.day: r for r in roster_coverage(spark, small).collect()}
    first = got[1]
    assert (first.swipes, first.rostered_swipes) == (8, 6) and first.swipe_share == 0.75
    assert first.hours == pytest.approx(24 + 8 + 4 + 59 / 60) and first.rostered_hours == pytest.approx(12 + 59 / 60)
    assert (got[3].rostered_hours, got[3].hours_share) == (0.0, 0.0)
    assert (got[9].hours, got[9].hours_share, got[9].swipe_share) == (0.0, None, 1.0)


def test_late_exit_changes_its_day_only(spark, tmp_path):
    """Made-up card: its exit of the second day arrives after the cut-off."""
    t = lambda d, h: dt.datetime(2024, 10, d, h)
    rows = [(1, "B", t(1, 8), "IN", t(1, 8)), (2, "B", t(1, 10), "OUT", t(1, 10)), (3, "B", t(2, 8), "IN", t(2, 8)),
            (4, "B", t(2, 11), "OUT", t(20, 0)), (4, "B", t(2, 11), "OUT", t(20, 0))]
    spark.createDataFrame(rows, INPUT_TABLES["badge_swipes"]).write.parquet(f"{tmp_path}/badge_swipes.parquet")
    got = late_swipe_impact(spark, str(tmp_path), t(10, 0)).collect()
    assert [tuple(r) for r in got] == [("B", dt.date(2024, 10, 2), None, 3.0, None, 1)]


def test_strict_stream_survives_a_stop_in_the_summary(spark, monkeypatch):
    rows = C.case_rows()
    exits = [i for i, r in enumerate(rows) if r[3] == "OUT"]
    batches = [spark.createDataFrame([r for i, r in enumerate(rows) if (i in exits) == late], C.BADGE_SWIPES)
               for late in (False, True)]
    base = tempfile.mkdtemp(prefix="presence-stop-")
    start, end = dt.date(2026, 1, 1), dt.date(2026, 2, 28)
    write = jobs.strict_fact_batch_writer(f"{base}/events", f"{base}/fact", start, end, f"{base}/summary")
    write(batches[0], 0)

    def stop(*args):
        raise KeyboardInterrupt

    with monkeypatch.context() as patch:
        patch.setattr(jobs, "merge_day_summaries", stop)
        with pytest.raises(KeyboardInterrupt):
            write(batches[1], 1)
    # Overwriting removes the old files before the new ones are in place.
    shutil.rmtree(os.path.join(base, "summary", "batch_id=1"))
    write(batches[1], 1)
    got = read_day_table(spark, f"{base}/fact")
    assert C.same(C.as_dict(got.collect()), C.as_dict(strict_daily_fact(C.case_frame(spark), start, end).collect()))


def test_stream_without_swipes_in_range_gives_no_rows(spark, small):
    got = jobs.stream_strict_fact(spark, f"{small}/badge_swipes.parquet", dt.date(2020, 1, 1), dt.date(2020, 1, 2))
    assert got.count() == 0 and "total_hours" in got.columns
