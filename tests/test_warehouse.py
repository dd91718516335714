"""Jobs that keep several tables: running them again leaves the same rows."""

import datetime as dt
import tempfile

from presence.plans.ingest import replay_quarantined_swipes
from presence.plans.loads import nightly_attendance_loads
from presence.plans.warehouse import build_attendance_warehouse
from presence.session import configure


def test_building_the_warehouse_again_changes_nothing(spark, odd):
    base = tempfile.mkdtemp(prefix="presence-warehouse-")
    tables = ["events", "rejected_main", "rejected_annex", "people/students", "people/feed_quarantine", "dim_calendar"]
    first = build_attendance_warehouse(spark, odd, base=base).toPandas()
    counts = [spark.read.parquet(f"{base}/{t}").count() for t in tables]
    again = build_attendance_warehouse(spark, odd, base=base).toPandas()
    assert counts == [spark.read.parquet(f"{base}/{t}").count() for t in tables]
    order = ["badge_id", "date_id"]
    assert first.sort_values(order, ignore_index=True).equals(again.sort_values(order, ignore_index=True))


def test_replayed_swipes_are_added_once(spark, odd):
    base = tempfile.mkdtemp(prefix="presence-replay-")
    for _ in range(2):
        replayed = replay_quarantined_swipes(spark, odd, base=base)
        events = spark.read.parquet(f"{base}/events")
        repaired = replayed.where("repaired").select("event_id")
        assert repaired.count() == events.join(repaired, "event_id").count() > 0
        assert events.count() == events.select("event_id").distinct().count()
        kept = spark.read.parquet(f"{base}/quarantine")
        assert kept.count() == replayed.where("not repaired").count() == kept.where("reason is not null").count()


def test_nights_loaded_one_by_one_equal_a_range(spark, odd):
    table = tempfile.mkdtemp(prefix="presence-nights-") + "/fact"
    days = [dt.date(2024, 10, d) for d in (1, 2, 3)]
    for day in [*days, days[0]]:
        nightly_attendance_loads(spark, odd, day, day, table)
    one_by_one = spark.read.parquet(table).where("badge_id is not null").select("badge_id", "date_id", "total_hours")
    whole = nightly_attendance_loads(spark, odd, days[0], days[-1]).select("badge_id", "date_id", "total_hours")
    assert sorted(one_by_one.collect()) == sorted(whole.collect())


def test_jobs_keep_what_a_task_reads_small_enough_to_sort(spark):
    session = configure(spark.newSession())
    assert session.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes") == "16m"
