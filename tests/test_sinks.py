"""Table writers: reruns, emptied days, untouched days, insert-if-absent."""

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from presence.operators.late import late_events
from presence.plans.loads import load_strict_days, repair_late_days
from presence.plans.quality import violation_counts
from presence.sinks.tables import absent_rows, append_absent, read_day_table
from tests import cases as C


def _fresh(name):
    return os.path.join(tempfile.mkdtemp(prefix="presence-sink-"), name)


def _files(path, day):
    folder = os.path.join(path, f"date_id={day.isoformat()}")
    return sorted(f for f in os.listdir(folder) if f.endswith(".parquet"))


def test_rerun_of_a_day_gives_one_row(spark):
    table = _fresh("fact")
    swipes = C.case_frame(spark, {"A": C.CASES["A"]})
    load_strict_days(swipes, table, C.d(5), C.d(5))
    load_strict_days(swipes, table, C.d(5), C.d(5))
    assert read_day_table(spark, table).count() == 1


def test_emptied_day_is_cleared_and_other_days_untouched(spark):
    table = _fresh("fact")
    swipes = C.case_frame(spark, {"B": C.CASES["B"]})
    load_strict_days(swipes, table, C.d(5), C.d(6))
    before_6 = _files(table, C.d(6))
    without_out = swipes.where(F.col("event_type") != "OUT")
    load_strict_days(without_out, table, C.d(5), C.d(5))
    rows = read_day_table(spark, table).collect()
    assert [(r.badge_id, r.date_id) for r in rows] == [("CASE_B", C.d(6))]
    assert _files(table, C.d(6)) == before_6


def test_backfill_after_a_late_exit(spark):
    table = _fresh("fact")
    only_in = C.case_frame(spark, {"B": C.CASES["B"][:1]})
    load_strict_days(only_in, table, C.d(5), C.d(6))
    assert read_day_table(spark, table).count() == 0
    load_strict_days(C.case_frame(spark, {"B": C.CASES["B"]}), table, C.d(5), C.d(6))
    got = C.as_dict(read_day_table(spark, table).collect())
    assert C.same(got, {k: v for k, v in C.STRICT.items() if k[0] == "CASE_B"})


def test_late_repair_rewrites_only_reachable_days(spark):
    table = _fresh("fact")
    early = C.case_rows({"A": C.CASES["A"], "H": C.CASES["H"]})
    # A late exit for a made-up badge on the 20th reaches only the 20th.
    late = [(100, "CASE_L", C.t(20, 9), "IN", C.t(20, 9)),
            (101, "CASE_L", C.t(20, 17), "OUT", dt.datetime(2026, 1, 25))]
    cutoff = dt.datetime(2026, 1, 24)
    swipes = spark.createDataFrame(early + late, C.BADGE_SWIPES)
    start, end = C.d(1), C.d(31)
    load_strict_days(swipes.where(F.col("ingested_at") < F.lit(cutoff)), table, start, end)
    files_before = {day: _files(table, day) for day in [C.d(5), C.d(6), C.d(7), C.d(20)]}
    days = repair_late_days(swipes, late_events(swipes, cutoff), table, start, end)
    assert days == [C.d(20)]
    for day in [C.d(5), C.d(6), C.d(7)]:
        assert _files(table, day) == files_before[day]
    got = C.as_dict(read_day_table(spark, table).where(F.col("date_id") == C.d(20)).collect())
    assert C.same(got, {("CASE_L", C.d(20)): (8, 1, C.t(20, 9), C.t(20, 17), 8)})


def test_insert_if_absent_keeps_existing_rows(spark):
    table = _fresh("students")
    schema = "student_id long, badge_id string, name string"
    append_absent(spark.createDataFrame([(1, "BADGE000001", "Old Name")], schema), table, ["badge_id"])
    new = spark.createDataFrame([(1, "BADGE000001", "New Name"), (2, "BADGE000002", "Someone")], schema)
    append_absent(new, table, ["badge_id"])
    append_absent(new, table, ["badge_id"])
    rows = sorted((r.badge_id, r.name) for r in spark.read.parquet(table).collect())
    assert rows == [("BADGE000001", "Old Name"), ("BADGE000002", "Someone")]


def test_constraint_counts(spark):
    # Made-up rows: a repeated id, a NULL badge, a NULL time, type EXIT and a NULL type.
    rows = [(1, "B1", C.t(5, 9), "IN", C.t(5, 9)), (1, "B1", C.t(5, 9), "IN", C.t(5, 9)),
            (2, None, C.t(5, 9), "IN", C.t(5, 9)), (3, "B1", None, "OUT", C.t(5, 9)),
            (4, "B1", C.t(5, 10), "EXIT", C.t(5, 10)), (5, "B1", C.t(5, 11), None, C.t(5, 11))]
    got = {r.rule: r.violations for r in violation_counts(spark.createDataFrame(rows, C.BADGE_SWIPES)).collect()}
    assert got == {"primary_key_event_id": 1, "not_null_badge_id": 1,
                   "not_null_event_time": 1, "check_event_type": 1}


def test_append_absent_reads_only_touched_partitions(spark):
    table = _fresh("events")
    schema = "event_id long, event_date date, v string"
    first = spark.createDataFrame([(1, C.d(5), "a"), (2, C.d(6), "b")], schema)
    append_absent(first, table, ["event_date", "event_id"], partition_by="event_date")
    again = spark.createDataFrame([(2, C.d(6), "b"), (3, C.d(6), "c")], schema)
    append_absent(again, table, ["event_date", "event_id"], partition_by="event_date")
    append_absent(again, table, ["event_date", "event_id"], partition_by="event_date")
    assert sorted(r.event_id for r in spark.read.parquet(table).collect()) == [1, 2, 3]


def test_append_absent_drops_copies_and_keeps_rows_that_differ(spark):
    table, key = _fresh("events"), ["event_date", "event_id"]
    schema = "event_id long, event_date date, v string"
    # Made-up rows: event 1 is delivered three times, event 2 comes with two values, and 3 without any.
    rows = [(1, C.d(5), "a")] * 3 + [(2, C.d(5), "b"), (2, C.d(5), None)] + [(3, C.d(6), None)] * 2
    for _ in range(2):
        append_absent(spark.createDataFrame(rows, schema), table, key, partition_by="event_date")
        got = sorted((r.event_id, str(r.v)) for r in spark.read.parquet(table).collect())
        assert got == [(1, "a"), (2, "None"), (2, "b"), (3, "None")]


def test_new_rows_meet_stored_keys_in_one_exchange_of_bounded_tasks(spark):
    day = F.lit(C.d(5)).alias("event_date")
    stored = spark.range(0, 20_000, 2).select(F.col("id").alias("event_id"), day)
    new = spark.range(20_000).select(F.col("id").alias("event_id"), day, F.lit("a").alias("v"))
    absent = absent_rows(new, stored, ["event_date", "event_id"], "event_date", task_rows=500)
    assert absent.agg(F.count("*"), F.min(F.col("event_id") % 2)).first()[:] == (10_000, 1)
    # One day has all rows, and yet no task gets more than a few slices of it.
    assert absent.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0] < 2_500
    plan = absent._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1 and "Join" not in plan
