"""Named tables, loads from stored days, and jobs without input; all swipes and people are made up for the tests."""

import datetime as dt
import random
import uuid

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from presence.operators.facts import imputed_daily_fact, strict_daily_fact
from presence.plans.privacy import TABLES, erase_person_records, store_attendance_tables
from presence.plans.registry import JOBS
from presence.plans.stored_loads import load_stored_days, store_swipes, stored_days_paired
from presence.schemas import INPUT_TABLES
from presence.sinks.catalog import add_absent, create_table, erase_rows, replace_table_days
from presence.sinks.tables import read_day_table
from tests import cases as C


@pytest.fixture()
def database(spark):
    name = f"tables_{uuid.uuid4().hex[:10]}"
    spark.sql(f"CREATE DATABASE {name}")
    return name


def test_named_table_has_its_true_count_after_a_day_became_empty(spark, database):
    name, fact = f"{database}.fact", strict_daily_fact(C.case_frame(spark, {"H": C.CASES["H"]}), C.d(1), C.d(31))
    create_table(spark, name, fact.schema, "date_id")
    create_table(spark, name, fact.schema, "date_id")
    count = lambda: spark.sql(f"SELECT count(*) FROM {name}").first()[0]
    assert count() == 0
    replace_table_days(fact, name, C.d(1), C.d(31))
    replace_table_days(fact, name, C.d(1), C.d(31))
    assert count() == 3
    replace_table_days(fact.limit(0), name, C.d(6), C.d(6))
    assert count() == 2 and spark.sql(f"SHOW PARTITIONS {name}").count() == 2
    assert erase_rows(spark, name, F.col("badge_id") == "CASE_H") == 2 and count() == 0
    assert erase_rows(spark, name, F.col("badge_id") == "CASE_H") == 0


def test_partition_with_quotes_in_its_name_is_dropped(spark, database):
    name, rows = f"{database}.reasons", spark.createDataFrame([("a", "it's \\ odd"), ("b", "plain")], "badge_id string, reason string")
    create_table(spark, name, rows.schema, "reason")
    add_absent(rows, name, ["badge_id"])
    add_absent(rows, name, ["badge_id"])
    assert erase_rows(spark, name, F.col("badge_id") == "a") == 1
    assert [tuple(r) for r in spark.table(name).collect()] == [("b", "plain")]


def test_rows_that_stay_are_rewritten_without_an_exchange(spark, database, monkeypatch):
    name, rows = f"{database}.visits", spark.createDataFrame(
        [(b, C.d(day)) for b in ("a", "b", "c") for day in (5, 6, 7)], "badge_id string, day date")
    create_table(spark, name, rows.schema, "day")
    add_absent(rows.union(rows), name, ["day", "badge_id"])
    assert spark.table(name).count() == 9
    plans, insert = [], DataFrameWriter.insertInto

    def seen(writer, *args, **kwargs):
        plans.append(writer._df._jdf.queryExecution().executedPlan().toString())
        insert(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "insertInto", seen)
    assert erase_rows(spark, name, F.col("badge_id") == "b") == 3
    assert sorted(r.badge_id for r in spark.table(name).collect()) == ["a"] * 3 + ["c"] * 3
    assert len(plans) == 1 and "Exchange" not in plans[0]


def test_erased_person_stays_out(spark, odd, database):
    kept = {}
    store_attendance_tables(spark, odd, database)
    mine = F.coalesce(F.lower(F.trim("badge_id")) == "teacher00001", F.lit(False))
    for name in TABLES:
        kept[name] = sorted(map(str, spark.table(f"{database}.{name}").where(~mine).collect()))
    first = {r.table_name: r[1:] for r in erase_person_records(spark, odd, " teacher00001", database).collect()}
    assert first["events"][1] > 0 and first["daily_attendance"][1] > 0 and first["people"][1] == 1
    again = {r.table_name: r[1:] for r in erase_person_records(spark, odd, "TEACHER00001", database).collect()}
    for name in TABLES:
        before, gone, left = first[name]
        assert before - gone == left == len(kept[name]) and again[name] == (left, 0, left)
        assert sorted(map(str, spark.table(f"{database}.{name}").collect())) == kept[name]


def test_stored_days_equal_loads_from_all_history(spark, tmp_path):
    rng, base = random.Random(5), f"{tmp_path}/store"
    rows = [(i, f"B{rng.randrange(6)}", C.t(1, 0) + dt.timedelta(hours=rng.randrange(24 * 14)), rng.choice(["IN", "OUT", None]), None)
            for i in range(400)] + [(900, None, C.t(5, 0), "IN", None), (901, "B1", None, "IN", None)]
    swipes = spark.createDataFrame(rows, C.BADGE_SWIPES)
    for part in (swipes.where("event_id % 3 = 0"), swipes.where("event_id % 3 <> 0"), swipes.where("event_id < 50")):
        store_swipes(part, base)  # out of order, and some twice
    for start, end in ((C.d(5), C.d(5)), (C.d(8), C.d(14))):
        for imputed, fact in ((False, strict_daily_fact), (True, imputed_daily_fact)):
            table = f"{tmp_path}/fact-{imputed}-{start}"
            load_stored_days(spark, base, table, start, end, imputed)
            assert C.same(C.as_dict(read_day_table(spark, table).collect()), C.as_dict(fact(swipes, start, end).collect()))
    plan = stored_days_paired(spark, base, C.d(5), C.d(5))._jdf.queryExecution().executedPlan().toString()
    scans = [line for line in plan.split("\n") if "FileScan" in line]
    assert scans and all("event_date" in s and "PartitionFilters: [isnotnull(event_date" in s or "date_id" in s for s in scans)


@pytest.fixture(scope="module")
def empty(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("empty")
    for name, schema in INPUT_TABLES.items():
        spark.createDataFrame([], schema).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


@pytest.mark.parametrize("name", JOBS)
def test_job_takes_empty_tables(spark, empty, name):
    JOBS[name](spark, empty).collect()
