"""Properties checked against brute-force versions on generated timelines."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F
from presence.operators.facts import strict_daily_fact
from presence.operators.keys import dense_keys
from presence.operators.late import affected_days, day_summary, strict_fact_of_days
from presence.operators.nightly import published_daily_fact
from presence.plans.analytics import badge_activity_days
from presence.schemas import BADGE_SWIPES

BASE = dt.datetime(2026, 1, 5)
EVENT = st.tuples(
    st.sampled_from(["HOT", "B1", "B2"]),                      # one badge gets most rows
    st.integers(min_value=0, max_value=72 * 60),                # minutes: ties are common
    st.sampled_from(["IN", "IN", "OUT", "OUT", None, "EXIT"]),
)
SETTINGS = settings(max_examples=8, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture, HealthCheck.too_slow])


def _frame(spark, events):
    rows = [(i + 1, b, BASE + dt.timedelta(minutes=m), k, BASE) for i, (b, m, k) in enumerate(events)]
    return spark.createDataFrame(rows, BADGE_SWIPES).select("event_id", "badge_id", "event_time", "event_type")


@SETTINGS
@given(st.lists(EVENT, min_size=1, max_size=60), st.integers(min_value=0, max_value=3))
def test_range_load_equals_full_history(spark, events, offset):
    df = _frame(spark, events).withColumn("ingested_at", F.col("event_time"))
    day = BASE.date() + dt.timedelta(days=offset)
    part = strict_daily_fact(df, day, day)
    whole = strict_daily_fact(df, BASE.date() - dt.timedelta(days=5), BASE.date() + dt.timedelta(days=10))
    assert sorted(part.collect()) == sorted(whole.where(F.col("date_id") == day).collect())


@SETTINGS
@given(st.lists(st.integers(min_value=0, max_value=50), min_size=1, max_size=80))
def test_dense_keys_equal_row_number(spark, minutes):
    rows = [(i, BASE + dt.timedelta(minutes=m)) for i, m in enumerate(minutes)]
    df = spark.createDataFrame(rows, "event_id long, event_time timestamp_ntz").repartition(5)
    got = {r.event_id: r.seq for r in dense_keys(df, ["event_time", "event_id"]).collect()}
    w = Window.orderBy("event_time", "event_id")
    want = {r.event_id: r.s for r in df.select("event_id", F.row_number().over(w).alias("s")).collect()}
    assert got == want


@SETTINGS
@given(st.lists(EVENT, min_size=2, max_size=50), st.data())
def test_affected_days_equal_neighbour_dates(spark, events, data):
    from presence.operators.late import affected_days
    df = _frame(spark, events)
    late = data.draw(st.sets(st.integers(min_value=1, max_value=len(events)), min_size=1))
    late_ids = spark.createDataFrame([(i,) for i in late], "event_id long")
    lo, hi = BASE.date() - dt.timedelta(days=1), BASE.date() + dt.timedelta(days=5)
    got = sorted(r.date_id for r in affected_days(df, late_ids, lo, hi).collect())
    w = Window.partitionBy("badge_id").orderBy("event_time", "event_id")
    rows = df.select("event_id", "event_time", F.lag("event_time").over(w).alias("p"),
                     F.lead("event_time").over(w).alias("n")).collect()
    want = set()
    for r in rows:
        if r.event_id in late:
            a = (r.p or r.event_time).date()
            b = (r.n or r.event_time).date()
            d = max(a, lo)
            while d <= min(b, hi):
                want.add(d)
                d += dt.timedelta(days=1)
    assert got == sorted(want)


@SETTINGS
@given(st.lists(EVENT, min_size=1, max_size=50), st.sets(st.integers(min_value=0, max_value=4), min_size=1))
def test_separate_days_equal_those_of_a_whole_load(spark, events, offsets):
    df = _frame(spark, events).withColumn("ingested_at", F.col("event_time"))
    days = sorted(BASE.date() + dt.timedelta(days=i) for i in offsets)
    known = df.where(F.to_date("event_time").isin(*days))
    got = strict_fact_of_days(known.unionByName(known), day_summary(df), days)
    whole = strict_daily_fact(df, days[0], days[-1])
    assert sorted(got.collect()) == sorted(whole.where(F.col("date_id").isin(*days)).collect())


@SETTINGS
@given(st.lists(EVENT, min_size=1, max_size=50), st.lists(st.integers(min_value=-60, max_value=60), min_size=50, max_size=50))
def test_nightly_facts_equal_a_load_of_the_swipes_known_each_night(spark, events, hours_late):
    late = spark.createDataFrame([(i + 1, h) for i, h in enumerate(hours_late)], "event_id long, hours int")
    df = _frame(spark, events).join(late, "event_id").selectExpr(
        "event_id", "badge_id", "event_time", "event_type", "event_time + make_dt_interval(0, hours) as ingested_at").persist()
    days = [BASE.date() + dt.timedelta(days=i) for i in range(-1, 4)]
    got = published_daily_fact(df, days[0], days[-1]).collect()
    want = [r for d in days for r in strict_daily_fact(
        df.where(F.to_date("ingested_at") <= F.lit(d)), d, d).collect()]
    assert sorted(got) == sorted(want)


def test_late_events_need_no_list_of_ids(spark):
    late = _frame(spark, [("a", 60, "IN"), ("a", 90, "OUT"), ("b", 60 * 30, "IN")])
    others = _frame(spark, [("a", 60 * 50, "OUT"), ("b", 60, "IN"), ("c", 60 * 99, "IN")]).withColumn("event_id", F.col("event_id") + 10)
    first, last = BASE.date(), BASE.date() + dt.timedelta(days=9)
    days = affected_days(late, None, first, last, day_summary(late.unionByName(others))).collect()
    assert sorted(r.date_id for r in days) == [first + dt.timedelta(days=i) for i in range(3)]


def test_daily_activity_exchanges_swipes_once(spark, tmp_path):
    rows = [(1, "a", BASE, "IN", BASE), (1, "a", BASE, "IN", BASE), (2, "a", BASE, "OUT", BASE)]
    spark.createDataFrame(rows, BADGE_SWIPES).write.parquet(f"{tmp_path}/badge_swipes.parquet")
    got = badge_activity_days(spark, str(tmp_path))
    assert [(r.swipes, r.ins, r.outs) for r in got.collect()] == [(2, 1, 1)]
    assert got._jdf.queryExecution().sparkPlan().toString().count("Window") > 0
    assert got._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[-1].count("Exchange hashpartitioning") == 1
