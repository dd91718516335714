"""Occupancy, active badges, forecasts and details valid on a day; all people and swipes are made up for the tests."""

import datetime as dt
import os
import random
from pyspark.sql import functions as F
from presence.plans.approx import approx_active_badges
from presence.plans.engagement import attendance_forecast


def test_active_badges_are_near_the_exact_counts(spark, tmp_path):
    rng, start = random.Random(3), dt.date(2024, 9, 1)
    seen = {day: {rng.randrange(6000) for _ in range(rng.choice([0, 1, 40, 3000]))} for day in range(40)}
    rows = [(i, f"B{b}", dt.datetime(2024, 9, 1, 9) + dt.timedelta(days=day), "IN", None)
            for i, (day, b) in enumerate((day, b) for day, badges in seen.items() for b in badges)]
    spark.createDataFrame(rows, "event_id long, badge_id string, event_time timestamp_ntz, event_type string, ingested_at timestamp_ntz") \
        .write.parquet(f"{tmp_path}/badge_swipes.parquet")
    got = approx_active_badges(spark, str(tmp_path), start, start + dt.timedelta(days=39)).orderBy("day").collect()
    assert len(got) == 40
    for n, row in enumerate(got):
        for found, back in zip(row[1:], (1, 7, 28, 40)):
            exact = len(set().union(*(seen[d] for d in range(max(0, n - back + 1), n + 1))))
            assert abs(found - exact) <= 0.05 * exact


def test_forecast_beats_the_weekday_average(spark, sf001):
    rows = attendance_forecast(spark, sf001).toPandas()
    assert rows.chance.between(0, 1).all() and not rows.duplicated(["badge_id", "day"]).any()
    start, history = dt.date(2025, 3, 1), [dt.date(2024, 9, 1) + dt.timedelta(days=i) for i in range(181)]
    people = rows.badge_id.unique().tolist()
    came = spark.read.parquet(f"{sf001}/badge_swipes.parquet").where("event_type = 'IN'").select(
        "badge_id", F.to_date("event_time").alias("day")).where((F.col("day") < start) & F.col("badge_id").isin(people))
    counts = {r.day: r["count"] for r in came.distinct().groupBy("day").count().collect()}
    usual = [sum(counts.get(d, 0) for d in history if d.weekday() == w) / len(people) / sum(d.weekday() == w for d in history)
             for w in range(7)]
    plain = ((rows.day.map(lambda d: usual[d.weekday()]) - rows.came) ** 2).mean()
    assert ((rows.chance - rows.came) ** 2).mean() < plain
