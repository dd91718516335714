"""Text-time parsing and validation of raw rows."""

import datetime as dt

from pyspark.sql import functions as F

from presence.operators.ingest import validate_swipes, validate_text_swipes
from presence.sources.text_times import parse_text_time
from tests import cases as C

TEXT_TIMES = [
    ("2024-09-01T08:05:00", dt.datetime(2024, 9, 1, 8, 5)),
    ("2024-09-01 08:05:00", dt.datetime(2024, 9, 1, 8, 5)),
    ("2024-09-01 08:05", dt.datetime(2024, 9, 1, 8, 5)),
    ("2024-09-01T08:05:00.123456", dt.datetime(2024, 9, 1, 8, 5, 0, 123456)),
    ("2024-09-01 08:05:00.5", dt.datetime(2024, 9, 1, 8, 5, 0, 500000)),
    ("01/09/2024 08:05", None), ("", None), ("   ", None), ("N/A", None), ("null", None),
    ("2024-02-30 10:00:00", None), ("2024-09-01 24:00:00", None), (" 2024-09-01 08:05:00", None),
    ("2024-09-01 08:05:00 ", None), ("2024-9-01 08:05:00", None), ("2024-09-01 08:05:00.1234567", None),
    ("2024-09-01  08:05:00", None), (None, None),
]


def test_parse_text_time(spark):
    df = spark.createDataFrame([(s,) for s, _ in TEXT_TIMES], "s string")
    got = [r.t for r in df.select(parse_text_time(F.col("s")).alias("t")).collect()]
    assert got == [want for _, want in TEXT_TIMES]


def test_first_broken_rule_order(spark):
    # Made-up rows breaking one or more rules.
    rows = [(1, None, None, "EXIT", C.t(5, 9)), (2, "B1", None, "EXIT", C.t(5, 9)),
            (3, "B1", C.t(5, 9), " IN", C.t(5, 9)), (4, "B1", C.t(5, 9), None, C.t(5, 9)),
            (5, "B1", C.t(5, 9), "OUT", C.t(5, 9))]
    valid, rejected = validate_swipes(spark.createDataFrame(rows, C.BADGE_SWIPES))
    assert sorted(r.event_id for r in valid.collect()) == [4, 5]
    reasons = {r.event_id: r.reason for r in rejected.collect()}
    assert reasons == {1: "badge_id is null", 2: "event_time is null or unparseable",
                       3: "event_type not IN, OUT or NULL"}


def test_text_rows_keep_parsed_time(spark):
    rows = [(1, "B1", "2024-09-01T08:05:00", "IN"), (2, "B1", "N/A", "OUT"), (3, "B1", "2024-09-01 17:00", "in")]
    valid, rejected = validate_text_swipes(
        spark.createDataFrame(rows, "event_id long, badge_id string, event_time string, event_type string"))
    assert [(r.event_id, r.event_time) for r in valid.collect()] == [(1, dt.datetime(2024, 9, 1, 8, 5))]
    assert sorted(r.event_id for r in rejected.collect()) == [2, 3]


def test_visit_across_both_sites_pairs(spark, tmp_path):
    from presence.plans.ingest import combined_sites_daily_attendance
    # Made-up rows: entry at the main building, exit through the annex.
    main = spark.createDataFrame([(1, "BADGE000001", dt.datetime(2024, 10, 1, 9), "IN", dt.datetime(2024, 10, 1, 9))],
                                 C.BADGE_SWIPES)
    annex = spark.createDataFrame([(2, "BADGE000001", "2024-10-01 17:30", "OUT"),
                                   (3, "BADGE000001", "01/10/2024 18:00", "IN")],
                                  "event_id long, badge_id string, event_time string, event_type string")
    main.write.parquet(str(tmp_path / "badge_swipes.parquet"))
    annex.write.parquet(str(tmp_path / "swipe_exports.parquet"))
    rows = combined_sites_daily_attendance(spark, str(tmp_path), dt.date(2024, 10, 1), dt.date(2024, 10, 2),
                                           table=str(tmp_path / "fact")).collect()
    assert [(r.badge_id, r.date_id, r.total_hours, r.total_sessions) for r in rows] == [
        ("BADGE000001", dt.date(2024, 10, 1), 8.5, 1)]
