"""Streaming jobs: stopping between files and restarting gives the batch result."""

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from presence.operators.facts import strict_daily_fact
from presence.streaming.jobs import stream_hourly_counts, stream_open_sessions, stream_strict_fact
from tests import cases as C


def _write_parts(spark, rows, parts):
    """Write rows into numbered Parquet files of a fresh folder, one per part."""
    folder = tempfile.mkdtemp(prefix="presence-stream-src-")
    for i, chunk in enumerate(parts):
        spark.createDataFrame([rows[j] for j in chunk], C.BADGE_SWIPES).coalesce(1) \
            .write.parquet(os.path.join(folder, f"part-{i}"))
    return folder


def _staged(spark, folder, parts, n):
    """A source folder holding the first ``n`` parts (files land over time)."""
    for i in range(n):
        src = os.path.join(folder, f"part-{i}")
        dst = os.path.join(folder + "-live", f"part-{i}")
        if not os.path.exists(dst):
            os.makedirs(os.path.dirname(dst), exist_ok=True)
            spark.read.parquet(src).coalesce(1).write.parquet(dst)
    return folder + "-live"


def test_strict_stream_with_late_rows_and_restart(spark):
    rows = C.case_rows()
    # The exits of B, E and H arrive in a later file; copies of A arrive twice.
    late = [i for i, r in enumerate(rows) if r[1] in ("CASE_B", "CASE_E", "CASE_H") and r[3] == "OUT"]
    first = [i for i in range(len(rows)) if i not in late]
    copies = [i for i, r in enumerate(rows) if r[1] == "CASE_A"]
    parts = [first, late + copies]
    folder = _write_parts(spark, rows, parts)
    base = tempfile.mkdtemp(prefix="presence-stream-")
    start, end = dt.date(2026, 1, 1), dt.date(2026, 2, 28)
    stream_strict_fact(spark, _staged(spark, folder, parts, 1) + "/*", start, end, base=base)
    got = stream_strict_fact(spark, _staged(spark, folder, parts, 2) + "/*", start, end, base=base)
    want = strict_daily_fact(C.case_frame(spark), start, end)
    assert C.same(C.as_dict(got.collect()), C.as_dict(want.collect()))
    assert C.same(C.as_dict(got.collect()), C.STRICT)


def test_open_sessions_and_hourly_counts_after_restart(spark):
    rows = C.case_rows()
    parts = [list(range(0, len(rows), 2)), list(range(1, len(rows), 2))]
    folder = _write_parts(spark, rows, parts)
    base_o, base_h = tempfile.mkdtemp(prefix="presence-open-"), tempfile.mkdtemp(prefix="presence-hour-")
    for n in (1, 2):
        src = _staged(spark, folder, parts, n) + "/*"
        inside = stream_open_sessions(spark, src, base=base_o)
        counts = stream_hourly_counts(spark, src, base=base_h)
    assert sorted(r.badge_id for r in inside.collect()) == ["CASE_C", "CASE_G"]
    total = counts.agg(F.sum("ins"), F.sum("outs"), F.sum("others")).first()
    assert tuple(total) == (14, 10, 1)
