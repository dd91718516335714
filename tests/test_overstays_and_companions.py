"""Alerts for people who stay too long, and badges that enter together; all swipes are made up for the tests."""

import datetime as dt
import random
from presence.schemas import BADGE_SWIPES
from presence.streaming.jobs import stream_overstay_alerts
from tests import cases as C


def _swipes(seed: int, n: int) -> list[tuple]:
    """Swipes on full hours, so that deadlines, arrivals and swipes often fall on one moment."""
    rng, start = random.Random(seed), C.t(5, 0)
    rows = []
    for i in range(n):
        at = start + dt.timedelta(hours=rng.randrange(90))
        arrives = at + dt.timedelta(hours=rng.choice([0, 0, 0, 1, 11, 12, 13, 40]))
        rows.append((i, rng.choice("abcdef"), at, rng.choice(["IN", "IN", "OUT", None]), arrives))
    return rows


def _expected_alerts(rows: list[tuple]) -> set[tuple]:
    latest, found = max(r[4] for r in rows), set()
    for i, badge, at, kind, arrived in rows:
        due = at + dt.timedelta(hours=12)
        answered = any(b == badge and (t, j) > (at, i) and t <= due and a <= due for j, b, t, _, a in rows)
        if kind == "IN" and arrived <= due <= latest and not answered:
            found.add((i, badge, at, due))
    return found


def test_alerts_are_the_same_after_stops_at_any_moment(spark, tmp_path):
    rows = sorted(_swipes(1, 90), key=lambda r: r[4])
    source, cuts = tmp_path / "swipes", [0, 17, 18, 50, 90]
    for since, until in zip(cuts, cuts[1:]):
        new = rows[since:until] + rows[max(0, since - 30):since:3]  # some are delivered again
        spark.createDataFrame(new, BADGE_SWIPES).coalesce(1).write.mode("append").parquet(str(source))
        got = [tuple(r) for r in stream_overstay_alerts(spark, str(source), base=str(tmp_path / "alerts")).collect()]
        assert len(got) == len(set(got))
        assert set(got) == _expected_alerts(rows[:until])
    assert got


def test_only_swipes_still_waiting_are_kept(spark, tmp_path):
    rows = [(i, "a", C.t(5, 0) + dt.timedelta(days=i), "IN", C.t(5, 0) + dt.timedelta(days=i)) for i in range(6)]
    for row in rows:
        spark.createDataFrame([row], BADGE_SWIPES).coalesce(1).write.mode("append").parquet(str(tmp_path / "swipes"))
        alerts = stream_overstay_alerts(spark, str(tmp_path / "swipes"), base=str(tmp_path / "alerts"))
    assert sorted(r.event_id for r in alerts.collect()) == [0, 1, 2, 3, 4]
    kept = spark.read.parquet(str(tmp_path / "alerts" / "waiting" / "1")).where("badge_id IS NOT NULL")
    assert [r.event_id for r in kept.collect()] == [5]
