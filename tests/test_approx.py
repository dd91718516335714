"""Approximate answers stay within their stated error of the exact ones."""

from pyspark.sql import functions as F
from presence.operators.facts import session_list
from presence.plans.approx import approx_daily_unique_badges, approx_session_hours_quantiles
from presence.sources.tables import read_table


def test_quantile_ranks_within_one_percent(spark, sf001):
    got = {(r.person_type, r.year, r.month): r for r in approx_session_hours_quantiles(spark, sf001).collect()}
    sessions = session_list(read_table(spark, sf001, "badge_swipes"), read_table(spark, sf001, "teachers"))
    pdf = sessions.select("person_type", F.year("in_time").alias("y"), F.month("in_time").alias("m"),
                          "session_hours").toPandas()
    for (role, y, m), grp in pdf.groupby(["person_type", "y", "m"]):
        r = got[(role, y, m)]
        n = len(grp)
        assert r.sessions == n
        for value, q in ((r.p50_hours, 0.5), (r.p90_hours, 0.9)):
            rank = (grp.session_hours <= value).sum()
            # Ranks are whole numbers and tied hours share one rank, so the
            # nearest reachable rank can sit up to one step from q * n.
            assert abs(rank - q * n) <= 0.01 * n + 1
