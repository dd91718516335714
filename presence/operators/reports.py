"""Report tables behind the attendance charts and listings.

Reports read a daily fact carrying exact ``total_micros``.  Each one first
aggregates the fact per badge (and period) with a partial aggregate, and only
then joins the small per-badge result to a roster, so a hot badge never
reaches a join as millions of rows.  Sums across people use decimal(38,0)
so they cannot overflow, and hours are derived once at the end.
Rankings break ties by their grouping columns, so they repeat exactly.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from presence.functions.time import MICROS_PER_HOUR, day_name, day_of_week, month_label


def hours_of(micros: str | Column) -> Column:
    c = F.col(micros) if isinstance(micros, str) else micros
    return (c.cast("double") / F.lit(float(MICROS_PER_HOUR)))


def _sum_micros(col: str = "micros") -> Column:
    return F.sum(F.col(col).cast("decimal(38,0)"))


def per_badge(fact: DataFrame, *keys: Column | str) -> DataFrame:
    """Summed micros per badge (and extra keys) of a daily fact; NULL hours skipped."""
    return fact.groupBy("badge_id", *keys).agg(F.sum("total_micros").alias("micros"))


def with_year_month(fact: DataFrame) -> DataFrame:
    return (fact.withColumn("year", F.year("date_id").cast("int"))
                .withColumn("month", F.month("date_id").cast("int")))


def monthly_trend(fact: DataFrame) -> DataFrame:
    """Hours per year and month of the fact's date."""
    agg = (with_year_month(fact).groupBy("year", "month")
           .agg(_sum_micros("total_micros").alias("micros")))
    return agg.select("year", "month", month_label("year", "month").alias("month_label"),
                      hours_of("micros").alias("hours")).orderBy("year", "month")


def roster_trend(fact: DataFrame, roster: DataFrame, group_col: str, out_col: str) -> DataFrame:
    """Hours per month and roster attribute (exact badge join, inner)."""
    by_badge = per_badge(with_year_month(fact), "year", "month")
    joined = by_badge.join(roster.select("badge_id", group_col), "badge_id")
    agg = joined.groupBy("year", "month", F.col(group_col).alias(out_col)).agg(
        _sum_micros().alias("micros"))
    return agg.select("year", "month", month_label("year", "month").alias("month_label"),
                      out_col, hours_of("micros").alias("total_hours"), "micros")


def top_group_trend(trend: DataFrame, group_col: str, n: int) -> DataFrame:
    """Every trend row of the ``n`` groups with the largest overall totals.

    NULL totals count as 0; ties by the group value ascending.  The chosen
    groups are at most ``n`` rows, so they are broadcast for the semi-join.
    """
    totals = trend.groupBy(group_col).agg(
        F.sum(F.coalesce(F.col("micros"), F.lit(0))).alias("_total"))
    top = totals.orderBy(F.desc("_total"), F.asc_nulls_first(group_col)).limit(n).select(group_col)
    return trend.join(F.broadcast(top), trend[group_col].eqNullSafe(top[group_col]), "left_semi")


def share_by_group(fact: DataFrame, roster: DataFrame, group_col: str, out_col: str) -> DataFrame:
    """Hours per roster group and each group's share of all groups' hours.

    Shares are NULL when all groups' hours sum to zero.
    """
    by_badge = per_badge(fact)
    agg = (by_badge.join(roster.select("badge_id", group_col), "badge_id")
           .groupBy(F.col(group_col).alias(out_col)).agg(_sum_micros().alias("micros")))
    # One row per group: the window's single partition holds only the groups.
    grand = F.sum(F.coalesce(F.col("micros"), F.lit(0))).over(Window.partitionBy())
    return agg.select(out_col, hours_of("micros").alias("total_hours"),
                      F.try_divide(F.col("micros").cast("double"), grand.cast("double")).alias("share"))


def role_comparison(fact: DataFrame, teachers: DataFrame) -> DataFrame:
    """Hours of 'Teacher' badges (exact roster match) versus all others as 'Student'."""
    by_badge = per_badge(fact)
    tb = teachers.select("badge_id").distinct().withColumn("_t", F.lit(True))
    labelled = by_badge.join(tb, "badge_id", "left").withColumn(
        "person_type", F.when(F.col("_t"), F.lit("Teacher")).otherwise(F.lit("Student")))
    agg = labelled.groupBy("person_type").agg(_sum_micros().alias("micros"))
    return agg.select("person_type", hours_of("micros").alias("total_hours"))


def ranked_groups(fact: DataFrame, roster: DataFrame, groups: Sequence[tuple[str, str]],
                  k: int, descending: bool = True) -> DataFrame:
    """Top (or bottom) ``k`` roster groups by summed hours.

    ``groups`` pairs roster columns with output names.  Descending puts NULL
    totals last, ascending first; ties by the group columns ascending, NULL
    first.  Only people with fact rows take part (inner join).
    """
    by_badge = per_badge(fact)
    cols = [F.col(src).alias(dst) for src, dst in groups]
    agg = (by_badge.join(roster.select("badge_id", *[s for s, _ in groups]), "badge_id")
           .groupBy(*cols).agg(_sum_micros().alias("micros")))
    primary = F.desc_nulls_last("micros") if descending else F.asc_nulls_first("micros")
    order = [primary] + [F.asc_nulls_first(dst) for _, dst in groups]
    return agg.orderBy(*order).limit(k).select(
        *[dst for _, dst in groups], hours_of("micros").alias("total_hours"))


def weekday_pattern(fact: DataFrame) -> DataFrame:
    """Hours and distinct dates per weekday."""
    per_day = fact.groupBy("date_id").agg(F.sum("total_micros").alias("micros"))
    agg = per_day.groupBy(day_name("date_id").alias("day_name"),
                          day_of_week("date_id").alias("day_of_week")).agg(
        _sum_micros().alias("micros"), F.count(F.lit(1)).alias("days"))
    return agg.select("day_name", "day_of_week", hours_of("micros").alias("total_hours"), "days")


def ranked_months(monthly: DataFrame, k: int, descending: bool = True) -> DataFrame:
    """Top (bottom) ``k`` person-month rows; ties by badge, year, month."""
    primary = F.desc_nulls_last("total_hours") if descending else F.asc_nulls_first("total_hours")
    return monthly.orderBy(primary, "badge_id", "year", "month").limit(k)
