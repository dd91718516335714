"""Every runnable job by name, for the command line and the tests."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from presence.streaming import jobs as streaming
from presence.plans import (
    adhoc, analytics, approx, engagement, ingest, loads, privacy, profile, quality, report_bundle, reports, stored_loads, warehouse,
)

Job = Callable[[SparkSession, str], DataFrame]

JOBS: dict[str, Job] = {
    "daily_attendance_strict": loads.daily_attendance_strict,
    "weekly_attendance_imputed": loads.weekly_attendance_imputed,
    "weekly_attendance_imputed_literal": loads.weekly_attendance_imputed_literal,
    "daily_attendance_envelope": loads.daily_attendance_envelope,
    "monthly_attendance_fact": loads.monthly_attendance_fact,
    "attendance_sessions": loads.attendance_sessions,
    "backfill_strict_range": loads.backfill_strict_range,
    "backfill_imputed_range": loads.backfill_imputed_range,
    "late_swipe_reload": loads.late_swipe_reload,
    "late_swipe_impact": loads.late_swipe_impact,
    "monthly_hours_trend": reports.monthly_hours_trend,
    "subject_hours_trend": reports.subject_hours_trend,
    "teacher_hours_trend": reports.teacher_hours_trend,
    "top_teacher_hours_trend": reports.top_teacher_hours_trend,
    "subject_hours_share": reports.subject_hours_share,
    "role_hours_comparison": reports.role_hours_comparison,
    "top_students": reports.top_students,
    "top_students_by_department": reports.top_students_by_department,
    "top_teachers": reports.top_teachers,
    "lowest_students": reports.lowest_students,
    "lowest_teachers": reports.lowest_teachers,
    "top_teachers_in_month": reports.top_teachers_in_month,
    "weekday_hours_pattern": reports.weekday_hours_pattern,
    "top_student_months": reports.top_student_months,
    "top_student_months_in_year": reports.top_student_months_in_year,
    "top_teacher_months_in_year": reports.top_teacher_months_in_year,
    "lowest_teacher_months_in_year": reports.lowest_teacher_months_in_year,
    "table_row_counts": profile.table_row_counts,
    "swipes_by_type": profile.swipes_by_type,
    "swipes_by_role": profile.swipes_by_role,
    "swipes_per_day_first_days": profile.swipes_per_day_first_days,
    "badge_swipe_lookup": profile.badge_swipe_lookup,
    "role_swipe_preview": profile.role_swipe_preview,
    "table_preview": profile.table_preview,
    "teacher_fact_row_count": profile.teacher_fact_row_count,
    "fact_with_dates": profile.fact_with_dates,
    "constraint_violation_counts": quality.constraint_violation_counts,
    "assign_swipe_keys": quality.assign_swipe_keys,
    "dedupe_swipes": quality.dedupe_swipes,
    "unknown_badges": quality.unknown_badges,
    "namesakes": quality.namesakes,
    "roster_conflicts": quality.roster_conflicts,
    "open_sessions_at": quality.open_sessions_at,
    "incomplete_sessions_daily": quality.incomplete_sessions_daily,
    "overlong_sessions": quality.overlong_sessions,
    "visit_length_distribution": quality.visit_length_distribution,
    "roster_coverage": quality.roster_coverage,
    "reversed_swipe_days": quality.reversed_swipe_days,
    "late_arrival_summary": quality.late_arrival_summary,
    "attendance_streaks": analytics.attendance_streaks,
    "hourly_occupancy": analytics.hourly_occupancy,
    "department_daily_headcount": analytics.department_daily_headcount,
    "attendance_policy_comparison": analytics.attendance_policy_comparison,
    "daily_to_monthly_rollup": analytics.daily_to_monthly_rollup,
    "person_attendance_profile": analytics.person_attendance_profile,
    "sample_swipes_by_day_type": analytics.sample_swipes_by_day_type,
    "sessions_to_swipes": analytics.sessions_to_swipes,
    "badge_activity_days": analytics.badge_activity_days,
    "entries_by_hour_of_day": analytics.entries_by_hour_of_day,
    "ingest_badge_swipes": ingest.ingest_badge_swipes,
    "ingest_text_swipes": ingest.ingest_text_swipes,
    "combined_sites_daily_attendance": ingest.combined_sites_daily_attendance,
    "build_attendance_warehouse": warehouse.build_attendance_warehouse,
    "nightly_attendance_loads": loads.nightly_attendance_loads,
    "replay_quarantined_swipes": ingest.replay_quarantined_swipes,
    "absence_spells": analytics.absence_spells,
    "double_site_presence": quality.double_site_presence,
    "warehouse_constraint_counts": quality.warehouse_constraint_counts,
    "adhoc_sql": adhoc.adhoc_sql,
    "final_attendance_report": report_bundle.final_attendance_report,
    "streaming_daily_attendance_strict": streaming.streaming_daily_attendance_strict,
    "streaming_open_sessions": streaming.streaming_open_sessions,
    "streaming_hourly_swipe_counts": streaming.streaming_hourly_swipe_counts,
    "streaming_late_swipe_quarantine": streaming.streaming_late_swipe_quarantine,
    "streaming_overstay_alerts": streaming.streaming_overstay_alerts,
    "approx_daily_unique_badges": approx.approx_daily_unique_badges,
    "approx_session_hours_quantiles": approx.approx_session_hours_quantiles,
    "approx_heavy_badges": approx.approx_heavy_badges,
    "missed_school_days": analytics.missed_school_days,
    "daily_load_from_store": stored_loads.daily_load_from_store,
    "erase_person_records": privacy.erase_person_records,
    "attendance_rates": engagement.attendance_rates,
    "daily_peak_occupancy": engagement.daily_peak_occupancy,
    "attendance_forecast": engagement.attendance_forecast,
    "approx_active_badges": approx.approx_active_badges,
}
