"""Column expressions shared by the jobs; all are built-in Spark functions."""

from presence.functions.time import (
    MICROS_PER_HOUR, date_key, day_name, day_of_week, day_start, hour_bucket,
    hours_between, is_weekend, micros_between, micros_to_hours, month_label,
    next_midnight, round_hours_half_up,
)
from presence.functions.ids import badge_code, label_by_remainder
from presence.functions.sampling import uniform_draw
