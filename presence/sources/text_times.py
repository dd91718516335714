"""Parse swipe times exported as text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted form: YYYY-MM-DD, 'T' or one space, HH:MM, optional :SS, optional
# fraction of 1 to 6 digits after the seconds.  Nothing before or after, no line break either.
TEXT_TIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,6})?)?\z"


def parse_text_time(text: Column) -> Column:
    """The zoneless timestamp a text time names, or NULL when it is not in the
    accepted form or names no real date and time (e.g. 2024-02-30, 24:00)."""
    shaped = text.rlike(TEXT_TIME_PATTERN)
    return F.when(shaped, F.regexp_replace(text, "T", " ").try_cast("timestamp_ntz"))


def parse_day_first_time(text: Column) -> Column:
    """The zoneless timestamp of a text in the exact form DD/MM/YYYY HH:MM, or NULL."""
    form = r"^([0-9]{2})/([0-9]{2})/([0-9]{4}) ([0-9]{2}:[0-9]{2})\z"
    return F.when(text.rlike(form), F.regexp_replace(text, form, "$3-$2-$1 $4").try_cast("timestamp_ntz"))
