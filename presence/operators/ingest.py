"""Validation of raw swipe rows against the event table's rules."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from presence.sources.text_times import parse_text_time

ALLOWED_TYPES = ["IN", "OUT"]


def _type_ok() -> Column:
    return F.col("event_type").isNull() | F.col("event_type").isin(*ALLOWED_TYPES)


def first_broken_rule(time_ok: Column) -> Column:
    """Reason for rejecting a row: the first rule broken in the order badge_id,
    event_time, event_type; NULL when the row is valid."""
    return (F.when(F.col("badge_id").isNull(), F.lit("badge_id is null"))
             .when(~time_ok, F.lit("event_time is null or unparseable"))
             .when(~_type_ok(), F.lit("event_type not IN, OUT or NULL")))


def split_valid(rows: DataFrame, time_ok: Column) -> tuple[DataFrame, DataFrame]:
    """(valid rows, rejected rows with ``reason``)."""
    tagged = rows.withColumn("reason", first_broken_rule(time_ok))
    return (tagged.where(F.col("reason").isNull()).drop("reason"),
            tagged.where(F.col("reason").isNotNull()))


def validate_swipes(swipes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Valid and rejected rows of the main reader log."""
    return split_valid(swipes, F.col("event_time").isNotNull())


def validate_text_swipes(exports: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Valid rows (with parsed ``event_time``) and rejected rows of a text export."""
    parsed = exports.withColumn("parsed_time", parse_text_time(F.col("event_time")))
    valid, rejected = split_valid(parsed, F.col("parsed_time").isNotNull())
    valid = valid.select("event_id", "badge_id", F.col("parsed_time").alias("event_time"), "event_type")
    return valid, rejected.drop("parsed_time")


def with_event_date(events: DataFrame) -> DataFrame:
    return events.withColumn("event_date", F.to_date("event_time"))


def repaired_type(event_type: Column) -> Column:
    """IN for IN and ENTRY, OUT for OUT and EXIT, in any case and between spaces; others unchanged."""
    return (F.when(event_type.rlike(r"(?i)^ *(in|entry) *\z"), F.lit("IN"))
             .when(event_type.rlike(r"(?i)^ *(out|exit) *\z"), F.lit("OUT"))
             .otherwise(event_type))
