"""Time columns: epoch milliseconds, timestamps and report formats (UTC)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

REPORT_FORMAT = "yyyy-MM-dd HH:mm:ss"
ISO_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSXXX"


def to_epoch_ms(text: Column, fmt: str = REPORT_FORMAT) -> Column:
    """Date text (read in the session zone, UTC) to epoch milliseconds."""
    return F.unix_millis(F.to_timestamp(text, fmt))


def from_epoch_ms(ms: Column) -> Column:
    """Epoch milliseconds to a timestamp."""
    return F.timestamp_millis(ms)


def from_seconds_micros(seconds: Column, micros: Column) -> Column:
    """Whole seconds plus microseconds (a packet header's time) to a timestamp."""
    return F.timestamp_micros(seconds.cast("long") * 1_000_000 + micros.cast("long"))


def epoch_ms_of(ts: Column) -> Column:
    """A timestamp (or timestamp without zone, read as UTC) to epoch milliseconds."""
    return F.unix_millis(ts.cast("timestamp"))


def report_time(ms: Column, fmt: str = REPORT_FORMAT) -> Column:
    """Epoch milliseconds as report text."""
    return F.date_format(F.timestamp_millis(ms), fmt)


def iso_time(ms: Column) -> Column:
    """Epoch milliseconds as ISO-8601 text."""
    return F.date_format(F.timestamp_millis(ms), ISO_FORMAT)


def whole_seconds_ms(ms: Column) -> Column:
    """Epoch milliseconds cut to whole seconds, still in milliseconds."""
    return (F.floor(ms / 1000) * 1000).cast("long")


def ms_to_minutes(ms: Column) -> Column:
    """A millisecond interval in minutes."""
    return ms / F.lit(60000.0)
