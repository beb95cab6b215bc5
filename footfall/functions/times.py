"""Strict parsing of the feeds' timestamp strings into ``timestamp_ntz`` values.

A string is *valid* if it matches the format exactly and represents an existing date and time. Anything else parses to
null; nothing is trimmed, inferred or rolled over.
"""

import re
import string
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import timedelta
from itertools import accumulate

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    concat_ws,
    lit,
    octet_length,
    regexp_replace,
    when,
)

from footfall.functions.columns import ColumnOrName, as_column, ascii_substring
from footfall.functions.slots import slot_date_string, minute_digit, slot_date

# Timestamp formats for each feed. Flight times are eight hours behind airport local time.
FLIGHT_TIME_FORMAT = "yyyy/M/d H:m:s"
FLIGHT_SHIFT_HOURS = 8
CHECK_TIME_FORMATS = (
    "yyyy-M-d H:m:s",
    "yyyy-M-d H:m",
    "yyyy/M/d H:m:s",
    "yyyy/M/d H:m",
)
REQUEST_TIME_FORMAT = "yyyyMMddHHmmss"

_YEAR_PATTERN = r"(?!0000)\d{4}"
_SLOT_PATTERN = rf"\A{_YEAR_PATTERN}-\d\d-\d\d-(?:[01]\d|2[0-3])-[0-5]"
_FIELD_PATTERN = re.compile("(yyyy|MM?|dd?|HH?|mm?|ss?)")
_DIGITS_BY_FIELD_WIDTH = {1: r"\d\d?", 2: r"\d\d", 4: _YEAR_PATTERN}
_CASTABLE_FORMAT = re.compile("yyyy-MM?-dd? HH?:mm?(:ss?)?")


@dataclass(frozen=True)
class FeedTimes:
    """Timestamp parsing settings: security check time formats and the offset from flight times to local time."""

    check_formats: Sequence[str] = CHECK_TIME_FORMATS
    flight_shift_hours: int = FLIGHT_SHIFT_HOURS

    def of_check(self, text: ColumnOrName = "security_time") -> Column:
        """Parse a security check time, returning null if no format matches."""
        return parse_time(text, self.check_formats)

    def of_flight(self, text: ColumnOrName = "scheduled_time") -> Column:
        """Parse a departure time into airport local time, returning null if it is invalid."""
        return parse_flight_time(text, self.flight_shift_hours)


def parse_time(text: ColumnOrName, formats: Sequence[str]) -> Column:
    """Parse a string using the first of ``formats`` that yields a valid timestamp, or return null if none does.

    A format has the fields ``yyyy``, ``M`` and ``d``, optionally ``H``, ``m`` and ``s``, and literal characters.
    A single letter matches one or two digits and a doubled letter matches exactly two.
    """
    if isinstance(formats, str) or not formats:
        raise ValueError("formats must be a non-empty list of time formats")
    return coalesce(
        *(_parse_format(as_column(text), time_format) for time_format in formats)
    )


def _parse_format(text: Column, time_format: str) -> Column:
    # Avoid try_to_timestamp: it accepts padded fields of any length and parses in the session time zone.
    parts = _FIELD_PATTERN.split(time_format)
    fields = [field[0] for field in parts[1::2]]
    if len(set(fields)) != len(fields) or not set("yMd") <= set(fields):
        raise ValueError(
            f"time format {time_format!r} needs yyyy, M and d, and no field twice"
        )
    format_regex = "".join(
        (
            f"(?<{part[0]}>{_DIGITS_BY_FIELD_WIDTH[len(part)]})"
            if index % 2
            else re.escape(part)
        )
        for index, part in enumerate(parts)
    )
    pattern = rf"\A{format_regex}\z"
    if _CASTABLE_FORMAT.fullmatch(time_format):
        normalized = text
    elif time_format.isascii() and all(len(field) > 1 for field in parts[1::2]):
        normalized = _reformat_fixed_width(text, parts)
    else:
        time_template = ":".join(
            f"${{{field}}}" if field in fields else "0" for field in "Hms"
        )
        normalized = regexp_replace(text, pattern, "${y}-${M}-${d} " + time_template)
    return when(text.rlike(pattern), normalized.try_cast("timestamp_ntz"))


def _reformat_fixed_width(text: Column, parts: Sequence[str]) -> Column:
    """Reformat a fixed-width string as ``yyyy-MM-dd HH:mm:ss``. Slicing is cheaper than a second regex match."""
    starts = list(accumulate(map(len, parts), initial=1))
    field_cols = {
        field[0]: ascii_substring(text, start, len(field))
        for field, start in zip(parts[1::2], starts[1::2])
    }
    date_cols, time_cols = (
        [field_cols.get(field, lit("0")) for field in fields]
        for fields in ("yMd", "Hms")
    )
    return concat_ws(" ", concat_ws("-", *date_cols), concat_ws(":", *time_cols))


def parse_flight_time(
    text: ColumnOrName, shift_hours: int = FLIGHT_SHIFT_HOURS
) -> Column:
    """Parse a departure time and shift it to airport local time."""
    return parse_time(text, [FLIGHT_TIME_FORMAT]) + lit(timedelta(hours=shift_hours))


def parse_reading_time(timestamp_str: ColumnOrName) -> Column:
    """Parse the ``yyyy-MM-dd-HH-mm`` prefix of a reading's timestamp string, ignoring any trailing characters."""
    time_str = concat(
        ascii_substring(timestamp_str, 12, 2),
        lit(":"),
        ascii_substring(timestamp_str, 15, 2),
    )
    parsed_ts = concat(slot_date_string(timestamp_str), lit(" "), time_str).try_cast(
        "timestamp_ntz"
    )
    return when(is_reading_time(timestamp_str), parsed_ts)


def is_reading_time(timestamp_str: ColumnOrName) -> Column:
    """Check whether a timestamp string starts with a valid ``yyyy-MM-dd-HH-mm``. Never returns null."""
    return is_real_slot(timestamp_str) & has_minute_digit(timestamp_str)


def is_real_slot(text: ColumnOrName) -> Column:
    """Check whether a string starts with a valid slot label. Never returns null."""
    return as_column(text).rlike(_SLOT_PATTERN) & slot_date(text).isNotNull()


def has_minute_digit(timestamp_str: ColumnOrName) -> Column:
    """Check whether a digit follows the slot label, the only timestamp check that label validation does not cover."""
    return (octet_length(timestamp_str) >= 16) & lit(string.digits).contains(
        minute_digit(timestamp_str)
    )


def seconds_between(start_ts: ColumnOrName, end_ts: ColumnOrName) -> Column:
    """Return the whole seconds elapsed between two ``timestamp_ntz`` values."""
    return (as_column(end_ts) - as_column(start_ts)).cast("bigint")
