"""Column expressions for ten-minute time slots.

The slot ``2016-09-25-15-1`` covers 15:10:00-15:19:59 on that date, and ``15-1`` is its time of day (tod). A slot label
is a prefix of a reading's timestamp string, so functions that extract fields from a label also work on those strings.
Labels sort chronologically.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    date_from_unix_date,
    floor,
    lit,
    lpad,
    minute,
    pmod,
    unix_date,
)

from footfall.functions.columns import ColumnOrName, as_column, ascii_substring

SLOT_MINUTES = 10
SLOT_SECONDS = SLOT_MINUTES * 60
SLOTS_PER_HOUR = 60 // SLOT_MINUTES
SLOTS_PER_DAY = 24 * SLOTS_PER_HOUR


def slot_from_text(timestamp_str: ColumnOrName) -> Column:
    """Extract the slot label from a reading's timestamp string."""
    return ascii_substring(timestamp_str, 1, 15)


def slot_index(ts: ColumnOrName) -> Column:
    """Convert a ``timestamp_ntz`` to a sequential slot index for cheap grouping and arithmetic."""
    # date_format and window would convert through the session time zone and shift times that fall in a DST gap.
    epoch_day = unix_date(as_column(ts).cast("date"))
    return epoch_day * SLOTS_PER_DAY + floor(
        (F.hour(ts) * 60 + minute(ts)) / SLOT_MINUTES
    ).cast("int")


def slot_label_to_index(slot: ColumnOrName) -> Column:
    """Convert a slot label to its :func:`slot_index`."""
    return unix_date(slot_date(slot)) * SLOTS_PER_DAY + (
        slot_minute_of_day(slot) / SLOT_MINUTES
    ).cast("int")


def slot_index_to_label(index: ColumnOrName) -> Column:
    """Convert a :func:`slot_index` to its slot label."""
    date = date_from_unix_date(floor(as_column(index) / SLOTS_PER_DAY).cast("int"))
    hour = floor(pmod(index, lit(SLOTS_PER_DAY)) / SLOTS_PER_HOUR).cast("string")
    return slot_on_date(
        concat(
            lpad(hour, 2, "0"),
            lit("-"),
            pmod(index, lit(SLOTS_PER_HOUR)).cast("string"),
        ),
        date,
    )


def slot_label(ts: ColumnOrName) -> Column:
    """Return the slot label for a ``timestamp_ntz``."""
    return slot_index_to_label(slot_index(ts))


def slot_start(slot: ColumnOrName) -> Column:
    """Return a slot's start time as a ``timestamp_ntz``."""
    time_str = concat(
        ascii_substring(slot, 12, 2), lit(":"), ascii_substring(slot, 15, 1), lit("0")
    )
    return concat(slot_date_string(slot), lit(" "), time_str).try_cast("timestamp_ntz")


def slot_on_date(tod: ColumnOrName, date: ColumnOrName) -> Column:
    """Build a slot label from a time of day and a date."""
    return concat(as_column(date).cast("string"), lit("-"), tod)


def time_of_day(slot: ColumnOrName) -> Column:
    """``15-1`` for ``2016-09-25-15-1``."""
    return ascii_substring(slot, 12, 4)


def slot_date_string(slot: ColumnOrName) -> Column:
    """``2016-09-25`` for ``2016-09-25-15-1``."""
    return ascii_substring(slot, 1, 10)


def date_hour(slot: ColumnOrName) -> Column:
    """``2016-09-25-15`` for ``2016-09-25-15-1``."""
    return ascii_substring(slot, 1, 13)


def slot_date(slot: ColumnOrName) -> Column:
    """Return a slot's date, or null if the date is invalid."""
    return slot_date_string(slot).try_cast("date")


def day_of_month(slot: ColumnOrName) -> Column:
    """25 for ``2016-09-25-15-1``."""
    return ascii_substring(slot, 9, 2).try_cast("int")


def hour_of_day(slot: ColumnOrName) -> Column:
    """15 for ``2016-09-25-15-1``."""
    return ascii_substring(slot, 12, 2).try_cast("int")


def slot_minute_of_day(slot: ColumnOrName) -> Column:
    """The minutes from midnight to the start of a slot: 910 for ``2016-09-25-15-1``."""
    return (
        hour_of_day(slot) * 60
        + ascii_substring(slot, 15, 1).try_cast("int") * SLOT_MINUTES
    )


def minute_digit(timestamp_str: ColumnOrName) -> Column:
    """Extract the character after a timestamp's slot label, which is the minute offset within the slot."""
    return ascii_substring(timestamp_str, 16, 1)


def slot_number(slot: ColumnOrName) -> Column:
    """Day of month, hour and tens of minutes as one integer: 25151 for ``2016-09-25-15-1``."""
    return (
        day_of_month(slot) * 1000
        + hour_of_day(slot) * 10
        + ascii_substring(slot, 15, 1).try_cast("bigint")
    )


def per_minute(total: ColumnOrName) -> Column:
    """Average a slot's total over its ten minutes, regardless of row count."""
    return as_column(total) / SLOT_MINUTES
