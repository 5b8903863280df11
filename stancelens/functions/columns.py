"""Id, label and calendar expressions shared by the operators."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86400

# A decimal number with optional sign, fraction and exponent, with optional
# surrounding white space; group 1 is the number itself.
NUMBER_PATTERN = r"^\s*([+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)?)\s*$"

# Label spellings accepted as valid after trimming surrounding white space.
VALID_LABELS = ("1", "0", "-1", "1.0", "0.0", "-1.0", "+1")


def strip_prefix(c: Column, prefix_len: int = 3, keep: int = 10) -> Column:
    """Drop the type prefix (``t3_``, ``t1_``) and keep the next ``keep`` characters.

    The first ``prefix_len`` characters go whatever they are; a value that
    short gives ''; NULL stays NULL.
    """
    return F.substring(c, prefix_len + 1, keep)


def utc_day(epoch_seconds: Column) -> Column:
    """The UTC calendar date of an epoch-seconds time, whatever the session zone."""
    return F.date_from_unix_date(F.floor(epoch_seconds / F.lit(SECONDS_PER_DAY)).cast("int"))


def local_day(epoch_seconds: Column, zone: str = "UTC") -> Column:
    """The calendar date of an epoch-seconds time in a time zone, daylight
    saving included, whatever the session zone."""
    if zone == "UTC":
        return utc_day(epoch_seconds)
    start = F.lit("1970-01-01").cast("timestamp_ntz")
    utc = start + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), epoch_seconds)
    return F.convert_timezone(F.lit("UTC"), F.lit(zone), utc).cast("date")


def label_number(label: Column) -> Column:
    """A text label read as a number; NULL when it is not a plain number.

    Surrounding white space is ignored and ``+1`` or ``1.0`` are accepted;
    ``x``, ``n/a``, ``1,0`` and '' give NULL and never raise.
    """
    number = F.regexp_extract(label, NUMBER_PATTERN, 1)
    return F.when(number != "", number).try_cast("double")


def binary_label(label: Column, value: float) -> Column:
    """1 when the label reads as exactly ``value``, else 0 (NULL included)."""
    return F.when(label_number(label) == F.lit(value), 1).otherwise(0).cast("int")


def ternary_label(label: Column) -> Column:
    """The label as 1, -1 or 0; anything else (NULL, junk, 0.5) is 0."""
    n = label_number(label)
    return F.when(n == 1.0, 1).when(n == -1.0, -1).otherwise(0).cast("int")


def is_valid_label(label: Column) -> Column:
    """True when the trimmed label is one of the accepted spellings."""
    trimmed = F.regexp_replace(label, r"^\s+|\s+$", "")
    return F.coalesce(trimmed.isin(*VALID_LABELS), F.lit(False))


def code_points(text: Column) -> Column:
    """Length of a string in Unicode code points."""
    return F.length(text)
