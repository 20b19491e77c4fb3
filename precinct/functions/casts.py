"""Strict text-to-type conversions used by staging.

Landing files carry text only. Staging converts it with the rules below and
fails the job on any non-NULL value outside the accepted form, rather than
silently turning it into NULL. The same rules drive the violation report, so
a row is quarantined exactly when staging would reject it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted text forms, as full-string regular expressions (ASCII digits only).
# ``\z`` ends the text exactly, so a trailing line break is rejected too.
ISO_DATE_TIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?)?\z"
WHOLE_NUMBER = r"^[+-]?[0-9]+(\.[0-9]+)?\z"
DECIMAL_NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"
BOOLEAN_TEXT = r"(?i)^(true|false)\z"

# Each checked raw column and the form its text must take.
TIMESTAMP_COLUMNS = ["date", "updated_on"]
WHOLE_NUMBER_COLUMNS = ["year", "district", "ward", "community_area", "beat",
                        "x_coordinate", "y_coordinate"]
DOUBLE_COLUMNS = ["latitude", "longitude"]
BOOLEAN_COLUMNS = ["arrest", "domestic"]


def accepted_form(column: str) -> str:
    """The regular expression a non-NULL value of a raw column must match."""
    if column in TIMESTAMP_COLUMNS:
        return ISO_DATE_TIME
    if column in WHOLE_NUMBER_COLUMNS:
        return WHOLE_NUMBER
    if column in DOUBLE_COLUMNS:
        return DECIMAL_NUMBER
    if column in BOOLEAN_COLUMNS:
        return BOOLEAN_TEXT
    raise KeyError(column)


CHECKED_COLUMNS = TIMESTAMP_COLUMNS + WHOLE_NUMBER_COLUMNS + DOUBLE_COLUMNS + BOOLEAN_COLUMNS


def _strict(text: Column, column: str, converted: Column) -> Column:
    return (F.when(text.isNull(), F.lit(None))
            .when(text.rlike(accepted_form(column)), converted)
            .otherwise(F.raise_error(F.concat(
                F.lit(f"cannot convert {column} value '"), text, F.lit("'")))))


def to_timestamp_strict(column: str) -> Column:
    """ISO local date or date-time text to ``timestamp_ntz``."""
    text = F.col(column)
    return _strict(text, column, text.cast("timestamp_ntz")).cast("timestamp_ntz")


def to_whole_number_strict(column: str) -> Column:
    """Signed whole number text to ``bigint``; a fraction rounds half away from zero."""
    text = F.col(column)
    return _strict(text, column, text.cast("decimal(38,0)").cast("bigint")).cast("bigint")


def to_double_strict(column: str) -> Column:
    text = F.col(column)
    return _strict(text, column, text.cast("double")).cast("double")


def to_boolean_strict(column: str) -> Column:
    """``true``/``false`` in any letter case to ``boolean``."""
    text = F.col(column)
    return _strict(text, column, F.lower(text) == F.lit("true")).cast("boolean")


def is_violation(column: str) -> Column:
    """True when a non-NULL raw value would be rejected by staging."""
    text = F.col(column)
    if column in TIMESTAMP_COLUMNS:
        value = text.try_cast("timestamp_ntz")
    elif column in WHOLE_NUMBER_COLUMNS:
        value = text.try_cast("decimal(38,0)").try_cast("bigint")
    elif column in DOUBLE_COLUMNS:
        value = text.try_cast("double")
    else:
        value = text
    return text.isNotNull() & (~text.rlike(accepted_form(column)) | value.isNull())
