"""Helpers for dates and day keys (the yy-mm-dd names of landing partitions)."""

import re
from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import expr, substring

from kindred.functions.numbers import cast_if_matches

DAY_KEY_PATTERN = r"([0-9]{2})-([0-9]{1,2})-([0-9]{1,2})"
SECONDS_PER_DAY = 86_400


def parse_day_key(day_key: str) -> date | None:
    """Parse a day key as a date in 20yy, or return None. Month and day may have one digit."""
    match = re.fullmatch(DAY_KEY_PATTERN, day_key)
    if not match:
        return None
    year, month, day = map(int, match.groups())
    try:
        return date(2000 + year, month, day)
    except ValueError:
        return None


def validate_day_keys(day_keys: list[str]) -> None:
    """Raise ValueError if any key is not a valid date."""
    invalid_keys = [key for key in day_keys if parse_day_key(key) is None]
    if invalid_keys:
        raise ValueError(f"Expected real days written as yy-mm-dd, got {invalid_keys}")


def day_key_to_date(day_key_col: str) -> Column:
    """Parse a day key column as a date, using the same rules as :func:`parse_day_key`."""
    return cast_if_matches(
        f"concat('20', {day_key_col})", rf"\A20{DAY_KEY_PATTERN}\z", "date"
    )


def date_to_day_key(date_col: Column) -> Column:
    """Format a date column as a zero-padded day key."""
    return substring(date_col.cast("string"), -8, 8)


def utc_date(ts_col: str) -> Column:
    """Return the UTC date of a timestamp column, regardless of the session time zone."""
    return expr(
        f"date_from_unix_date(int(floor(unix_seconds({ts_col}) / {SECONDS_PER_DAY})))"
    )


def parse_iso_date(column: str) -> Column:
    """Parse a strict yyyy-mm-dd date. Invalid dates and placeholders (0000-00-00) become null."""
    return cast_if_matches(column, r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z", "date")
