"""Date and time expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Export dates are day-first: one or two digit day and month, four-digit year.
VIEW_DATE_SHAPE = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$"
# Catalogue release dates are ISO calendar days.
RELEASE_DATE_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"

MICROS_PER_DAY = 86_400_000_000


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_view_day(text) -> Column:
    """Day-first ``d/M/yyyy`` text to a DATE; NULL for any other text or an impossible day.

    The shape check rejects surrounding spaces, ISO text, dashes and three-digit parts;
    ``try_to_date`` then rejects days such as 31/02.
    """
    text = _col(text)
    return F.when(text.rlike(VIEW_DATE_SHAPE), F.try_to_date(text, "d/M/yyyy"))


def parse_view_date(text) -> Column:
    """Day-first export date at midnight, as a zone-less timestamp."""
    return parse_view_day(text).cast("timestamp_ntz")


def parse_release_date(text) -> Column:
    """ISO ``YYYY-MM-DD`` release text at midnight; '' and NULL give NULL."""
    text = _col(text)
    return F.when(text.rlike(RELEASE_DATE_SHAPE),
                  F.try_to_date(text, "yyyy-MM-dd")).cast("timestamp_ntz")


def week_start(day) -> Column:
    """Monday on or before the day (a DATE or a zone-less timestamp)."""
    return F.trunc(_col(day).cast("date"), "week")


def month_start(day) -> Column:
    return F.trunc(_col(day).cast("date"), "month")


def utc_day(instant) -> Column:
    """UTC calendar date of an instant, independent of the session time zone."""
    micros = F.unix_micros(_col(instant))
    return F.date_from_unix_date(F.floor(micros / F.lit(MICROS_PER_DAY)).cast("int"))
