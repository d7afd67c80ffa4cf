"""Date parsing for the raw exports.

Every parser here is a built-in Spark expression, so it stays inside
whole-stage code generation; no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Readings tried in order by ``lenient_date``; the first that gives a
# real calendar day wins.  ISO comes first, then month-first, then
# day-first, then year-first with slashes.
LENIENT_DATE_FORMATS: tuple[str, ...] = ("yyyy-MM-dd", "M/d/yyyy", "d/M/yyyy", "yyyy/M/d")

# An ISO day optionally followed by a time part, which is ignored.
_ISO_WITH_TIME = r"^(\d{4}-\d{2}-\d{2})(?:[ T].*)?$"


def lenient_date(col: Column | str, formats: tuple[str, ...] = LENIENT_DATE_FORMATS) -> Column:
    """Parse text into a date, trying ``formats`` in order.

    Null, empty text, ``NaN`` and anything that is not a real day (such as
    ``2023-02-30`` or ``13/45/2023``) give null instead of an error.  For the
    ISO reading a trailing time (``2023-01-05 10:00:00``) is ignored.
    """
    c = F.col(col) if isinstance(col, str) else col
    text = c
    attempts = []
    for fmt in formats:
        if fmt == "yyyy-MM-dd":
            iso = F.regexp_extract(text, _ISO_WITH_TIME, 1)
            attempts.append(F.try_to_date(F.nullif(iso, F.lit("")), fmt))
        else:
            attempts.append(F.try_to_date(text, fmt))
    return F.coalesce(*attempts)


def day_first_date(col: Column | str) -> Column:
    """Parse a day-first date such as ``03-04-2024``, ``3/4/2024`` or ``03.04.2024``.

    Text that is not a real day raises an error (ANSI mode), so a bad
    export fails loudly instead of silently losing rows.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.to_date(F.translate(c, "/.", "--"), "d-M-yyyy")


def epoch_to_timestamp(col: Column | str) -> Column:
    """Unix seconds to a UTC wall-clock timestamp without time zone.

    Independent of the session time zone; null stays null.
    """
    c = F.col(col) if isinstance(col, str) else col
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return epoch + F.make_dt_interval(secs=c.cast("decimal(18,6)"))


def month_name(col: Column | str) -> Column:
    """Full English month name (January ... December) of a date."""
    c = F.col(col) if isinstance(col, str) else col
    return F.date_format(c, "MMMM")
