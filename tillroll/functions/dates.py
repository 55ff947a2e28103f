"""Invoice time patterns and timestamp literals.

Times are built with ``try_make_timestamp_ntz`` from extracted fields, so the
result is a zone-less wall time whatever the session time zone is. The
accepted shapes, tried in this order: ``d/M/yyyy H:mm[:ss]``,
``M/d/yyyy H:mm[:ss]`` (swapped when dates are month-first), then
``yyyy-MM-dd HH:mm[:ss]``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# d/M/yyyy H:mm[:ss] or M/d/yyyy H:mm[:ss]
SLASH_TIME = r"^\d{1,2}/\d{1,2}/\d{4} \d{1,2}:\d{2}(:\d{2})?\z"
# yyyy-MM-dd HH:mm[:ss]
ISO_TIME = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}(:\d{2})?\z"
# A slash date at the start of a value: A/B/YYYY
SLASH_DATE_PREFIX = r"^(\d{1,2})/(\d{1,2})/(\d{4})"
ISO_DATE_PREFIX = r"^\d{4}-\d{2}-\d{2}"


def build_timestamp(year: Column, month: Column, day: Column, hour: Column,
                    minute: Column, second: Column) -> Column:
    """A TIMESTAMP_NTZ from fields, NULL when they form no valid time."""
    # make_timestamp rolls second 60 over into the next minute; a parser would not.
    return F.when(second < 60, F.try_make_timestamp_ntz(year, month, day, hour, minute, second))


def ntz_literal(value) -> Column:
    """A TIMESTAMP_NTZ literal from a naive or UTC datetime (its UTC wall time)."""
    from datetime import timezone
    if value.tzinfo is not None:
        value = value.astimezone(timezone.utc).replace(tzinfo=None)
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")


def utc_literal(value) -> Column:
    """A TIMESTAMP literal for an instant; naive datetimes are read as UTC."""
    from datetime import timezone
    if value.tzinfo is None:
        value = value.replace(tzinfo=timezone.utc)
    return F.lit(value.astimezone(timezone.utc).strftime("%Y-%m-%dT%H:%M:%S.%fZ")).cast("timestamp")


def iso_utc_text(value) -> str:
    """ISO-8601 text of an instant in UTC, e.g. ``2011-12-09T12:50:00+00:00``."""
    from datetime import timezone
    if value.tzinfo is None:
        value = value.replace(tzinfo=timezone.utc)
    return value.astimezone(timezone.utc).isoformat()
