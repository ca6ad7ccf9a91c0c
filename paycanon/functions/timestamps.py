"""The feeds' three time conventions brought to UTC timestamps.

Every parser checks the text's shape before parsing, because Spark's
lenient parser would otherwise accept ``2026`` as a time.  Impossible dates
give null.  The results do not depend on the session time zone.
"""

from __future__ import annotations

from datetime import date, datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

from ..schemas import TRANSFER_ZONE

# ISO 8601 instant: date, T, time, optional fraction, then Z, an offset or
# nothing (meaning UTC).  Compact forms such as 20260427T115900Z are refused.
ISO_INSTANT = (
    r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?"
    r"(Z|[+-][0-9]{2}:[0-9]{2})?\z"
)
ISO_ZONE = r"(Z|[+-][0-9]{2}:[0-9]{2})\z"

# Wall-clock time with one- or two-digit fields, as transfers export it.
WALL_TIME = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2} [0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}\z"

# A calendar date.
ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def iso_instant(col: Column) -> Column:
    """ISO 8601 text to a timestamp; no offset means UTC; other forms give null."""
    zoned = F.when(col.rlike(ISO_ZONE), col).otherwise(F.concat(col, F.lit("Z")))
    return F.when(col.rlike(ISO_INSTANT), F.try_to_timestamp(zoned))


def wall_time_to_utc(col: Column, zone: str = TRANSFER_ZONE) -> Column:
    """``yyyy-M-d H:m:s`` wall time in ``zone`` to the UTC instant."""
    # Read the wall clock as if it were UTC, then shift it out of ``zone``.
    as_utc = F.try_to_timestamp(F.concat(col, F.lit(" +00:00")), F.lit("yyyy-M-d H:m:s XXX"))
    return F.when(col.rlike(WALL_TIME), F.to_utc_timestamp(as_utc, zone))


def date_at_midnight_utc(col: Column) -> Column:
    """``yyyy-MM-dd`` to 00:00 UTC of that day."""
    parsed = F.try_to_timestamp(F.concat(col, F.lit(" +00:00")), F.lit("yyyy-MM-dd XXX"))
    return F.when(col.rlike(ISO_DATE), parsed)


def as_date(day) -> date:
    """A ``datetime.date`` from a date, a datetime or ISO text."""
    if isinstance(day, datetime):
        return day.date()
    if isinstance(day, date):
        return day
    return date.fromisoformat(str(day))


def as_instant(moment) -> datetime:
    """An aware UTC ``datetime`` from a datetime (naive means UTC) or ISO text."""
    if not isinstance(moment, datetime):
        moment = datetime.fromisoformat(str(moment).replace("Z", "+00:00"))
    if moment.tzinfo is None:
        moment = moment.replace(tzinfo=timezone.utc)
    return moment.astimezone(timezone.utc)


def utc_midnight(day) -> Column:
    """00:00 UTC of a day, as a timestamp literal."""
    d = as_date(day)
    return F.lit(datetime(d.year, d.month, d.day, tzinfo=timezone.utc))


def instant(moment) -> Column:
    """A UTC instant as a timestamp literal."""
    return F.lit(as_instant(moment))


def epoch_seconds(col: Column) -> Column:
    """Seconds since the epoch as a double, microseconds kept."""
    return F.unix_micros(col.cast("timestamp")) / F.lit(1_000_000.0)
