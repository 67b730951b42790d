"""Exchange-local time.

Bar and order timestamps are stored as instants (UTC). Sessions, trade dates
and market hours are defined in New York time, so every date we derive goes
through ``exchange_local``. The conversion does not depend on the session time
zone: the instant is first rendered in the session zone as a wall-clock
``timestamp_ntz`` and then converted from that zone to New York.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Time zone of the exchange whose calendar defines sessions.
EXCHANGE_TZ = "America/New_York"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def exchange_local(ts: str | Column, tz: str = EXCHANGE_TZ) -> Column:
    """Wall-clock time in ``tz`` (as ``timestamp_ntz``) of an instant column."""
    return F.convert_timezone(None, F.lit(tz), _col(ts).cast("timestamp_ntz"))


def exchange_date(ts: str | Column, tz: str = EXCHANGE_TZ) -> Column:
    """Calendar date in ``tz`` of an instant column."""
    return F.to_date(exchange_local(ts, tz))


def seconds_of_day(local_ts: Column) -> Column:
    """Whole seconds since midnight of a wall-clock timestamp."""
    return F.hour(local_ts) * 3600 + F.minute(local_ts) * 60 + F.second(local_ts)


def hhmm_to_seconds(hhmm: str | Column) -> Column:
    """Seconds since midnight of an 'HH:MM' text."""
    c = _col(hhmm)
    return F.substring(c, 1, 2).cast("int") * 3600 + F.substring(c, 4, 2).cast("int") * 60


# Text form of a stored date (ISO calendar date, zero-padded).
DATE_FORMAT = "yyyy-MM-dd"


def format_date(c: str | Column) -> Column:
    """Date (or timestamp) as 'YYYY-MM-DD' text."""
    return F.date_format(_col(c), DATE_FORMAT)


def parse_date(c: str | Column) -> Column:
    """'YYYY-MM-DD' text as a date; NULL when the text is not such a date."""
    return F.try_to_date(_col(c), DATE_FORMAT)
