"""UTC calendar expressions over epoch seconds.

Every calendar part is computed arithmetically from the epoch second, so the
results never depend on ``spark.sql.session.timeZone``. (``date_trunc`` and
``date_format`` route ``timestamp_ntz`` values through the session zone, so they
are avoided here.)
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86400
SECONDS_PER_HOUR = 3600


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_origin() -> Column:
    """1970-01-01 00:00:00 as a timestamp without zone."""
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def utc_time(seconds: Column | str) -> Column:
    """Epoch seconds -> the UTC instant as ``timestamp_ntz``."""
    return F.timestamp_add("SECOND", _col(seconds), epoch_origin())


def utc_seconds(ts_ntz: Column | str) -> Column:
    """A ``timestamp_ntz`` holding UTC -> whole epoch seconds."""
    return F.timestamp_diff("SECOND", epoch_origin(), _col(ts_ntz))


def utc_date(seconds: Column | str) -> Column:
    """Epoch seconds -> UTC calendar date."""
    s = _col(seconds)
    return F.date_from_unix_date(((s - F.pmod(s, F.lit(SECONDS_PER_DAY))) / SECONDS_PER_DAY).cast("int"))


def utc_hour(seconds: Column | str) -> Column:
    """Epoch seconds -> UTC hour of day, 0-23."""
    return (F.pmod(_col(seconds), F.lit(SECONDS_PER_DAY)) / SECONDS_PER_HOUR).cast("int")


def bucket_floor(seconds: Column | str, width: int) -> Column:
    """Epoch seconds rounded down to a multiple of ``width`` seconds."""
    s = _col(seconds)
    return s - F.pmod(s, F.lit(width))


def bucket_start(seconds: Column | str, width: int) -> Column:
    """Start of the UTC bucket of ``width`` seconds holding the instant, as ``timestamp_ntz``."""
    return utc_time(bucket_floor(seconds, width))


GRAIN_SECONDS = {"hour": SECONDS_PER_HOUR, "day": SECONDS_PER_DAY}


def grain_seconds(grain: str) -> int:
    if grain not in GRAIN_SECONDS:
        raise ValueError(f"grain must be one of {sorted(GRAIN_SECONDS)}, got {grain!r}")
    return GRAIN_SECONDS[grain]


def date_parts(seconds: Column | str) -> dict[str, Column]:
    """UTC year, month, day of month and hour of an epoch second, zone-free."""
    d = utc_date(seconds)
    return {
        "year": F.year(d),
        "month": F.month(d),
        "day": F.dayofmonth(d),
        "hour": utc_hour(seconds),
    }
