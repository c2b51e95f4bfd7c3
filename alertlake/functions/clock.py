"""Local wall-clock and UTC conversions that do not depend on the session zone.

Instants are ``TIMESTAMP`` values. Wall-clock values are derived as
``TIMESTAMP_NTZ`` from the instant's microseconds, so neither parsing nor
formatting passes through ``spark.sql.session.timeZone``.
"""

from . import quote
from ..config import TZ

CLOCK_TEXT_FORMAT = "yyyy-MM-dd'T'HH:mm:ss"


def local_to_instant(text: str, tz: str = TZ) -> str:
    """Instant of local clock text ``yyyy-MM-ddTHH:mm:ss`` read in ``tz``.

    In the repeated autumn hour the earlier instant is taken; a skipped spring
    time is read with the offset in force before the gap. Other text is NULL.
    """
    return (f"try_to_timestamp(concat({text}, {quote(' ' + tz)}), "
            f"{quote(CLOCK_TEXT_FORMAT + ' VV')})")


def utc_wall(ts: str) -> str:
    """UTC wall clock of an instant, as TIMESTAMP_NTZ."""
    return f"timestampadd(MICROSECOND, unix_micros({ts}), TIMESTAMP_NTZ'1970-01-01 00:00:00')"


def local_wall(ts: str, tz: str = TZ) -> str:
    """Wall clock of an instant in ``tz``, as TIMESTAMP_NTZ."""
    return f"convert_timezone('UTC', {quote(tz)}, {utc_wall(ts)})"


def local_date(ts: str, tz: str = TZ) -> str:
    return f"to_date({local_wall(ts, tz)})"


def local_time(ts: str, tz: str = TZ) -> str:
    """``HH:mm:ss`` text of the local wall clock."""
    return f"substring(cast(date_trunc('SECOND', {local_wall(ts, tz)}) AS STRING), 12, 8)"


def local_hour(ts: str, tz: str = TZ) -> str:
    return f"cast(hour({local_wall(ts, tz)}) AS BIGINT)"


def local_day_of_week(ts: str, tz: str = TZ) -> str:
    """Sunday = 1 to Saturday = 7."""
    return f"cast(dayofweek({local_wall(ts, tz)}) AS BIGINT)"


def landing_key(ts: str, tz: str = TZ) -> str:
    """``alerts/yyyy/MM/dd/HHmm.json`` from the local minute of an instant."""
    w = local_wall(ts, tz)
    return (f"format_string('alerts/%04d/%02d/%02d/%02d%02d.json', "
            f"year({w}), month({w}), day({w}), hour({w}), minute({w}))")


def utc_date_label(ts: str) -> str:
    """UTC date ``yyyy-MM-dd`` of an instant, or ``-`` when NULL."""
    return f"coalesce(substring(cast({utc_wall(ts)} AS STRING), 1, 10), '-')"


def utc_minute_label(ts: str) -> str:
    """UTC ``yyyy-MM-dd HH:mm`` of an instant (seconds cut), or ``-`` when NULL."""
    return (f"coalesce(substring(cast(date_trunc('MINUTE', {utc_wall(ts)}) AS STRING), 1, 16), '-')")
