"""Epoch-millisecond times rendered as wall-clock text or timestamps.

Source times are epoch milliseconds.  Rendering goes through a
``TIMESTAMP_NTZ`` and an explicit zone conversion, so the result never
depends on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Zone used when rendering times; the plant database keeps China Standard Time.
DEFAULT_ZONE = "Asia/Shanghai"

#: Fixed shift, in seconds, the station progress report subtracts before rendering (8 hours).
STATION_SHIFT_SECONDS = 8 * 3600


def _epoch_ntz() -> Column:
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def _c(x: Column | str) -> Column:
    return F.col(x) if isinstance(x, str) else x


def floor_seconds(ms: Column | str) -> Column:
    """``floor(ms / 1000)`` computed exactly on integers (negative times round down)."""
    m = _c(ms).cast("bigint")
    return F.call_function("div", m - F.pmod(m, F.lit(1000)), F.lit(1000))


def _seconds_to_text(seconds: Column, zone: str) -> Column:
    ntz = F.timestamp_add("SECOND", seconds.cast("bigint"), _epoch_ntz())
    local = F.convert_timezone(F.lit("UTC"), F.lit(zone), ntz)
    return local.cast("string")


def format_epoch_millis(ms: Column | str, zone: str = DEFAULT_ZONE) -> Column:
    """Render epoch milliseconds as ``yyyy-MM-dd HH:mm:ss`` in ``zone``; null stays null."""
    return _seconds_to_text(floor_seconds(ms), zone)


def format_epoch_shifted(
    ms: Column | str, shift_seconds: int = STATION_SHIFT_SECONDS, zone: str = DEFAULT_ZONE
) -> Column:
    """Like :func:`format_epoch_millis` after subtracting ``shift_seconds``."""
    return _seconds_to_text(floor_seconds(ms) - F.lit(shift_seconds), zone)


def epoch_millis_to_ntz(ms: Column | str) -> Column:
    """``TIMESTAMP_NTZ`` equal to 1970-01-01 00:00:00 plus ``ms`` milliseconds."""
    return F.timestamp_add("MILLISECOND", _c(ms).cast("bigint"), _epoch_ntz())
