"""Time rules: lookbacks, bucket widths, bucket alignment and time formats."""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import Column
from pyspark.sql import functions as F

_DURATION = re.compile(r"^([0-9]+)([smhdw])$")
_UNIT_SECONDS = {"s": 1, "m": 60, "h": 3600, "d": 86400, "w": 604800}

# Bucket width chosen by the exact lookback text of a rollup request; any other
# lookback, even one of the same length such as "24h", gets the default.
BUCKET_WIDTHS = {"1h": "1m", "1d": "1m", "7d": "5m", "30d": "10m", "90d": "30m"}
DEFAULT_BUCKET_WIDTH = "5m"


def parse_duration(text: str) -> dt.timedelta:
    """A lookback or width: a whole number with unit s, m, h, d or w."""
    match = _DURATION.match(text or "")
    if not match:
        raise ValueError(f"duration must be a whole number with unit s, m, h, d or w: {text!r}")
    return dt.timedelta(seconds=int(match.group(1)) * _UNIT_SECONDS[match.group(2)])


def bucket_width(lookback: str) -> str:
    """Width of the time buckets a rollup over ``lookback`` uses."""
    parse_duration(lookback)
    return BUCKET_WIDTHS.get(lookback, DEFAULT_BUCKET_WIDTH)


def to_utc_literal(moment: dt.datetime) -> dt.datetime:
    """A timezone-aware UTC datetime; naive values are taken as UTC."""
    if moment.tzinfo is None:
        return moment.replace(tzinfo=dt.timezone.utc)
    return moment.astimezone(dt.timezone.utc)


def floor_instant(moment: dt.datetime, width: dt.timedelta) -> dt.datetime:
    """Start of the epoch-aligned bucket of ``width`` holding ``moment``."""
    moment = to_utc_literal(moment)
    epoch = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
    micros = (moment - epoch) // dt.timedelta(microseconds=1)
    step = width // dt.timedelta(microseconds=1)
    return epoch + dt.timedelta(microseconds=micros - micros % step)


def bucket_start(time_col: Column | str, width: dt.timedelta) -> Column:
    """Epoch-aligned bucket start of a timestamp, exact in whole microseconds."""
    step = width // dt.timedelta(microseconds=1)
    micros = F.unix_micros(F.col(time_col) if isinstance(time_col, str) else time_col)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(step)))


def utc_date(time_col: Column | str) -> Column:
    """UTC calendar date of a timestamp (the session zone is UTC)."""
    return F.to_date(F.col(time_col) if isinstance(time_col, str) else time_col)


def sample_time(time_col: Column | str) -> Column:
    """Sample time text as agents write it: ``yyyy-MM-dd HH:mm:ss`` in UTC, fraction dropped."""
    return F.date_format(F.col(time_col) if isinstance(time_col, str) else time_col,
                         "yyyy-MM-dd HH:mm:ss")


def server_time(time_col: Column | str) -> Column:
    """Reply time text: UTC with nine fraction digits and ``Z``."""
    return F.date_format(F.col(time_col) if isinstance(time_col, str) else time_col,
                         "yyyy-MM-dd'T'HH:mm:ss.SSSSSSSSS'Z'")
