"""Scalar rules shared by the operators; each returns a Python value or a Column."""

from fleetlens.functions.time import (
    bucket_start,
    bucket_width,
    parse_duration,
    sample_time,
    server_time,
    to_utc_literal,
    utc_date,
)
from fleetlens.functions.names import match_key, placement_key, valid_name

__all__ = [
    "bucket_start",
    "bucket_width",
    "parse_duration",
    "sample_time",
    "server_time",
    "to_utc_literal",
    "utc_date",
    "match_key",
    "placement_key",
    "valid_name",
]
