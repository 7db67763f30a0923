"""Column functions: JSON fields, strict casts, identity keys, times and buckets."""

from devpulse.functions.columns import (
    contributor_key,
    days_between,
    has_label,
    hours_between,
    label_names,
    parse_json,
    parse_once,
    period_start,
    resolution_bucket,
    size_bucket,
    to_bigint,
    to_bool,
    to_int,
    to_instant,
    to_local,
)

__all__ = [
    "contributor_key",
    "days_between",
    "has_label",
    "hours_between",
    "label_names",
    "parse_json",
    "parse_once",
    "period_start",
    "resolution_bucket",
    "size_bucket",
    "to_bigint",
    "to_bool",
    "to_int",
    "to_instant",
    "to_local",
]
