"""Column-level building blocks: parsing and classifying access-log lines."""

from edgemeter.functions.lines import (
    domain_of,
    event_time,
    field,
    file_window_start,
    hour_start,
    is_status_class,
    line_status,
    period_bound,
    pop_of,
    seconds_between,
    signed_bigint,
    tokens,
    unsigned_bigint,
    week_start,
)

__all__ = [
    "domain_of",
    "event_time",
    "field",
    "file_window_start",
    "hour_start",
    "is_status_class",
    "line_status",
    "period_bound",
    "pop_of",
    "seconds_between",
    "signed_bigint",
    "tokens",
    "unsigned_bigint",
    "week_start",
]
