"""Column expressions that parse one access-log line.

Every function here returns a ``Column`` built from Spark built-ins, so the whole
parse runs inside whole-stage code generation with no Python on the hot path.
None of the expressions can throw under ANSI mode: out-of-range fields use
``get`` and conversions use ``try_cast`` behind a shape check.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from edgemeter import config as C

# Java's '.' stops at several line terminators; '(?d)' (UNIX_LINES) leaves only
# '\n', which matches how the domain rule treats dots.
_UNIX_LINES = "(?d)"

# Shapes that make a date and a time acceptable before they are converted:
# a 4-digit year, then 1-2 digit month, day, hour, minute and whole second.
_DATE_SHAPE = _UNIX_LINES + r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\z"
_TIME_SHAPE = _UNIX_LINES + r"^[0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}\z"
# A signed whole number in ASCII digits; the cast then rejects 64-bit overflow.
_INTEGER_SHAPE = _UNIX_LINES + r"^[+-]?[0-9]+\z"
_DIGITS_SHAPE = _UNIX_LINES + r"^[0-9]+\z"


def tokens(value: Column | str = "value") -> Column:
    """Split a raw line on tabs, keeping empty and trailing fields."""
    return F.split(F.col(value) if isinstance(value, str) else value, "\t", -1)


def field(toks: Column, position: int) -> Column:
    """Field ``position`` (1-based) of a token array, null when absent."""
    return F.get(toks, position - 1)


def event_time(log_date: Column, log_time: Column) -> Column:
    """Zone-less timestamp of a date ``Y-M-D`` and a time ``H:M:S``, else null.

    Unpadded parts are accepted, fractions and missing seconds are not, and the
    date must exist in the calendar. ``timestamp_ntz`` never shifts by time zone.
    """
    shaped = log_date.rlike(_DATE_SHAPE) & log_time.rlike(_TIME_SHAPE)
    return F.when(shaped, F.concat_ws(" ", log_date, log_time).try_cast("timestamp_ntz"))


def signed_bigint(text: Column) -> Column:
    """A text of an optional sign and ASCII digits as a 64-bit integer, else null."""
    return F.when(text.rlike(_INTEGER_SHAPE), text.try_cast("bigint"))


def unsigned_bigint(text: Column) -> Column:
    """A text of ASCII digits only as a 64-bit integer, else null."""
    return F.when(text.rlike(_DIGITS_SHAPE), text.try_cast("bigint"))


def domain_of(uri: Column, pattern: str = C.DEFAULT_DOMAIN_PATTERN) -> Column:
    """Group 1 of the first match of ``pattern`` in the URI, null when none.

    ``regexp_extract`` yields '' on no match; the pattern's group is never empty
    when it matches, so '' is turned back into null.
    """
    return F.nullif(F.regexp_extract(uri, _UNIX_LINES + pattern, 1), F.lit(""))


def pop_of(file_name: Column) -> Column:
    """Edge location code: the text between 'edge-' and the next '-' of a path."""
    return F.nullif(F.regexp_extract(file_name, "edge-([^-]*)", 1), F.lit(""))


def file_window_start(file_name: Column) -> Column:
    """Start of the hour a log file covers, from the yyyymmddhh after 'access_'."""
    stamp = F.regexp_extract(file_name, r"access_([0-9]{10})", 1)
    text = F.concat(
        F.substring(stamp, 1, 4), F.lit("-"), F.substring(stamp, 5, 2), F.lit("-"),
        F.substring(stamp, 7, 2), F.lit(" "), F.substring(stamp, 9, 2), F.lit(":00:00"),
    )
    return F.when(stamp != "", text.try_cast("timestamp_ntz"))


def is_status_class(status: Column, first_digit: str) -> Column:
    """True when an HTTP status text is three ASCII digits starting with the digit."""
    return F.coalesce(status.rlike(_UNIX_LINES + rf"^{first_digit}[0-9]{{2}}\z"), F.lit(False))


def line_status(
    value: Column,
    n_fields: Column,
    ts: Column,
    domain: Column,
    bytes_: Column,
    start: Column | None,
    end: Column | None,
) -> Column:
    """Decide what the billing job does with a line; the first test that holds wins.

    ``start``/``end`` bound the billing period (inclusive); pass ``None`` for both
    to judge lines with no period limit, as the usage dashboards do.
    """
    chain = (
        F.when(value == "", F.lit(C.BLANK_LINE))
        .when(value.startswith("#"), F.lit(C.COMMENT))
        .when((n_fields < 2) | ts.isNull(), F.lit(C.BAD_TIMESTAMP))
    )
    if start is not None and end is not None:
        chain = chain.when(~ts.between(start, end), F.lit(C.OUT_OF_PERIOD))
    return (
        chain.when(n_fields < 5, F.lit(C.TOO_FEW_FIELDS))
        .when(domain.isNull(), F.lit(C.NO_DOMAIN))
        .when(n_fields < C.LOG_FIELD_COUNT, F.lit(C.TOO_FEW_FIELDS))
        .when(bytes_.isNull(), F.lit(C.BAD_BYTES))
        .otherwise(F.lit(C.OK))
    )


def period_bound(text: Column) -> Column:
    """A period text ``YYYY-MM-DDTHH:MM:SSZ`` as a zone-less timestamp, else null.

    The ``Z`` is a literal letter here, not a zone designator.
    """
    shaped = text.rlike(_UNIX_LINES + r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z\z")
    wall_clock = F.concat(F.substring(text, 1, 10), F.lit(" "), F.substring(text, 12, 8))
    return F.when(shaped, wall_clock.try_cast("timestamp_ntz"))


def hour_start(ts: Column) -> Column:
    """A zone-less timestamp truncated to its hour, with no time-zone round trip.

    ``date_trunc`` passes through the session time zone, which can move times
    that fall in a daylight-saving gap; rebuilding from the fields cannot.
    """
    return F.make_timestamp_ntz(
        F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts), F.lit(0), F.lit(0)
    )


def week_start(ts: Column) -> Column:
    """The Monday on or before the day of ``ts``."""
    day = F.to_date(ts)
    return F.date_sub(day, F.pmod(F.dayofweek(day) + 5, F.lit(7)))


def seconds_between(start: Column, end: Column) -> Column:
    """Whole seconds from ``start`` to ``end``, both zone-less timestamps."""
    # Their plain difference: timestamp_diff would go through the session time zone.
    return (end - start).cast("interval second").cast("bigint")
