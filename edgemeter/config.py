"""Fixed vocabulary of the metering job and the billing period type.

The values here are business constants that every billed number depends on, so
they live in one place and are passed into the operators as parameters.
"""

from __future__ import annotations

import datetime as _dt
import re
from dataclasses import dataclass

# The eight billing regions, in the order events are emitted. `None` is an
# ordinary region name (traffic from countries missing from the map), not a null.
REGIONS: tuple[str, ...] = (
    "EMEA",
    "APAC",
    "North America",
    "South America",
    "Japan",
    "India",
    "Australia",
    "None",
)

# Region that traffic bills to when its country code is not in the map.
UNMAPPED_REGION = "None"

# Domain and region that malformed-but-billable lines are charged to.
SENTINEL_DOMAIN = "Invalid/Error"
SENTINEL_REGION = "None"

# Group 1 of the first match names the customer domain inside the request URI.
# Unanchored, lazy and case-sensitive; each dot matches any character but '\n'.
DEFAULT_DOMAIN_PATTERN = "/(.+?).cdn.example/"

# Offer model stamped on every billing event.
DEFAULT_OFFER_MODEL = "CDN"

# The two event metrics: bytes served and requests served.
METRIC_BANDWIDTH = "bandwidthOut"
METRIC_REQUESTS = "requestCount"

# Line statuses, in the order the classifier tests them.
BLANK_LINE = "blank_line"
COMMENT = "comment"
BAD_TIMESTAMP = "bad_timestamp"
OUT_OF_PERIOD = "out_of_period"
TOO_FEW_FIELDS = "too_few_fields"
NO_DOMAIN = "no_domain"
BAD_BYTES = "bad_bytes"
OK = "ok"

LINE_STATUSES: tuple[str, ...] = (
    BLANK_LINE,
    COMMENT,
    BAD_TIMESTAMP,
    OUT_OF_PERIOD,
    TOO_FEW_FIELDS,
    NO_DOMAIN,
    BAD_BYTES,
    OK,
)

# Lines that would abort the billing job.
FATAL_STATUSES: tuple[str, ...] = (BLANK_LINE, BAD_TIMESTAMP, BAD_BYTES)
# Lines billed as one request and zero bytes to the sentinel domain.
SENTINEL_STATUSES: tuple[str, ...] = (TOO_FEW_FIELDS, NO_DOMAIN)
# Lines that contribute to usage: real usage plus the sentinel rows.
BILLABLE_STATUSES: tuple[str, ...] = (OK, TOO_FEW_FIELDS, NO_DOMAIN)
# Lines listed in the quarantine (rejects) table.
REJECT_STATUSES: tuple[str, ...] = (TOO_FEW_FIELDS, NO_DOMAIN, BLANK_LINE, BAD_TIMESTAMP, BAD_BYTES)

# Number of tab-separated fields in a complete access-log line.
LOG_FIELD_COUNT = 12

_PERIOD_TEXT = re.compile(r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}Z$")


@dataclass(frozen=True)
class BillingPeriod:
    """A billing period given as two texts such as ``2026-03-08T00:00:00Z``.

    Both ends are inclusive. The trailing ``Z`` is a literal letter: no time-zone
    conversion happens, the times compare as zone-less wall-clock values. A start
    after the end is allowed and selects nothing.
    """

    start_text: str
    end_text: str

    def __post_init__(self) -> None:
        for text in (self.start_text, self.end_text):
            if not _PERIOD_TEXT.match(text):
                raise ValueError(f"period bound {text!r} is not YYYY-MM-DDTHH:MM:SSZ")
            _dt.datetime.strptime(text, "%Y-%m-%dT%H:%M:%SZ")

    @property
    def start(self) -> _dt.datetime:
        return _dt.datetime.strptime(self.start_text, "%Y-%m-%dT%H:%M:%SZ")

    @property
    def end(self) -> _dt.datetime:
        return _dt.datetime.strptime(self.end_text, "%Y-%m-%dT%H:%M:%SZ")


# The mid-March fortnight that the bundled report plans bill when no period is given.
DEFAULT_PERIOD = BillingPeriod("2026-03-08T00:00:00Z", "2026-03-22T00:00:00Z")
