"""edgemeter: metering CDN usage for billing on Apache Spark.

Reads edge access logs, keeps the requests of a billing period, attributes each
to a customer domain and a billing region, and totals bytes and requests for
every registered domain, idle ones included. Everything runs as DataFrame plans.
"""

from edgemeter.config import DEFAULT_PERIOD, REGIONS, BillingPeriod

__all__ = ["BillingPeriod", "DEFAULT_PERIOD", "REGIONS"]
