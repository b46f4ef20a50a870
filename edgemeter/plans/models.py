"""Learned views of traffic: forecasts, customer clusters and unusual hours.

All three learn from per-domain time buckets (days or hours), so each model's
input is bounded by the number of domains times the time span, never by raw
traffic; the raw lines are only ever aggregated.

* ``daily_traffic_forecast``: per registered domain, a linear trend plus a
  day-of-week effect fitted by least squares over its daily bytes (silent days
  count as 0), projected seven days past the last day of data.
* ``domain_traffic_clusters``: k-means (Spark ML) over each registered domain's
  hour-of-day request profile and regional byte mix.
* ``learned_traffic_anomalies``: per domain and hour of day, the mean and
  spread of hourly requests over the days seen; an hour far above its own
  hour-of-day norm is flagged.
"""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edgemeter import config as C
from edgemeter.functions import hour_start
from edgemeter.operators import dimensions as D
from edgemeter.plans.common import ok_lines
from edgemeter.session import cut_lineage
from edgemeter.sources.tables import Tables

FORECAST_DAYS = 7


def _day_no(day):
    return F.datediff(day, F.lit("1970-01-01").cast("date"))


def registered_daily_bytes(t: Tables) -> DataFrame:
    """(domain, day, bytes) over every day from the first to the last day of data,
    silent days included as 0, for registered domains with traffic."""
    lines = ok_lines(t, None, "domain", F.to_date("ts").alias("day"), "bytes")
    # Checkpointed: the fit and the forecast go over these few rows many times.
    daily = cut_lineage(
        D.only_registered(
            lines.groupBy("domain", "day").agg(F.sum("bytes").alias("bytes")), t.domain_registry
        )
    )
    first_day, last_day = daily.agg(F.min("day"), F.max("day")).collect()[0]
    domains = daily.select("domain").distinct()
    grid = domains.select(
        "domain",
        F.explode(F.sequence(F.lit(first_day), F.lit(last_day))).alias("day"),
    )
    return grid.join(daily, ["domain", "day"], "left").select(
        "domain", "day", F.coalesce("bytes", F.lit(0).cast("bigint")).alias("bytes")
    )


def fit_daily_trend(daily: DataFrame) -> DataFrame:
    """Per domain: least-squares intercept and slope of bytes on day number, plus the
    mean residual per day of week. Uses only sums, so it is one combinable
    aggregation per pass."""
    x = _day_no(F.col("day")).cast("double")
    y = F.col("bytes").cast("double")
    sums = daily.groupBy("domain").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(x).alias("sx"),
        F.sum(y).alias("sy"),
        F.sum(x * x).alias("sxx"),
        F.sum(x * y).alias("sxy"),
    )
    denom = F.col("n") * F.col("sxx") - F.col("sx") * F.col("sx")
    slope = F.when(denom != 0, (F.col("n") * F.col("sxy") - F.col("sx") * F.col("sy")) / denom).otherwise(0.0)
    line = sums.select(
        "domain",
        slope.alias("slope"),
        ((F.col("sy") - slope * F.col("sx")) / F.col("n")).alias("intercept"),
    )
    residuals = daily.join(line, "domain").select(
        "domain",
        F.dayofweek("day").alias("dow"),
        (y - (F.col("intercept") + F.col("slope") * x)).alias("residual"),
    )
    seasonal = residuals.groupBy("domain", "dow").agg(F.avg("residual").alias("dow_effect"))
    spread = residuals.groupBy("domain").agg(F.stddev_pop("residual").alias("residual_std"))
    return line.join(spread, "domain"), seasonal


def daily_traffic_forecast(
    spark: SparkSession, tables_dir: str, horizon_days: int = FORECAST_DAYS
) -> DataFrame:
    """Forecast bytes per registered domain for the days after the last day of data.

    Columns: domain, day, forecast_bytes (never below 0), low and high (forecast
    minus and plus two residual standard deviations, low clipped at 0).
    """
    t = Tables.of(spark, tables_dir)
    daily = registered_daily_bytes(t)
    line, seasonal = fit_daily_trend(daily)
    last_day = daily.agg(F.max("day")).collect()[0][0]
    future = line.select(
        "domain",
        "slope",
        "intercept",
        "residual_std",
        F.explode(
            F.sequence(F.lit(last_day) + F.expr("INTERVAL 1 DAY"), F.lit(last_day) + F.expr(f"INTERVAL {horizon_days} DAYS"))
        ).alias("day"),
    ).withColumn("dow", F.dayofweek("day"))
    x = _day_no(F.col("day")).cast("double")
    raw = F.col("intercept") + F.col("slope") * x + F.coalesce(F.col("dow_effect"), F.lit(0.0))
    forecast = future.join(seasonal, ["domain", "dow"], "left").select(
        "domain",
        "day",
        F.greatest(raw, F.lit(0.0)).alias("forecast_bytes"),
        F.greatest(raw - 2 * F.col("residual_std"), F.lit(0.0)).alias("low"),
        F.greatest(raw + 2 * F.col("residual_std"), F.lit(0.0)).alias("high"),
    )
    return forecast


# -- clusters ------------------------------------------------------------------------


def _share(part, total):
    return F.when(total > 0, part / total).otherwise(F.lit(0.0))


def traffic_profiles(t: Tables, period: C.BillingPeriod | None = None) -> DataFrame:
    """Per registered domain: share of requests in each hour of day (24 values) and
    share of bytes in each billing region (8 values), as one feature array."""
    lines = ok_lines(t, period, "domain", F.hour("ts").alias("hour_of_day"), "country_code", "bytes")
    per_hour = lines.groupBy("domain", "hour_of_day").agg(F.count(F.lit(1)).alias("requests"))
    per_code = lines.groupBy("domain", "country_code").agg(F.sum("bytes").alias("bytes"))
    per_region = D.region_lookup(per_code, D.country_map_last_wins(t.country_map)).groupBy(
        "domain", "region"
    ).agg(F.sum("bytes").alias("bytes"))
    hours = per_hour.groupBy("domain").agg(
        *[F.sum(F.when(F.col("hour_of_day") == h, F.col("requests"))).alias(f"h{h}") for h in range(24)]
    )
    regions = per_region.groupBy("domain").agg(
        *[F.sum(F.when(F.col("region") == r, F.greatest(F.col("bytes"), F.lit(0)))).alias(f"r{i}")
          for i, r in enumerate(C.REGIONS)]
    )
    joined = D.only_registered(hours.join(regions, "domain"), t.domain_registry)
    hour_cols = [F.coalesce(F.col(f"h{h}"), F.lit(0)) for h in range(24)]
    region_cols = [F.coalesce(F.col(f"r{i}"), F.lit(0)) for i in range(len(C.REGIONS))]
    total_requests = sum(hour_cols[1:], hour_cols[0])
    total_bytes = sum(region_cols[1:], region_cols[0])
    features = F.array(
        *[_share(c, total_requests) for c in hour_cols], *[_share(c, total_bytes) for c in region_cols]
    )
    return joined.select(
        "domain",
        total_requests.alias("requests"),
        total_bytes.alias("bytes"),
        features.alias("features"),
    )


def domain_traffic_clusters(
    spark: SparkSession, tables_dir: str, k: int = 6, seed: int = 7
) -> DataFrame:
    """Cluster registered domains by hour-of-day and regional traffic profile.

    Columns: domain, cluster, requests, bytes, peak_hour (hour of day with most
    requests), main_region (region with most bytes), distance (to the cluster
    centre). Spark ML's k-means runs distributed over the profiles.
    """
    t = Tables.of(spark, tables_dir)
    # One row per registered domain, checkpointed: k-means reads it once per
    # iteration and the returned result reads it again, without a new log scan.
    profiles = cut_lineage(traffic_profiles(t).withColumn("vector", array_to_vector("features")))
    n = profiles.count()
    model = KMeans(k=max(1, min(k, n)), seed=seed, featuresCol="vector", predictionCol="cluster").fit(profiles)
    centres = spark.createDataFrame(
        [(i, [float(v) for v in c]) for i, c in enumerate(model.clusterCenters())],
        "cluster int, centre array<double>",
    )
    assigned = model.transform(profiles).join(F.broadcast(centres), "cluster")
    hours = F.slice("features", 1, 24)
    regions = F.slice("features", 25, len(C.REGIONS))
    region_names = F.array(*[F.lit(r) for r in C.REGIONS])
    result = assigned.select(
        "domain",
        "cluster",
        "requests",
        "bytes",
        (F.array_position(hours, F.array_max(hours)) - 1).cast("int").alias("peak_hour"),
        F.element_at(region_names, F.array_position(regions, F.array_max(regions)).cast("int")).alias("main_region"),
        F.sqrt(
            F.aggregate(
                F.zip_with("features", "centre", lambda a, b: (a - b) * (a - b)), F.lit(0.0), lambda s, v: s + v
            )
        ).alias("distance"),
    )
    return result


# -- unusual hours -------------------------------------------------------------------


def learned_traffic_anomalies(
    spark: SparkSession,
    tables_dir: str,
    threshold: float = 4.0,
    min_requests: int = 10,
) -> DataFrame:
    """Hours in which a registered domain's requests are far above its learned norm.

    The norm of (domain, hour of day) is the mean and standard deviation of its
    hourly request counts over all other days in the data, silent hours as 0,
    learned from sums of counts and squares. An hour is flagged when its score
    ``(requests - mean) / max(std, sqrt(mean), 1)`` exceeds ``threshold`` and it
    has at least ``min_requests`` requests.
    """
    t = Tables.of(spark, tables_dir)
    lines = ok_lines(t, None, "domain", hour_start(F.col("ts")).alias("hour_start"))
    hourly = D.only_registered(
        lines.groupBy("domain", "hour_start").agg(F.count(F.lit(1)).alias("requests")), t.domain_registry
    ).withColumn("hour_of_day", F.hour("hour_start"))
    first_hour, last_hour = hourly.agg(F.min("hour_start"), F.max("hour_start")).collect()[0]
    days = 1 if first_hour is None else (last_hour.date() - first_hour.date()).days + 1
    sums = hourly.groupBy("domain", "hour_of_day").agg(
        F.sum("requests").alias("_s"), F.sum(F.col("requests") * F.col("requests")).alias("_q")
    )
    others = max(1, days - 1)
    expected = (F.col("_s") - F.col("requests")) / others
    square = (F.col("_q") - F.col("requests") * F.col("requests")) / others
    spread = F.sqrt(F.greatest(square - expected * expected, F.lit(0.0)))
    scored = hourly.join(sums, ["domain", "hour_of_day"]).select(
        "domain",
        "hour_start",
        "requests",
        expected.alias("expected"),
        ((F.col("requests") - expected) / F.greatest(spread, F.sqrt(expected), F.lit(1.0))).alias("score"),
    )
    return scored.filter((F.col("score") > threshold) & (F.col("requests") >= min_requests))

