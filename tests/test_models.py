"""The learned reports against brute-force recomputations with numpy and pandas."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd

from edgemeter.plans import models
from edgemeter.plans.duckdb_sql import LINE_CTES

from .compare import duck


def _usable(con, select, group):
    sql = f"""WITH {LINE_CTES} SELECT {select} FROM usable
WHERE domain IN (SELECT domain FROM reg_domains) GROUP BY {group}"""
    return con.execute(sql).df()


def test_forecast_matches_least_squares(spark, sf01):
    daily = _usable(duck(sf01), "domain, CAST(ts AS DATE) AS day, sum(bytes)::DOUBLE AS bytes", "ALL")
    daily["day"] = pd.to_datetime(daily["day"]).dt.date
    first, last = daily["day"].min(), daily["day"].max()
    days = [first + dt.timedelta(days=i) for i in range((last - first).days + 1)]
    expected = {}
    for domain, grp in daily.groupby("domain"):
        y = np.array([grp.set_index("day")["bytes"].get(d, 0.0) for d in days])
        x = np.array([(d - dt.date(1970, 1, 1)).days for d in days], dtype=float)
        slope, intercept = np.polyfit(x, y, 1)
        resid = y - (intercept + slope * x)
        dows = np.array([(d.isoweekday() % 7) + 1 for d in days])
        effect = {w: resid[dows == w].mean() for w in set(dows)}
        for i in range(1, 8):
            d = last + dt.timedelta(days=i)
            xd = (d - dt.date(1970, 1, 1)).days
            raw = intercept + slope * xd + effect.get((d.isoweekday() % 7) + 1, 0.0)
            expected[(domain, d)] = max(raw, 0.0)
    got = {(r["domain"], r["day"]): r["forecast_bytes"] for r in models.daily_traffic_forecast(spark, sf01).collect()}
    assert set(got) == set(expected)
    for key, value in expected.items():
        assert abs(got[key] - value) <= 1e-6 * max(1.0, abs(value)) + 1e-3, key


def test_clusters_are_a_kmeans_fixed_point(spark, sf01):
    result = models.domain_traffic_clusters(spark, sf01).toPandas()
    profiles = models.traffic_profiles(models.Tables(spark, sf01)).toPandas()
    merged = result.merge(profiles[["domain", "features"]], on="domain")
    assert len(merged) == len(profiles)
    feats = np.stack(merged["features"].map(np.array))
    labels = merged["cluster"].to_numpy()
    centres = {c: feats[labels == c].mean(axis=0) for c in set(labels)}
    for f, c, d in zip(feats, labels, merged["distance"]):
        own = np.linalg.norm(f - centres[c])
        assert abs(own - d) < 1e-6
        assert all(own <= np.linalg.norm(f - other) + 1e-9 for other in centres.values())


def test_anomalies_match_brute_force(spark, data_root):
    tables_dir = f"{data_root}/sf0.01"
    hourly = _usable(
        duck(tables_dir), "domain, date_trunc('hour', ts) AS hour_start, count(*) AS requests", "ALL"
    )
    hourly["hour_start"] = pd.to_datetime(hourly["hour_start"])
    n_days = (hourly["hour_start"].max().normalize() - hourly["hour_start"].min().normalize()).days + 1
    hourly["hod"] = hourly["hour_start"].dt.hour
    stats = hourly.groupby(["domain", "hod"])["requests"].agg(
        s="sum", q=lambda v: float((v.astype(float) ** 2).sum())
    )
    flagged = set()
    for row in hourly.itertuples():
        s, q = stats.loc[(row.domain, row.hod)]
        # The norm of the other days: the tested hour is left out.
        mean = (s - row.requests) / (n_days - 1)
        std = np.sqrt(max((q - row.requests**2) / (n_days - 1) - mean * mean, 0.0))
        score = (row.requests - mean) / max(std, np.sqrt(mean), 1.0)
        if score > 4.0 and row.requests >= 10:
            flagged.add((row.domain, row.hour_start.to_pydatetime()))
    got = {(r["domain"], r["hour_start"]) for r in models.learned_traffic_anomalies(spark, tables_dir).collect()}
    assert got == flagged


def test_anomalies_flag_a_planted_burst(spark, data_root, scratch_dir):
    # Made-up burst: copy the lines of one busy domain-hour many times into a new file.
    import shutil
    import os

    src = f"{data_root}/sf0.01"
    for name in ("domain_registry", "country_map", "log_files", "billing_periods"):
        shutil.copy(os.path.join(src, f"{name}.parquet"), os.path.join(scratch_dir, f"{name}.parquet"))
    lines = spark.read.parquet(os.path.join(src, "log_lines.parquet"))
    sample = lines.filter("value LIKE '2026-03-1%' AND value LIKE '%stream.velvora.test%'").limit(1).collect()
    assert sample, "the busy domain has traffic in mid-March"
    burst = [("edge-zz1-0001/access_2026031500.log.gz", i + 1, sample[0]["value"]) for i in range(400)]
    planted = lines.unionByName(spark.createDataFrame(burst, lines.schema))
    planted.write.parquet(os.path.join(scratch_dir, "log_lines.parquet"))
    got = models.learned_traffic_anomalies(spark, scratch_dir).collect()
    hour = dt.datetime.strptime(sample[0]["value"][:13], "%Y-%m-%d\t%H")
    assert any(r["domain"] == "stream.velvora.test" and r["hour_start"] == hour for r in got)
