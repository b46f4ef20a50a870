"""Approximate and random reports stay within their stated bounds."""

from __future__ import annotations

from collections import Counter

import pytest

from edgemeter.plans import reports
from edgemeter.plans.duckdb_sql import (
    AUDIT_CANDIDATE_LINES,
    BYTES_QUANTILES_EXACT,
    DISTINCT_CLIENTS_BY_DOMAIN,
    HEAVY_HITTER_URIS_EXACT,
    LATENCY_BY_DOMAIN_EXACT,
    LINE_CTES,
)

from .compare import duck


def _within_rank(sorted_values, value, q):
    n = len(sorted_values)
    slack = 0.01 * n + 1
    return any(v == value and abs((i + 1) - q * n) <= slack for i, v in enumerate(sorted_values))


def test_approx_distinct_clients(spark, sf01):
    exact = {r[0]: (r[1], r[2]) for r in duck(sf01).execute(DISTINCT_CLIENTS_BY_DOMAIN).fetchall()}
    got = {r["domain"]: (r["clients"], r["requests"]) for r in reports.approx_distinct_clients_by_domain(spark, sf01).collect()}
    assert set(got) == set(exact)
    for domain, (clients, requests) in got.items():
        true_clients, true_requests = exact[domain]
        assert requests == true_requests
        bound = 2 if true_clients < 40 else 0.05 * true_clients
        assert abs(clients - true_clients) <= bound, domain


def test_approx_bytes_quantiles(spark, sf01):
    exact = {r[0]: (r[1], r[2]) for r in duck(sf01).execute(BYTES_QUANTILES_EXACT).fetchall()}
    got = reports.approx_bytes_quantiles_by_region(spark, sf01).collect()
    assert {r["region"] for r in got} == set(exact)
    for r in got:
        n, values = exact[r["region"]]
        assert r["requests"] == n
        for q, col in ((0.25, "q25"), (0.5, "q50"), (0.75, "q75")):
            assert _within_rank(values, r[col], q), (r["region"], col)


def test_approx_latency_quantiles(spark, sf01):
    exact = {r[0]: (r[1], r[2]) for r in duck(sf01).execute(LATENCY_BY_DOMAIN_EXACT).fetchall()}
    got = reports.approx_latency_quantiles_by_domain(spark, sf01).collect()
    assert {r["domain"] for r in got} == set(exact)
    for r in got:
        n, values = exact[r["domain"]]
        assert r["requests"] == n
        assert _within_rank(values, r["p50_ms"], 0.5)
        assert _within_rank(values, r["p99_ms"], 0.99)


@pytest.mark.parametrize("share", [0.001, 0.0002])
def test_heavy_hitters(spark, data_root, share):
    tables_dir = f"{data_root}/sf0.01"
    con = duck(tables_dir)
    n = con.execute(f"WITH {LINE_CTES} SELECT count(*) FROM ok").fetchone()[0]
    counts = dict(con.execute(f"WITH {LINE_CTES} SELECT uri, count(*) FROM ok GROUP BY uri").fetchall())
    must = {u for u, c in counts.items() if c >= share * n}
    got = {
        r["uri"]: r["requests"]
        for r in reports.heavy_hitter_uris_approx(spark, tables_dir, share=share).collect()
    }
    if share < 0.001:
        assert must, "a lower share finds URIs in the test tables"
    assert must <= set(got)
    assert all(counts[u] >= share / 2 * n for u in got)
    assert all(abs(c - counts[u]) <= share / 2 * n for u, c in got.items())
    if share == 0.001:
        exact = {r[0] for r in con.execute(HEAVY_HITTER_URIS_EXACT).fetchall()}
        assert exact == must


def test_audit_sample(spark, sf01):
    candidates = duck(sf01).execute(AUDIT_CANDIDATE_LINES).fetchall()
    per_domain = Counter(r[0] for r in candidates)
    allowed = {(r[1], r[2]): r for r in candidates}
    sample = reports.audit_sample_lines(spark, sf01).collect()
    keys = [(r["file_name"], r["line_no"]) for r in sample]
    assert len(keys) == len(set(keys))
    for r in sample:
        assert tuple(r) == allowed[(r["file_name"], r["line_no"])]
    got = Counter(r["domain"] for r in sample)
    assert got == Counter({d: min(5, n) for d, n in per_domain.items()})


def test_audit_sample_varies_with_seed(spark, sf01):
    a = {(r["file_name"], r["line_no"]) for r in reports.audit_sample_lines(spark, sf01, seed=1).collect()}
    b = {(r["file_name"], r["line_no"]) for r in reports.audit_sample_lines(spark, sf01, seed=2).collect()}
    assert a != b
