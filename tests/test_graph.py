"""Registry groups against a union-find over the same made-up registry."""

from __future__ import annotations

import random

from edgemeter.plans.graph import connected_domain_groups


def union_find_groups(rows):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    def union(a, b):
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)

    for domain, account, project in rows:
        union(("d", domain), ("a", account))
        union(("d", domain), ("p", project))
    members = {}
    for domain, _, _ in rows:
        members.setdefault(find(("d", domain)), set()).add(domain)
    return {d: (min(m), len(m)) for m in members.values() for d in m}


def test_groups_match_union_find(spark):
    rng = random.Random(5)
    # Made-up registry: a long chain alternating shared accounts and projects,
    # one account shared by many domains, isolated domains, and an account
    # text equal to a project text that must not link them.
    rows = []
    for i in range(30):
        rows.append((f"chain{i:02d}.test", f"acct-chain{i // 2}", f"proj-chain{(i + 1) // 2}"))
    for i in range(40):
        rows.append((f"hot{i:02d}.test", "acct-hot", f"proj-hot{i}"))
    for i in range(20):
        rows.append((f"solo{i:02d}.test", f"acct-solo{i}", f"proj-solo{i}"))
    rows.append(("same-a.test", "shared-text", "proj-x"))
    rows.append(("same-b.test", "acct-y", "shared-text"))
    rows += [rng.choice(rows) for _ in range(10)]
    registry = spark.createDataFrame(
        [(d, a, None, p) for d, a, p in rows], "domain string, account_id string, ssl_type string, project_id string"
    )
    got = {r["domain"]: (r["group_id"], r["group_size"]) for r in connected_domain_groups(registry).collect()}
    assert got == union_find_groups(rows)
    assert got["chain29.test"] == ("chain00.test", 30)
    assert got["same-a.test"] != got["same-b.test"]
