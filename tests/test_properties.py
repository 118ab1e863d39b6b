"""Window, alert and session operators against short brute-force models on
random inputs, with small buckets so results cross bucket edges."""

from __future__ import annotations

import datetime as dt
import random

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from quarry.operators import alerts, sessions, windows

UTC = dt.timezone.utc
SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))


@SETTINGS
@given(st.lists(st.tuples(st.sampled_from("abc"), st.integers(0, 400), st.integers(1, 3)), min_size=1, max_size=40))
def test_sliding_counts_match_brute_force(spark, panes):
    window = 50
    df = spark.createDataFrame(panes, "k string, s bigint, n bigint")
    got = {(r.k, r.tick): r.n for r in windows.sliding_counts(df, "k", window, bucket=60).collect()}
    want = {}
    for k, s, n in panes:
        for t in range(s + 1, s + window + 1):
            want[(k, t)] = want.get((k, t), 0) + n
    assert got == want


@SETTINGS
@given(st.integers(0, 10_000))
def test_top_k_sliding_matches_brute_force(spark, seed):
    # Dense panes with many tied counts, so the span floors prune pieces.
    rng = random.Random(seed)
    window, k, span = 20, 3, 7
    panes = [
        (key, s, rng.randint(1, 2))
        for key in "abcdefgh"
        for s in range(0, 120)
        if rng.random() < (0.9 if key < "e" else 0.15)
    ]
    df = spark.createDataFrame(panes, "k string, s bigint, n bigint")
    got = {
        (int(r.tick.replace(tzinfo=UTC).timestamp()), r.rank): (r.k, r["count"])
        for r in windows.top_k_sliding(df, "k", window, k, span=span).collect()
    }
    totals = {}
    for key, s, n in panes:
        for t in range(s + 1, s + window + 1):
            totals[(t, key)] = totals.get((t, key), 0) + n
    want = {}
    for t in sorted({t for t, _ in totals}):
        ranked = sorted(((-c, key) for (tt, key), c in totals.items() if tt == t))[:k]
        for i, (c, key) in enumerate(ranked, start=1):
            want[(t, i)] = (key, -c)
    assert got == want


@SETTINGS
@given(st.sets(st.integers(0, 300), min_size=1, max_size=80))
def test_cooldown_matches_loop(spark, ticks):
    base = dt.datetime(2025, 1, 1, tzinfo=UTC)
    data = [(base + dt.timedelta(seconds=t), 1, 1, 1.0) for t in ticks]
    df = spark.createDataFrame(data, "tick timestamp, success bigint, error bigint, ratio double")
    got = sorted(int((r.tick - base.replace(tzinfo=None)).total_seconds()) for r in alerts.alerts_with_cooldown(df, 10, bucket=30).collect())
    want, last = [], None
    for t in sorted(ticks):
        if last is None or t - last > 10:
            want.append(t)
            last = t
    assert got == want


@settings(max_examples=20, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.integers(0, 10_000))
def test_sessions_match_brute_force(spark, seed):
    rnd = random.Random(seed)
    base = dt.datetime(2025, 1, 1, tzinfo=UTC)
    data, t = [], 0
    for i in range(60):
        t += rnd.choice([0, 1, 30, 299, 300, 301, 900])
        ip = rnd.choice(["a", "b", None])
        data.append((ip, base + dt.timedelta(seconds=t), i, f"/p{i % 7}"))
        if rnd.random() < 0.3:
            data.append(data[-1])  # an exact re-delivery
    df = spark.createDataFrame(data, "ip string, arrived_at timestamp, seq bigint, url string")
    got = sorted(
        (r.ip or "", r.session_start, r.session_end, r.requests, tuple(r.urls))
        for r in sessions.sessionize(df, gap=300, max_urls=3, bucket=120).collect()
    )
    want = []
    for key in {d[0] for d in data}:
        mine = sorted((d for d in data if d[0] == key), key=lambda d: (d[1], d[2]))
        cur = []
        for d in mine:
            if cur and (d[1] - cur[-1][1]).total_seconds() > 300:
                want.append(cur)
                cur = []
            cur.append(d)
        want.append(cur)
    want = sorted(
        (s[0][0] or "", s[0][1].replace(tzinfo=None), s[-1][1].replace(tzinfo=None), len(s), tuple(d[3] for d in s[:3]))
        for s in want
    )
    assert got == want


def _union_find_components(nodes, pairs):
    parent = {v: v for v in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in pairs:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    members = {}
    for v in nodes:
        members.setdefault(find(v), []).append(v)
    return {v: min(group) for group in members.values() for v in group}


@SETTINGS
@given(st.integers(0, 10_000))
def test_connected_components_match_union_find(spark, seed):
    from quarry.operators import graph

    # Random links plus a long chain in shuffled order (a large diameter),
    # isolated nodes and repeated links.
    rng = random.Random(seed)
    n = rng.choice([12, 40, 90])
    nodes = list(range(1, n + 1))
    pairs = [(rng.randint(1, n), rng.randint(1, n)) for _ in range(rng.randint(0, n // 2))]
    chain = rng.sample(nodes, rng.randint(2, n))
    pairs += list(zip(chain, chain[1:])) + pairs[:3]
    edges = spark.createDataFrame(pairs + [(b, a) for a, b in pairs], "src bigint, dst bigint")
    node_df = spark.createDataFrame([(v,) for v in nodes], "node_id bigint")
    got = {r.node_id: r.component for r in graph.connected_components(node_df, edges).collect()}
    assert got == _union_find_components(nodes, pairs)


@SETTINGS
@given(st.integers(0, 10_000))
def test_separation_degrees_match_breadth_first_search(spark, seed):
    from collections import deque

    from quarry.operators import graph

    rng = random.Random(seed)
    n = rng.choice([10, 40])
    pairs = [(rng.randint(1, n), rng.randint(1, n)) for _ in range(rng.randint(0, n))]
    chain = rng.sample(range(1, n + 1), rng.randint(2, n))
    pairs = [(a, b) for a, b in pairs + list(zip(chain, chain[1:])) if a != b]
    start = chain[0]
    links = {}
    for a, b in pairs:
        links.setdefault(a, set()).add(b)
        links.setdefault(b, set()).add(a)
    want, queue = {start: 0}, deque([start])
    while queue:
        v = queue.popleft()
        for w in links.get(v, ()):
            if w not in want:
                want[w] = want[v] + 1
                queue.append(w)
    edges = spark.createDataFrame(pairs + [(b, a) for a, b in pairs], "src bigint, dst bigint").distinct()
    got = {r.node_id: r.hops for r in graph.separation_degrees(edges, start).collect()}
    assert got == want
