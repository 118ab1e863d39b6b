"""Running totals, percentiles, funnels, clustering and merged layouts against short brute-force versions."""

from __future__ import annotations

import datetime as dt
import itertools
import random

import pytest
from pyspark.sql import functions as F

from quarry.operators import alerts, graph, sessions
from quarry.sources import files

UTC = dt.timezone.utc


@pytest.mark.parametrize("cooldown", [0, 1, 4, 10])
def test_alerts_equal_a_plain_scan(spark, cooldown):
    rng = random.Random(cooldown)
    ticks = sorted({t for t in range(40, 700) if rng.random() < (0.9 if t % 200 < 120 else 0.06)})
    expected, last = [], None
    for t in ticks:
        if last is None or t - last > cooldown:
            expected.append(t)
            last = t
    breaches = spark.createDataFrame([(t,) for t in ticks], "t long").select(
        F.timestamp_seconds("t").alias("tick"), F.lit(1).alias("success"), F.lit(2).alias("error"), F.lit(2.0).alias("ratio")
    )
    found = alerts.alerts_with_cooldown(breaches, cooldown, bucket=60).select(F.unix_seconds("tick")).collect()
    assert sorted(row[0] for row in found) == expected


def test_fragments_of_a_busy_key_merge_to_its_sessions(spark):
    rng = random.Random(4)
    rows = [
        (rng.choice(["[ERROR]"] * 5 + ["10.0.0.1", None]), dt.datetime.fromtimestamp(t * 150, UTC), i, f"/{i}")
        for i, t in enumerate(sorted(rng.sample(range(2000), 400)))
    ]
    schema = "ip string, arrived_at timestamp, seq long, url string"
    whole = sessions.session_fragments(spark.createDataFrame(rows, schema))
    parts = [sessions.session_fragments(spark.createDataFrame(rows[i::3], schema)) for i in range(3)]
    merged = sessions.merge_fragments(parts[0].union(parts[1]).union(parts[2]))
    columns = ["ip", "start", "end", "requests", "firsts"]
    assert sorted(map(str, merged.select(columns).collect())) == sorted(map(str, whole.select(columns).collect()))


def test_funnel_takes_steps_in_order(spark):
    rng = random.Random(5)
    rows, now = [], 0
    for i in range(600):
        now += rng.choice([10, 60, 100, 400])
        rows.append((rng.choice(["10.0.0.1", "10.0.0.2"]), dt.datetime.fromtimestamp(now, UTC), i, rng.choice("abcxy")))
    expected, last = {}, {}
    for ip, at, _, url in rows:
        if ip not in last or (at - last[ip][0]).total_seconds() > 300:
            visit = [at, 0]
            expected.setdefault(at.replace(minute=0, second=0), []).append(visit)
        else:
            visit = last[ip][1]
        if visit[1] < 3 and url == "abc"[visit[1]]:
            visit[1] += 1
        last[ip] = (at, visit)
    df = spark.createDataFrame(rows, "ip string, arrived_at timestamp, seq long, url string")
    got = sessions.funnel(df, {name: F.col("url") == name for name in "abc"}, bucket=600).collect()
    assert {(row["hour"].replace(tzinfo=UTC), *row[1:]) for row in got} == {
        (hour, *(sum(level >= n for _, level in visits) for n in range(4))) for hour, visits in expected.items()
    }


def test_clustering_counts_linked_neighbours(spark):
    rng = random.Random(6)
    links = {tuple(sorted(rng.sample(range(25), 2))) for _ in range(90)} | {(0, n) for n in range(1, 25)} | {(90, 91)}
    near = {}
    for a, b in links:
        near.setdefault(a, set()).add(b)
        near.setdefault(b, set()).add(a)
    edges = spark.createDataFrame([pair for a, b in links for pair in ((a, b), (b, a))], "src long, dst long")
    expected = set()
    for node, others in near.items():
        triangles = sum(b in near[a] for a, b in itertools.combinations(others, 2))
        pairs = len(others) * (len(others) - 1) / 2
        expected.add((node, len(others), triangles, triangles / pairs if pairs else None))
    assert {tuple(row) for row in graph.clustering(edges).collect()} == expected


def test_csv_layouts_are_merged_by_name(spark, tmp_path):
    """The people are made up for the test."""
    (tmp_path / "a+b [1] 50%.csv").write_text('﻿name,id,note,id\n"Li, Bo",1,x,7\n ,2,,\n', encoding="utf-8")
    (tmp_path / "b.csv").write_text("age,id\n31,3\nold,4\n")
    (tmp_path / "c.csv").write_text("")
    (tmp_path / "d.csv").write_text("friendsCount,id,_dropped_0\n5,6,y\n")
    merged = files.read_csv_by_name(spark, str(tmp_path), files.FRIENDS_CSV_SCHEMA, {"friendsCount": "friends_count"})
    assert merged.schema == files.FRIENDS_CSV_SCHEMA
    assert {tuple(row) for row in merged.collect()} == {
        (1, "Li, Bo", None, None), (2, " ", None, None), (3, None, 31, None), (4, None, None, None), (6, None, None, 5),
    }
