"""How often jobs over large logs match, sort and shuffle their rows, on made-up rows."""

from __future__ import annotations

import re

from pyspark.sql import functions as F

from quarry.operators import sessions, weblogs, windows


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _shuffles(df) -> int:
    return len(re.findall(r"\bExchange (?:hash|range|single)", _plan(df), re.IGNORECASE))


def test_a_log_line_is_matched_once(spark):
    good = '10.0.0.1 - - [02/Jun/2025:00:00:00 +0000] "GET / HTTP/1.1" 200 5 "-" "agent"'
    eight_feeds = "\n".join("abcdefghi")
    lines = spark.createDataFrame([(good,), (good + "\n",), (eight_feeds,), ("",), (None,)], "line string")
    parsed = weblogs.parse_access_log(lines)
    assert [(r.parsed, r.ip, r.agent) for r in parsed.collect()] == [
        (True, "10.0.0.1", "agent"), (False, None, None), (False, None, None), (False, None, None), (None, None, None),
    ]
    optimized = parsed._jdf.queryExecution().optimizedPlan().toString()
    assert len(re.findall(r"regexp_replace\(|RLIKE", optimized)) == 1


def test_window_counts_take_one_shuffle(spark):
    panes = spark.createDataFrame([("a", 50, 2), ("a", 50, 1), ("a", 55, 1), (None, 50, 9)], "k string, s bigint, n bigint")
    runs = windows.count_segments(panes, "k", 20, bucket=60)
    assert _shuffles(runs) == 1
    assert sorted(map(tuple, runs.collect())) == [("a", 51, 56, 3), ("a", 56, 60, 4), ("a", 60, 71, 4), ("a", 71, 76, 1)]


def test_hourly_fragments_take_one_shuffle_and_merge_to_sessions(spark):
    # Runs across the hour, ties, copies, rows without a key and a run of more rows than URLs are kept.
    seconds = [*range(3500, 3700, 10), 3500, 4100, 7190, 7210, 7210, 9000]
    rows = spark.createDataFrame(
        [(ip, t, seq % 23, f"/{t}") for ip in ("a", None) for seq, t in enumerate(seconds)],
        "ip string, t bigint, seq bigint, url string",
    ).withColumn("arrived_at", F.timestamp_seconds("t"))
    parts = sessions.hourly_fragments(rows)
    assert _shuffles(parts) == 1
    got = sessions.as_sessions(sessions.merge_fragments(parts)).collect()
    assert sorted(got, key=str) == sorted(sessions.sessionize(rows).collect(), key=str)
    assert len(got) == 8
    once = sessions.merge_fragments(parts, few_an_hour=True)
    assert _shuffles(once) == 2
    assert sorted(sessions.as_sessions(once).collect(), key=str) == sorted(got, key=str)
