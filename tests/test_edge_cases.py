"""Small hand-built inputs for each documented behaviour.

Log lines, keys and posts below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import time

from pyspark.sql import functions as F

from quarry.functions.strings import split_keep_leading, strip_low, utf16_length, word_tokens
from quarry.operators import alerts, graph, recommend, sessions, tables, text, weblogs, windows
from quarry.sources import files

UTC = dt.timezone.utc


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_word_tokens_follow_java_split(spark):
    df = spark.createDataFrame([('"Hi," she said.',), ("",), ("...",), ("café",), (None,)], "value string")
    got = [r[0] for r in df.select(word_tokens("value")).collect()]
    assert got == [["", "hi", "she", "said"], [""], [], ["caf"], None]


def test_split_and_trim_helpers(spark):
    df = spark.createDataFrame([("a,,b,,",), (" \t x \r",)], "s string")
    got = df.select(split_keep_leading("s", ","), strip_low("s")).collect()
    assert got[0][0] == ["a", "", "b"]
    assert got[1][1] == "x"


def test_utf16_length_counts_surrogate_pairs(spark):
    df = spark.createDataFrame([("a😀",), ("ab",), ("",)], "s string")
    assert [r[0] for r in df.select(utf16_length("s")).collect()] == [3, 2, 0]


def test_read_fields_drops_header_words_and_nulls_bad_numbers(spark):
    lines = spark.createDataFrame([("1,2,unrating,3",), ("1,2,x,3",), ("4,5,3.5,6",), ("7,,",)], "value string")
    out = files.read_fields(
        lines, [("u", "bigint"), ("m", "bigint"), ("r", "double"), ("t", "bigint")], drop_containing="rating"
    )
    assert rows(out) == [(1, 2, None, 3), (4, 5, 3.5, 6), (7, None, None, None)]


def test_histogram_null_group_counts_zero(spark):
    df = spark.createDataFrame([(1.0,), (None,), (2.0,), (1.0,)], "rating double")
    assert rows(tables.value_histogram(df, "rating")) == [(None, 0), (1.0, 2), (2.0, 1)]


def test_title_lookup_one_row_per_id_and_missing_is_null(spark):
    movies = spark.createDataFrame([(7, "Heist, The (1999)"), (7, "Another"), (8, None)], "movie_id bigint, title string")
    counts = spark.createDataFrame([(7, 3), (8, 1), (9, 2)], "movie_id bigint, ratings bigint")
    out = tables.attach_labels(counts, tables.title_lookup(movies), "movie_id").orderBy("movie_id")
    assert rows(out) == [(7, 3, "Heist, The (1999)"), (8, 1, None), (9, 2, None)]


def test_latest_rating_prefers_time_then_non_null_score(spark):
    df = spark.createDataFrame(
        [(1, 1, 3.0, 10), (1, 1, None, 20), (1, 1, 2.0, 20), (2, 1, None, 5)],
        "user_id bigint, movie_id bigint, rating double, rated_at bigint",
    )
    out = tables.latest_by(df, ["user_id", "movie_id"], ["rated_at"], ["rating"]).orderBy("user_id")
    assert rows(out) == [(1, 1, 20, 2.0), (2, 1, 5, None)]


def test_degrees_by_neighbours_and_by_characters(spark):
    lines = spark.createDataFrame([("1 22 333",), ("1 4",), ("5",), ("# junk",), ("",), ("x 1",)], "value string")
    adj = graph.parse_adjacency(lines)
    assert sorted(rows(graph.node_degree(adj, "neighbours"))) == [(1, 3), (5, 0)]
    assert sorted(rows(graph.node_degree(adj, "line_chars"))) == [(1, 9), (5, 0)]


def test_colour_filters(spark):
    df = spark.createDataFrame(
        [("a", "Brown", 1), ("b", "brown", 2), ("c", "Brownish", 3), ("d", None, 4), ("e", " Brown", 5), ("f", "BROWN", 6)],
        "name string, color string, model bigint",
    )
    assert [r.name for r in tables.filter_like(df, "color", "Brown").collect()] == ["a"]
    assert sorted(r.name for r in tables.filter_ignore_case(df, "color", "brown").collect()) == ["a", "b", "f"]


LINES = [
    '10.0.0.1 - - [29/Nov/2015:03:50:05 +0530] "GET /a HTTP/1.1" 200 17 "-" "curl/8.0"',
    'host.example - - [29/Nov/2015:03:50:05 +0000] "GET /a HTTP/1.1" 200 17 "-" "curl/8.0"',
    ' - - [32/Nov/2015:03:50:05 +0000] "GET /b" 500 - "-" "Mozilla/5.0 (en-US)"',
    '10.0.0.2 - - [29/Nov/2015:03:50:05 +0000] "GET /c HTTP/1.1 " 503 5 "-"',
    '10.0.0.3 - - [1/Nov/2015:03:50:05 +0000] "-" 404 5 "-" "-"',
]


def _logs(spark):
    data = [(i, dt.datetime(2015, 11, 29, tzinfo=UTC), line) for i, line in enumerate(LINES)]
    return weblogs.parse_access_log(spark.createDataFrame(data, "seq bigint, arrived_at timestamp, line string"))


def test_log_parse_marks_bad_lines_and_null_ip(spark):
    got = {r.seq: r for r in _logs(spark).collect()}
    assert got[0].parsed and got[0].ip == "10.0.0.1" and got[0].date_time == "[29/Nov/2015:03:50:05 +0530]"
    assert not got[1].parsed and got[1].ip is None and got[1].agent is None
    assert got[2].parsed and got[2].ip is None and got[2].bytes == "-"
    assert not got[3].parsed


def test_request_urls_strict_and_lenient(spark):
    got = {r.seq: (r.url_strict, r.url_lenient) for r in weblogs.request_urls(_logs(spark)).collect()}
    assert got == {
        0: ("/a", "/a"),
        1: ("[ERROR]", "[ERROR]"),
        2: ("[ERROR]", "/b"),
        3: ("[ERROR]", "[ERROR]"),
        4: ("[ERROR]", "[ERROR]"),
    }


def test_event_time_with_and_without_offset(spark):
    got = {r.seq: (r.event_time, r.event_time_utc) for r in weblogs.log_event_time(_logs(spark)).collect()}
    assert got[0] == (dt.datetime(2015, 11, 29, 3, 50, 5), dt.datetime(2015, 11, 28, 22, 20, 5))
    assert got[2] == (None, None)
    assert got[4] == (None, None)


def test_agent_filter_drops_hyphens_and_blanks(spark):
    got = sorted(r.agent for r in weblogs.filter_agents(_logs(spark)).collect())
    assert got == ["[ERROR]", "[ERROR]", "curl/8.0"]


def test_status_classes(spark):
    got = {r.seq: r["class"] for r in weblogs.classify_status(_logs(spark)).collect()}
    assert got == {0: "SUCCESS", 1: "OTHER", 2: "ERROR", 3: "OTHER", 4: "OTHER"}


def test_one_event_counts_for_exactly_the_window(spark):
    panes = spark.createDataFrame([("u", 0, 1)], "url string, s bigint, n bigint")
    got = sorted(r.tick for r in windows.sliding_counts(panes, "url", 300, bucket=3600).collect())
    assert got == list(range(1, 301))


def test_breach_rule_is_strict(spark):
    t = [dt.datetime(2025, 1, 1, 0, 0, i, tzinfo=UTC) for i in range(4)]
    totals = spark.createDataFrame(
        [(t[0], 60, 40), (t[1], 100, 50), (t[2], 100, 51), (t[3], 0, 101)], "tick timestamp, success bigint, error bigint"
    )
    got = rows(alerts.error_ratio_breaches(totals).orderBy("tick"))
    assert [(r[1], r[2]) for r in got] == [(100, 51), (0, 101)]
    assert got[1][3] is None


def test_cooldown_counts_from_last_alert(spark):
    base = dt.datetime(2025, 1, 1, tzinfo=UTC)
    data = [(base + dt.timedelta(seconds=i), 1, 1, 1.0) for i in range(26)]
    breaches = spark.createDataFrame(data, "tick timestamp, success bigint, error bigint, ratio double")
    got = sorted(r.tick for r in alerts.alerts_with_cooldown(breaches).collect())
    assert got == [base.replace(tzinfo=None) + dt.timedelta(seconds=s) for s in (0, 11, 22)]


def _hits(spark, seconds, ip="1.1.1.1"):
    base = dt.datetime(2025, 1, 1, tzinfo=UTC)
    data = [(ip, base + dt.timedelta(seconds=s), i, f"/u{i}") for i, s in enumerate(seconds)]
    return spark.createDataFrame(data, "ip string, arrived_at timestamp, seq bigint, url string")


def test_sessions_split_after_more_than_gap(spark):
    got = sorted(rows(sessions.sessionize(_hits(spark, [0, 300, 601])).select("requests")))
    assert got == [(1,), (2,)]


def test_session_keeps_first_ten_urls(spark):
    out = sessions.sessionize(_hits(spark, list(range(12)))).first()
    assert out.requests == 12 and out.urls == [f"/u{i}" for i in range(10)]


def test_hashtags_keep_case_and_punctuation(spark):
    posts = spark.createDataFrame([(1, "#A #a #a, # x#y"), (2, None)], "seq bigint, text string")
    got = sorted(r.hashtag for r in text.extract_hashtags(posts, ["seq"]).collect())
    assert got == ["#", "#A", "#a", "#a,"]


def test_length_stats_in_utf16_units(spark):
    posts = spark.createDataFrame([("a😀",), ("ab",), (None,)], "text string")
    assert rows(text.text_length_stats(posts)) == [(2, 5, 2, 3)]
    empty = spark.createDataFrame([(None,)], "text string")
    assert rows(text.text_length_stats(empty)) == [(0, 0, None, None)]


def test_co_rating_pairs_with_split_users_match_brute_force(spark):
    import itertools
    import random

    from quarry.operators import recommend as model

    # Users with up to 12 movies and a pair block of 3, so most users are split.
    rng = random.Random(7)
    rows = [
        (u, m, float(rng.randint(1, 5)))
        for u in range(1, 30)
        for m in rng.sample(range(1, 16), rng.randint(1, 12))
    ]
    got = {
        (r.movie_a, r.movie_b): (r.co_raters, r.dot, r.norm_a, r.norm_b)
        for r in model.co_rating_pairs(spark.createDataFrame(rows, "user_id bigint, movie_id bigint, rating double"), block=3).collect()
    }
    by_user = {}
    for u, m, r in rows:
        by_user.setdefault(u, {})[m] = r
    want = {}
    for movies in by_user.values():
        for a, b in itertools.combinations(sorted(movies), 2):
            n, dot, na, nb = want.get((a, b), (0, 0.0, 0.0, 0.0))
            ra, rb = movies[a], movies[b]
            want[(a, b)] = (n + 1, dot + ra * rb, na + ra * ra, nb + rb * rb)
    assert got == want


def test_pair_sums_in_small_portions_match_brute_force(monkeypatch):
    import itertools

    import numpy as np

    from quarry.operators import recommend as model

    rng = np.random.default_rng(3)
    cells = np.unique(rng.integers(0, 30 * 25, 500))
    user, movie, rating = cells // 25, cells % 25 * 7, rng.integers(1, 6, len(cells)).astype(float)
    by_movie = {m: dict(zip(user[movie == m], rating[movie == m])) for m in np.unique(movie)}

    def wanted(pairs):
        sums = {}
        for a, b in pairs:
            x, y = by_movie[a], by_movie[b]
            both = [(x[u], y[u]) for u in x.keys() & y.keys()]
            if len(both) >= 9:
                sums[a, b] = (len(both), *(sum(v) for v in zip(*((p * q, p * p, q * q) for p, q in both))))
        return sums

    low = movie < 70
    one, two = ((user[rows], movie[rows], rating[rows]) for rows in (low, ~low))
    for portion in (1, 40, 10_000):
        monkeypatch.setattr(model, "PAIRS_AT_ONCE", portion)
        for same, left, right, pairs in (
            (True, (user, movie, rating), (user, movie, rating), itertools.combinations(by_movie, 2)),
            (False, one, two, itertools.product(np.unique(one[1]), np.unique(two[1]))),
        ):
            a, b, sums = model._pair_sums(left, right, same, 9)
            assert dict(zip(zip(a, b), map(tuple, sums.T), strict=True)) == wanted(pairs)


def test_separation_from_a_node_without_links(spark):
    edges = spark.createDataFrame([(1, 2), (2, 1)], "src bigint, dst bigint")
    got = {r.node_id: r.hops for r in graph.separation_degrees(edges, 7).collect()}
    assert got == {7: 0}


def test_pagerank_of_a_graph_without_links_is_empty(spark):
    edges = spark.createDataFrame([], "src bigint, dst bigint")
    assert graph.pagerank(edges).count() == 0


def test_long_runs_of_separators_split_fast(spark):
    lines = spark.createDataFrame([("-" * 100_000 + "a",), ("b" + "-" * 100_000,)], "value string")
    start = time.perf_counter()
    assert [r[0] for r in lines.select(word_tokens("value")).collect()] == [["", "a"], ["b"]]
    assert time.perf_counter() - start < 5


def test_movie_that_all_rated_zero_has_no_similarity(spark):
    ratings = spark.createDataFrame(
        [(u, m, 0.0 if m == 1 else 3.0) for u in range(3) for m in (1, 2)], "user_id long, movie_id long, rating double"
    )
    pairs = recommend.similar_movies(ratings, min_co_raters=2).collect()
    assert [(r["co_raters"], r["similarity"]) for r in pairs] == [(3, None)]


def test_global_rank_without_exchange_reuse(spark):
    rows = spark.range(5000).select("id", F.rand(1).alias("x"), F.rand(2).alias("other"))
    spark.conf.set("spark.sql.exchange.reuse", "false")
    try:
        ranked = recommend.global_rank(rows, [F.col("x")], partitions=7)
        assert ranked.select("rank").distinct().count() == 5000
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")
