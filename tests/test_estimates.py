"""Jobs whose result is an estimate or a model: checked against exact
brute-force answers and their stated error bounds."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from quarry.plans import books, graph, posts, recommend, weblogs
from tests.compare import duckdb_rows


def test_distinct_ips_within_five_percent(spark, sf001):
    est = {r.hour: r.distinct_ips for r in weblogs.approx_distinct_ips_by_hour(spark, sf001).collect()}
    exact = {
        r.hour: r.n
        for r in weblogs.parsed_log(spark, sf001)
        .where("parsed AND ip IS NOT NULL")
        .groupBy(F.date_trunc("hour", "arrived_at").alias("hour"))
        .agg(F.count_distinct("ip").alias("n"))
        .collect()
    }
    assert est.keys() == exact.keys()
    for hour, n in exact.items():
        assert abs(est[hour] - n) <= 0.05 * n


def test_distinct_words_within_two_percent(spark, sf001):
    est = books.approx_distinct_words(spark, sf001).first().distinct_words
    exact = books.word_frequency(spark, sf001).count()
    assert abs(est - exact) <= 0.02 * exact


def test_bytes_quantiles_rank_error(spark, sf001):
    rows = weblogs.parsed_log(spark, sf001).where("parsed AND bytes RLIKE '^[0-9]+$'")
    values = {}
    for r in rows.select("status", F.col("bytes").cast("long").alias("b")).collect():
        values.setdefault(r.status, []).append(r.b)
    for r in weblogs.bytes_quantiles_by_status(spark, sf001).collect():
        vals = sorted(values[r.status])
        assert r.n == len(vals)
        for q, got in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            target = math.ceil(q * r.n)
            positions = [i + 1 for i, v in enumerate(vals) if v == got]
            assert positions, (r.status, q, got)
            assert min(abs(p - target) for p in positions) <= 0.01 * r.n + 1e-9


def test_heavy_hitters_bounds(spark, sf001):
    got = {r.hashtag: r.uses_estimate for r in posts.approx_top_hashtags(spark, sf001).collect()}
    tags = posts.post_hashtags(spark, sf001).groupBy("hashtag").count().collect()
    n = sum(r["count"] for r in tags)
    for r in tags:
        if r["count"] > 0.01 * n:
            assert r.hashtag in got
            assert abs(got[r.hashtag] - r["count"]) <= 0.001 * n
        if r["count"] < 0.005 * n:
            assert r.hashtag not in got


def test_pagerank_within_tenth_of_a_percent(spark, sf001):
    edges = graph.graph.undirected_edges(graph._adjacency(spark, sf001)).collect()
    nodes = sorted({e.src for e in edges})
    index = {v: i for i, v in enumerate(nodes)}
    deg = np.zeros(len(nodes))
    for e in edges:
        deg[index[e.src]] += 1
    m = np.zeros((len(nodes), len(nodes)))
    for e in edges:
        m[index[e.dst], index[e.src]] += 1.0 / deg[index[e.src]]
    exact = np.linalg.solve(np.eye(len(nodes)) - 0.85 * m, np.full(len(nodes), 0.15))
    got = {r.node_id: r.rank for r in graph.hero_pagerank(spark, sf001).collect()}
    assert set(got) == set(nodes)
    for v, i in index.items():
        assert abs(got[v] - exact[i]) <= 0.001 * exact[i]


@pytest.mark.parametrize("block", [3, graph.graph.HUB_BLOCK])
def test_pagerank_odd_shapes_within_tenth_of_a_percent(spark, block):
    # A hub with many leaves, a bipartite 4-cycle (which oscillates under plain
    # iteration), a lone pair, plus repeated and self links that must count once.
    lines = [("1 2 3 4 5 6 7 8 9 10 11 12",), ("2 1 1 1",), ("13 14 15",), ("16 13 14",),
             ("15 16 15",), ("20 21",), ("21 20 20",), ("x 5",), ("",)]
    adjacency = graph.graph.parse_adjacency(spark.createDataFrame(lines, "value string"))
    edges = graph.graph.undirected_edges(adjacency)
    pairs = {(e.src, e.dst) for e in edges.collect()}
    nodes = sorted({a for a, _ in pairs})
    index = {v: i for i, v in enumerate(nodes)}
    deg = np.zeros(len(nodes))
    for a, _ in pairs:
        deg[index[a]] += 1
    m = np.zeros((len(nodes), len(nodes)))
    for a, b in pairs:
        m[index[b], index[a]] += 1.0 / deg[index[a]]
    exact = np.linalg.solve(np.eye(len(nodes)) - 0.85 * m, np.full(len(nodes), 0.15))
    got = {r.node_id: r.rank for r in graph.graph.pagerank(edges, block=block).collect()}
    assert set(got) == set(nodes)
    for v, i in index.items():
        assert abs(got[v] - exact[i]) <= 0.001 * exact[i]


def test_links_of_a_hub_are_split_evenly(spark):
    edges = spark.range(1, 5001).selectExpr("0L AS src", "id AS dst")
    edges = edges.union(edges.select("dst", "src"))
    degree = edges.groupBy(F.col("src").alias("node_id")).agg(F.count("*").cast("double").alias("deg"))
    links = graph.graph.split_links(edges, degree, block=500)
    assert sorted(links.select("src", "dst").collect()) == sorted(edges.collect())
    sizes = {(r.src, r.block): r["count"] for r in links.groupBy("src", "block").count().collect()}
    assert {b for node, b in sizes if node == 0} == set(range(10))
    assert max(sizes.values()) < 650


def test_prediction_beats_mean_baseline(spark, sf001):
    out = recommend.movie_rating_prediction(spark, sf001)
    scores = recommend.current_scores(spark, sf001)
    held = F.pmod(F.col("user_id") + F.col("movie_id"), F.lit(10)) == 0
    mean = scores.where(~held).agg(F.avg("rating")).first()[0]
    rows = out.collect()
    assert rows
    model = math.sqrt(sum((r.rating - r.prediction) ** 2 for r in rows) / len(rows))
    base = math.sqrt(sum((r.rating - mean) ** 2 for r in rows) / len(rows))
    assert model <= 0.95 * base
    # Every held-out pair with a known user and movie is predicted once.
    train = scores.where(~held)
    expected = (
        scores.where(held)
        .join(train.select("user_id").distinct(), "user_id")
        .join(train.select("movie_id").distinct(), "movie_id")
        .count()
    )
    assert len(rows) == expected == len({(r.user_id, r.movie_id) for r in rows})


def test_recommendations_are_unrated_and_best(spark, sf001):
    recs = recommend.user_top_recommendations(spark, sf001).collect()
    _, rated = duckdb_rows(sf001, "SELECT DISTINCT user_id, movie_id FROM ratings")
    rated = set(rated)
    by_user = {}
    for r in recs:
        assert (r.user_id, r.movie_id) not in rated
        by_user.setdefault(r.user_id, []).append(r)
    for user, rows in by_user.items():
        assert sorted(r.rank for r in rows) == list(range(1, 11))
        ordered = sorted(rows, key=lambda r: r.rank)
        preds = [r.predicted_rating for r in ordered]
        assert preds == sorted(preds, reverse=True)


def test_common_picks_match_brute_force(spark, sf001):
    from quarry.operators import recommend as model

    latest = recommend.latest_ratings(spark, sf001)
    _, movie_bias, _ = model.fit_biases(latest.where("rating IS NOT NULL"))
    bias = {r.movie_id: r.movie_bias for r in movie_bias.collect()}
    order = sorted(bias, key=lambda m: (-bias[m], m))
    rated = {}
    for r in latest.select("user_id", "movie_id").collect():
        rated.setdefault(r.user_id, set()).add(r.movie_id)
    got = {}
    for r in model.top_unrated(latest.select("user_id", "movie_id"), movie_bias).collect():
        got.setdefault(r.user_id, {})[r.rank] = r.movie_id
    assert set(got) == set(rated)
    for user in rated:
        expected = [m for m in order if m not in rated[user]][:10]
        assert [got[user][k] for k in sorted(got[user])] == expected


def test_recommendations_match_brute_force(spark, sf001):
    from quarry.operators import recommend as model

    latest = recommend.latest_ratings(spark, sf001)
    mu, movie_bias, user_bias = model.fit_biases(latest.where("rating IS NOT NULL"))
    of_movie, of_user = dict(map(tuple, movie_bias.collect())), dict(map(tuple, user_bias.collect()))
    rated, rest = {}, {}
    for r in latest.select("user_id", "movie_id", "rating").collect():
        rated.setdefault(r.user_id, set()).add(r.movie_id)
        if r.rating is not None:
            rest.setdefault(r.movie_id, {})[r.user_id] = r.rating - mu - of_movie[r.movie_id] - of_user[r.user_id]

    alike = {}
    for a, left in rest.items():
        weights = []
        for b, right in rest.items():
            both = left.keys() & right.keys()
            if a != b and len(both) >= model.TASTE_CO_RATERS:
                norm = math.sqrt(sum(left[u] ** 2 for u in both) * sum(right[u] ** 2 for u in both))
                cosine = sum(left[u] * right[u] for u in both) / norm
                weights.append((cosine * len(both) / (len(both) + model.TASTE_SHRINKAGE), b))
        alike[a] = sorted((w for w in weights if w[0] > 0), key=lambda w: (-w[0], w[1]))[: model.NEIGHBOURS]

    got = {}
    for r in recommend.user_top_recommendations(spark, sf001).collect():
        got.setdefault(r.user_id, {})[r.rank] = (r.movie_id, r.predicted_rating)
    # Every user with a rating that is not null gets picks.
    assert set(got) == set(of_user)
    for user, picks in got.items():
        votes = {}
        for movie, links in alike.items():
            if user in rest[movie]:
                for weight, other in links:
                    votes.setdefault(other, []).append((weight, rest[movie][user]))
        predicted = {}
        for movie in of_movie.keys() - rated[user]:
            near = votes.get(movie, [])
            taste = sum(w * r for w, r in near) / (sum(w for w, _ in near) + 1)
            predicted[movie] = mu + of_movie[movie] + of_user[user] + taste
        best = sorted(predicted.values(), reverse=True)[:10]
        assert [picks[k][1] for k in sorted(picks)] == pytest.approx(best)
        assert all(predicted[movie] == pytest.approx(value) for movie, value in picks.values())


def test_recommendations_follow_each_users_taste(spark):
    """Made-up users of two camps, who each like the films of one kind and dislike those of the other."""
    from quarry.operators import recommend as model

    rows = []
    for user in range(60):
        for movie in range(20):
            if (user + movie // 2) % 5:
                rows.append((user, movie, 5.0 if user % 2 == movie % 2 else 1.0))
    rows += [(99, 3, None), (98, 2, 5.0)]
    latest = spark.createDataFrame(rows, "user_id bigint, movie_id bigint, rating double")
    picks = model.personal_top(latest, 2).collect()
    seen = {(u, m) for u, m, _ in rows}
    assert {p.user_id for p in picks} == set(range(60)) | {98}
    for pick in picks:
        assert (pick.user_id, pick.movie_id) not in seen
        assert pick.movie_id % 2 == pick.user_id % 2
    assert model.personal_top(latest.where("false"), 2).collect() == []
