"""Each stateful stream job, stopped by a failure between the writes of a batch and
started again, ends with the result of a run without one.

Log lines, posts and accounts are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from quarry.operators import text, windows
from quarry.streaming import account_jobs, common, live_reports, post_jobs, session_jobs, sources, timing_jobs, weblog_jobs
from quarry.streaming.common import REPLAY, landed_rows
from tests.compare import normalized
from tests.test_streams import BASE, LOG_SCHEMA, _line, _write_files

POSTS = "seq bigint, posted_at timestamp, text string"
RECORDS = "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp"


def at(second: int) -> dt.datetime:
    return BASE + dt.timedelta(seconds=second)


def log_batches() -> list[list[tuple]]:
    rng = random.Random(3)
    rows = []
    for i in range(360):
        logged = at(i - 60 * rng.randint(0, 90))
        rows.append((i, at(i), _line(i, 500 if i % 3 else 200, f"10.0.0.{rng.randint(1, 4)}", logged)))
    return [rows[:120], rows[120:240], rows[240:] + rows[:5]]


def post_batches() -> list[list[tuple]]:
    rows = [(i, at(i // 3), f"post {'x' * (i % 7)} #tag{i % 4} #t") for i in range(90)]
    rows[7] = (7, at(2), None)
    return [rows[:31], rows[31:62], rows[62:]]  # seconds lie in two batches


def record_batches() -> list[list[tuple]]:
    rows = [(b'"12345"' if i % 2 else b'"54321"', b"{}", "first_topic", i % 2, i, at(i)) for i in range(30)]
    return [rows[:10], rows[5:20], rows[15:]]


#: Rows and schema of the input, the module whose writes fail, the job, and what reads its result.
JOBS = {
    "top URLs": (log_batches, LOG_SCHEMA, live_reports, weblog_jobs.live_top_urls, weblog_jobs.TOP_URLS.read),
    "trending hashtags": (post_batches, POSTS, live_reports, post_jobs.live_trending, post_jobs.TRENDING.read),
    "post lengths": (post_batches, POSTS, live_reports, post_jobs.live_post_length, live_reports.published_lengths),
    "hourly counts": (
        log_batches, LOG_SCHEMA, weblog_jobs, weblog_jobs.hourly_status_counts,
        lambda spark, root: weblog_jobs.latest_result(spark, root, weblog_jobs.HOURLY_COUNTS),
    ),
    "error alarm": (log_batches, LOG_SCHEMA, weblog_jobs, weblog_jobs.error_ratio_alarm, weblog_jobs.alarm_alerts),
    "agent report": (log_batches, LOG_SCHEMA, weblog_jobs, weblog_jobs.agent_report, weblog_jobs.read_agent_report),
    "sessions": (log_batches, LOG_SCHEMA, session_jobs, session_jobs.live_sessions, session_jobs.all_sessions),
    "archive": (post_batches, POSTS, post_jobs, post_jobs.capped_archive, post_jobs.read_archive),
    "distinct lines": (
        log_batches, LOG_SCHEMA, common, weblog_jobs.dedupe_log, lambda spark, root: landed_rows(spark, root, LOG_SCHEMA),
    ),
    "account routing": (record_batches, RECORDS, common, None, account_jobs.read_forwarded),
}


def run(spark, name: str, folder: str, root: str) -> None:
    _, schema, _, job, _ = JOBS[name]
    if schema == RECORDS:
        records = sources.stream_keyed_records(spark, folder, max_files_per_trigger=1)
        allowed = spark.createDataFrame([("12345",)], "account string")
        query = account_jobs.route_accounts(records, allowed, f"{root}-ckpt", root, trigger=REPLAY)
    else:
        declared = sources.POST_SCHEMA if schema == POSTS else sources.ACCESS_LOG_SCHEMA
        query = job(sources.stream_files(spark, folder, declared, max_files_per_trigger=1), root, f"{root}-ckpt", trigger=REPLAY)
    query.awaitTermination()


@pytest.mark.parametrize("name", JOBS)
def test_failure_inside_a_batch_changes_nothing(spark, scratch, monkeypatch, name):
    make, schema, module, _, read = JOBS[name]
    _write_files(spark, f"{scratch}/in", make(), schema)
    write, batches = module.write_batch, []

    def counting(*args, **options):
        batches.append(args[2])
        write(*args, **options)

    monkeypatch.setattr(module, "write_batch", counting)
    run(spark, name, f"{scratch}/in", f"{scratch}/whole")
    expected = normalized(read(spark, f"{scratch}/whole").collect())
    assert expected

    fail_after = batches.index(1) + 1  # the first write of the second batch
    batches.clear()

    def failing(*args, **options):
        counting(*args, **options)
        if len(batches) == fail_after:
            raise OSError("disk gone")

    monkeypatch.setattr(module, "write_batch", failing)
    with pytest.raises(Exception, match="disk gone"):
        run(spark, name, f"{scratch}/in", f"{scratch}/stopped")
    run(spark, name, f"{scratch}/in", f"{scratch}/stopped")
    assert batches.count(1) > 1  # the batch ran again
    assert normalized(read(spark, f"{scratch}/stopped").collect()) == expected


def test_live_reports_equal_the_batch_report(spark, scratch):
    """Every tick once, also where a second lies in two batches or a row comes late."""
    batches = post_batches()
    _write_files(spark, f"{scratch}/in", batches, POSTS)
    run(spark, "trending hashtags", f"{scratch}/in", f"{scratch}/top")
    post_jobs.TRENDING.settle(spark, f"{scratch}/top")
    post_jobs.TRENDING.settle(spark, f"{scratch}/top")  # nothing is left to report
    every = spark.createDataFrame([row for batch in batches for row in batch], POSTS)
    panes = windows.key_panes(text.extract_hashtags(every, ["posted_at"]), F.col("hashtag"), "posted_at", "hashtag")
    expected = windows.top_k_sliding(panes, "hashtag", 300, 10, count_name="uses")
    assert normalized(post_jobs.TRENDING.read(spark, f"{scratch}/top").collect()) == normalized(expected.collect())

    late = [[(1, at(0), "#a"), (2, at(9), "#b")], [(3, at(5), "#a"), (4, at(20), "#b")]]
    _write_files(spark, f"{scratch}/late", late, POSTS)
    run(spark, "trending hashtags", f"{scratch}/late", f"{scratch}/after")
    found = {(row["tick"].second, row["hashtag"]): row["uses"] for row in post_jobs.TRENDING.read(spark, f"{scratch}/after").collect()}
    assert (found[9, "#a"], found[10, "#a"], found[20, "#a"]) == (1, 2, 2)


def test_hourly_counts_write_what_changed(spark, scratch):
    rows = [(i, at(i), _line(i, 200 + i % 50, when=at(3600 * (i // 50)))) for i in range(150)]
    late = [(200, at(200), _line(200, 200, when=at(0)))]
    _write_files(spark, f"{scratch}/in", [rows, late], LOG_SCHEMA)
    run(spark, "hourly counts", f"{scratch}/in", f"{scratch}/out")
    stored = spark.read.parquet(f"{scratch}/out").groupBy("batch_id").count().collect()
    assert {row["batch_id"]: row["count"] for row in stored} == {0: 150, 1: 1}
    counts = weblog_jobs.latest_result(spark, f"{scratch}/out", weblog_jobs.HOURLY_COUNTS)
    assert sorted(row["count"] for row in counts.collect()) == [1] * 149 + [2]


def timing_rows() -> tuple[list[tuple], list[tuple], dict[int, int | None]]:
    """Lines, reports (some too early, too late, missing or without a value) and the time that belongs to each line."""
    rng = random.Random(8)
    lines = [(i, at(20 * i), _line(i, 200, when=at(0))) for i in range(200)]
    reports, expected = [], dict.fromkeys(range(200))
    for i in range(0, 200, 2):
        late = rng.choice([-601, -600, -30, 0, 5, 600, 601])
        time = rng.choice([None, -1, 10 * i])
        reports.append((i, at(20 * i + late), time))
        if abs(late) <= 600:
            expected[i] = time
    return lines, sorted(reports, key=lambda row: row[1]), expected


@pytest.mark.parametrize("cuts", [(1, 1), (2, 5), (4, 3)])
def test_response_times_however_the_feeds_are_cut(spark, scratch, monkeypatch, cuts):
    lines, reports, expected = timing_rows()

    def write(rows, n, name, schema):
        size = -(-len(rows) // n)
        batches = [rows[i : i + size] for i in range(0, len(rows), size)]
        batches[-1] = batches[-1] + batches[-1][:3]  # delivered again
        _write_files(spark, f"{scratch}/{name}", batches, schema)

    write(lines, cuts[0], "lines", LOG_SCHEMA)
    write(reports, cuts[1], "reports", "seq bigint, reported_at timestamp, duration_us bigint")

    def start():
        timing_jobs.live_request_timings(
            sources.stream_files(spark, f"{scratch}/lines", sources.ACCESS_LOG_SCHEMA, max_files_per_trigger=1),
            sources.stream_files(spark, f"{scratch}/reports", timing_jobs.TIME_REPORT_SCHEMA, max_files_per_trigger=1),
            f"{scratch}/out", f"{scratch}/ckpt", trigger=REPLAY,
        ).awaitTermination()

    write_batch = timing_jobs.write_batch

    def failing(*args, **options):
        write_batch(*args, **options)
        if args[2] == min(1, cuts[0] - 1):
            raise OSError("disk gone")

    with monkeypatch.context() as patch, pytest.raises(Exception, match="disk gone"):
        patch.setattr(timing_jobs, "write_batch", failing)
        start()
    start()
    found = timing_jobs.request_timings(spark, f"{scratch}/out", f"{scratch}/ckpt").collect()
    assert len(found) == 200
    assert {row["seq"]: row["duration_us"] for row in found} == expected
