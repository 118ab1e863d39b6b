"""Streaming jobs replayed over small folders: restarts, replays, the row
cap, and agreement with the batch forms.

Log lines and posts are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import glob
import os
import shutil

import pytest
from pyspark.sql import functions as F

from quarry.operators import sessions, weblogs, windows
from quarry.streaming import account_jobs, post_jobs, session_jobs, sources, weblog_jobs
from quarry.streaming.common import REPLAY, SHUFFLE_PARTITIONS, landed_rows
from tests.compare import normalized

UTC = dt.timezone.utc
BASE = dt.datetime(2025, 6, 2, tzinfo=UTC)


def _line(i: int, status: int, ip: str = "10.0.0.1", when: dt.datetime = BASE) -> str:
    stamp = when.strftime("%d/%b/%Y:%H:%M:%S +0000")
    return f'{ip} - - [{stamp}] "GET /p{i % 5} HTTP/1.1" {status} {i} "-" "curl/8.0"'


def _write_files(spark, folder: str, batches: list[list[tuple]], schema: str) -> None:
    """One Parquet file per batch, with modification times in batch order."""
    os.makedirs(folder, exist_ok=True)
    for n, rows in enumerate(batches):
        tmp = f"{folder}-tmp{n}"
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(tmp)
        part = glob.glob(os.path.join(tmp, "part-*.parquet"))[0]
        target = os.path.join(folder, f"batch-{n:04d}.parquet")
        shutil.copy(part, target)
        os.utime(target, (1_700_000_000 + n, 1_700_000_000 + n))


def _log_batches(n_batches: int = 4, per_batch: int = 40):
    batches = []
    for b in range(n_batches):
        rows = []
        for j in range(per_batch):
            i = b * per_batch + j
            t = BASE + dt.timedelta(seconds=7 * i)
            status = 500 if (i // 30) % 2 else 200
            rows.append((i, t, _line(i, status, f"10.0.0.{i % 3}", t - dt.timedelta(minutes=i % 70))))
        if b == 1:
            rows.append(rows[0])  # a re-delivered line
        batches.append(rows)
    return batches


LOG_SCHEMA = "seq bigint, arrived_at timestamp, line string"


def test_ingest_restart_keeps_each_row_once(spark, scratch):
    batches = _log_batches()
    watched, out = f"{scratch}/in", f"{scratch}/out"
    _write_files(spark, watched, batches[:2], LOG_SCHEMA)
    stream = sources.stream_files(spark, watched, sources.ACCESS_LOG_SCHEMA, max_files_per_trigger=1)
    weblog_jobs.ingest_log(stream, out, f"{scratch}/ckpt", REPLAY).awaitTermination()
    _write_files(spark, f"{scratch}/in2", batches[2:], LOG_SCHEMA)
    for f in glob.glob(f"{scratch}/in2/*.parquet"):
        shutil.copy2(f, os.path.join(watched, "late-" + os.path.basename(f)))
    stream = sources.stream_files(spark, watched, sources.ACCESS_LOG_SCHEMA, max_files_per_trigger=1)
    weblog_jobs.ingest_log(stream, out, f"{scratch}/ckpt", REPLAY).awaitTermination()
    assert spark.read.parquet(out).count() == sum(len(b) for b in batches)


@pytest.mark.parametrize(("named", "kept_in"), [(None, 24), ("3", 3)])
def test_state_is_kept_in_few_partitions_unless_the_session_names_a_number(spark, scratch, named, kept_in):
    before = spark.conf.get(SHUFFLE_PARTITIONS)
    _write_files(spark, f"{scratch}/in", _log_batches(1), LOG_SCHEMA)
    stream = sources.stream_files(spark, f"{scratch}/in", sources.ACCESS_LOG_SCHEMA)
    try:
        spark.conf.unset(SHUFFLE_PARTITIONS)
        default = spark.conf.get(SHUFFLE_PARTITIONS)
        if named:
            spark.conf.set(SHUFFLE_PARTITIONS, named)
        weblog_jobs.hourly_status_counts(stream, f"{scratch}/out", f"{scratch}/ckpt", REPLAY).awaitTermination()
        assert spark.conf.get(SHUFFLE_PARTITIONS) == (named or default)
    finally:
        spark.conf.set(SHUFFLE_PARTITIONS, before)
    state = f"{scratch}/ckpt/state/0".removeprefix("file:")
    assert len([name for name in os.listdir(state) if name.isdigit()]) == kept_in


def test_hourly_counts_after_restart_equal_batch(spark, scratch):
    batches = _log_batches()
    watched, out = f"{scratch}/in", f"{scratch}/out"
    _write_files(spark, watched, batches[:1], LOG_SCHEMA)
    def run():
        stream = sources.stream_files(spark, watched, sources.ACCESS_LOG_SCHEMA, max_files_per_trigger=1)
        weblog_jobs.hourly_status_counts(stream, out, f"{scratch}/ckpt", REPLAY).awaitTermination()

    run()
    _write_files(spark, f"{scratch}/in2", batches[1:], LOG_SCHEMA)
    for f in glob.glob(f"{scratch}/in2/*.parquet"):
        shutil.copy2(f, os.path.join(watched, "late-" + os.path.basename(f)))
    run()
    streamed = weblog_jobs.latest_result(spark, out, weblog_jobs.HOURLY_COUNTS)
    every = spark.createDataFrame([r for b in batches for r in b], LOG_SCHEMA)
    batch = windows.hourly_status_counts(weblogs.parse_access_log(every))
    assert normalized(streamed.collect()) == normalized(batch.collect())


def test_alarm_stream_equals_batch(spark, scratch):
    rows = []
    for i in range(400):
        t = BASE + dt.timedelta(seconds=i)
        status = 500 if 100 <= i < 250 or i % 3 == 0 else 200
        rows.append((i, t, _line(i, status, when=t)))
    batches = [rows[k : k + 100] for k in range(0, 400, 100)]
    watched, state = f"{scratch}/in", f"{scratch}/alarm"
    _write_files(spark, watched, batches, LOG_SCHEMA)
    stream = sources.stream_files(spark, watched, sources.ACCESS_LOG_SCHEMA, max_files_per_trigger=1)
    weblog_jobs.error_ratio_alarm(stream, state, f"{scratch}/ckpt", trigger=REPLAY).awaitTermination()
    weblog_jobs.flush_alarm(spark, state)
    streamed = weblog_jobs.alarm_alerts(spark, state)
    from quarry.operators import alerts

    every = spark.createDataFrame(rows, LOG_SCHEMA)
    panes = windows.status_panes(weblogs.classify_status(weblogs.parse_access_log(every)))
    batch = alerts.alerts_with_cooldown(alerts.error_ratio_breaches(windows.sliding_status_totals(panes)))
    got, want = normalized(streamed.collect()), normalized(batch.collect())
    assert got == want and len(want) > 3


def test_session_stream_equals_batch(spark, scratch):
    batches = _log_batches(4, 50)
    watched, out = f"{scratch}/in", f"{scratch}/sessions"
    _write_files(spark, watched, batches, LOG_SCHEMA)
    stream = sources.stream_files(spark, watched, sources.ACCESS_LOG_SCHEMA, max_files_per_trigger=1)
    session_jobs.live_sessions(stream, out, f"{scratch}/ckpt", gap=60, trigger=REPLAY).awaitTermination()
    streamed = session_jobs.all_sessions(spark, out, gap=60)
    every = spark.createDataFrame([r for b in batches for r in b], LOG_SCHEMA)
    batch = sessions.sessionize(sessions.session_input(weblogs.parse_access_log(every)), gap=60)
    assert normalized(streamed.collect()) == normalized(batch.collect())
    newest = max(r[1] for b in batches for r in b)
    still_open = batch.where(F.col("session_end") >= F.lit(newest - dt.timedelta(seconds=60)))
    assert normalized(session_jobs.open_sessions(spark, out).collect()) == normalized(still_open.collect())


def test_sessions_join_rows_that_come_late(spark, scratch):
    seconds = [0, 900, 250, 3000, 500, 700, 2800, 5000, 4000]
    rows = [(i, BASE + dt.timedelta(seconds=s), _line(i, 200)) for i, s in enumerate(seconds)]
    _write_files(spark, f"{scratch}/in", [rows[:2], rows[2:4], rows[4:6], rows[6:]], LOG_SCHEMA)
    stream = sources.stream_files(spark, f"{scratch}/in", sources.ACCESS_LOG_SCHEMA, max_files_per_trigger=1)
    session_jobs.live_sessions(stream, f"{scratch}/out", f"{scratch}/ckpt", trigger=REPLAY).awaitTermination()
    streamed = session_jobs.all_sessions(spark, f"{scratch}/out")
    every = spark.createDataFrame(rows, LOG_SCHEMA)
    batch = sessions.sessionize(sessions.session_input(weblogs.parse_access_log(every)))
    assert normalized(streamed.collect()) == normalized(batch.collect())
    assert sorted(r.requests for r in batch.collect()) == [1, 1, 2, 5]


def test_sessions_recover_from_a_failure_inside_a_batch(spark, scratch, monkeypatch):
    batches = _log_batches(3, 30)
    _write_files(spark, f"{scratch}/in", batches, LOG_SCHEMA)

    def run():
        stream = sources.stream_files(spark, f"{scratch}/in", sources.ACCESS_LOG_SCHEMA, max_files_per_trigger=1)
        session_jobs.live_sessions(stream, f"{scratch}/out", f"{scratch}/ckpt", gap=60, trigger=REPLAY).awaitTermination()

    write, calls = session_jobs.write_batch, []

    def failing(df, root, batch_id):
        calls.append(batch_id)
        if len(calls) == 4:  # the second batch has stored its sessions but not its open list
            raise OSError("disk gone")
        write(df, root, batch_id)

    monkeypatch.setattr(session_jobs, "write_batch", failing)
    with pytest.raises(Exception, match="disk gone"):
        run()
    run()
    every = spark.createDataFrame([r for b in batches for r in b], LOG_SCHEMA)
    batch = sessions.sessionize(sessions.session_input(weblogs.parse_access_log(every)), gap=60)
    assert normalized(session_jobs.all_sessions(spark, f"{scratch}/out", gap=60).collect()) == normalized(batch.collect())


def test_log_files_load_into_typed_and_quarantine_tables(spark, scratch):
    os.makedirs(f"{scratch}/in")
    with open(f"{scratch}/in/a.log", "w", newline="") as f:
        f.write(_line(1, 200) + "\r\n" + "not a log line\n" + _line(2, 500) + "\n" + _line(2, 500) + "\n")
    lines = sources.stream_lines(spark, f"{scratch}/in")
    out, bad = f"{scratch}/out", f"{scratch}/bad"
    weblog_jobs.load_log_files(lines, out, bad, f"{scratch}/ckpt", REPLAY).awaitTermination()
    rows = sorted(weblog_jobs.loaded_log(spark, out).collect(), key=lambda r: r.status)
    assert [(r.url, r.status, r.bytes, r.referer) for r in rows] == [("/p1", 200, 1, None)] + 2 * [("/p2", 500, 2, None)]
    assert [r.line for r in spark.read.parquet(bad).collect()] == ["not a log line"]


def test_archive_stops_after_the_batch_that_crosses_the_cap(spark, scratch):
    post_schema = "seq bigint, posted_at timestamp, text string"
    sizes, batches, seq = [60, 40, 5, 7], [], 0
    for b, size in enumerate(sizes):
        second = BASE + dt.timedelta(seconds=b)
        rows = []
        for _ in range(size):
            rows.append((seq, second + dt.timedelta(microseconds=seq), f"post {seq}\nline two #tag"))
            seq += 1
        batches.append(rows)
    watched, out = f"{scratch}/in", f"{scratch}/archive"
    _write_files(spark, watched, batches, post_schema)
    def run():
        stream = sources.stream_files(spark, watched, sources.POST_SCHEMA, max_files_per_trigger=1)
        post_jobs.capped_archive(stream, out, f"{scratch}/ckpt", trigger=REPLAY).awaitTermination()

    run()
    archived = post_jobs.read_archive(spark, out)
    assert archived.count() == 105
    assert archived.select("batch_second").distinct().count() == 3
    assert archived.where(F.col("text").contains("\n")).count() == 105
    # A second run over the same checkpoint adds nothing.
    run()
    assert post_jobs.read_archive(spark, out).count() == 105
    assert post_jobs.archive_exceeded(spark, out)


def test_top_urls_since_equals_later_ticks_of_full_report(spark, scratch):
    folder = f"{scratch}/in"
    _write_files(spark, folder, _log_batches(), LOG_SCHEMA)
    lines = sources.stream_files(spark, folder, sources.ACCESS_LOG_SCHEMA, max_files_per_trigger=1)
    query = weblog_jobs.url_panes(lines, f"{scratch}/panes", f"{scratch}/ckpt", REPLAY)
    query.awaitTermination()
    since = int((BASE + dt.timedelta(seconds=400)).timestamp())
    full = weblog_jobs.top_urls_from_panes(spark, f"{scratch}/panes", window=300, k=3)
    later = full.where(F.col("tick") > F.timestamp_seconds(F.lit(since)))
    got = weblog_jobs.top_urls_from_panes(spark, f"{scratch}/panes", window=300, k=3, since=since)
    assert got.count() > 0
    assert normalized(got.collect()) == normalized(later.collect())


def test_watermarked_hourly_counts_emit_closed_hours_once(spark, scratch):
    lateness = dt.timedelta(minutes=15)
    # Logged times per batch (minutes after BASE, plus 7 s so no time sits on
    # a watermark or an hour edge); batch 4 holds a line whose hour closed
    # before the bound.
    minutes = [[10, 20, 50, 65], [55, 90, 140], [100, 150, 190, 30], [200, 80]]
    batches, seq = [], 0
    for b, group in enumerate(minutes):
        rows = []
        for m in group:
            when = BASE + dt.timedelta(minutes=m, seconds=7)
            status = 200 if seq % 3 else 404
            rows.append((seq, BASE + dt.timedelta(hours=5, seconds=b), _line(seq, status, when=when)))
            seq += 1
        batches.append(rows)
    folder = f"{scratch}/in"
    _write_files(spark, folder, batches, LOG_SCHEMA)
    lines = sources.stream_files(spark, folder, sources.ACCESS_LOG_SCHEMA, max_files_per_trigger=1)
    query = weblog_jobs.hourly_status_counts_watermarked(
        lines, f"{scratch}/out", f"{scratch}/ckpt", lateness="15 minutes", trigger=REPLAY
    )
    query.awaitTermination()
    rows = spark.read.parquet(f"{scratch}/out").collect()
    got = {(r.window_start.replace(tzinfo=UTC), r.status): r["count"] for r in rows}
    assert len(got) == len(rows)  # each hour and status emitted once
    # Model of the watermark rules: batch b emits hours whose end the
    # watermark left by batch b-1 has passed, and drops lines whose hour ended
    # at or before the watermark of the batch before that (late rows are
    # judged by their window's end, one batch behind eviction); after the last
    # batch a no-data batch emits with the final watermark.
    marks, latest, open_counts, want = [], None, {}, {}

    def emit(mark):
        for key in [k for k in open_counts if k[0] + dt.timedelta(hours=1) <= mark]:
            want[key] = open_counts.pop(key)

    seq = 0
    for b, group in enumerate(minutes):
        late_mark = marks[b - 2] if b >= 2 else None
        for m in group:
            when = BASE + dt.timedelta(minutes=m, seconds=7)
            status = "200" if seq % 3 else "404"
            seq += 1
            latest = when if latest is None else max(latest, when)
            hour = when.replace(minute=0, second=0)
            if late_mark is not None and hour + dt.timedelta(hours=1) <= late_mark:
                continue
            open_counts[(hour, status)] = open_counts.get((hour, status), 0) + 1
        if b >= 1:
            emit(marks[b - 1])
        marks.append(latest - lateness)
    emit(marks[-1])
    assert open_counts  # some hours stay open and are not reported
    assert sum(want.values()) + sum(open_counts.values()) < seq  # a line was dropped as late
    assert got == want


def test_batch_helpers_on_missing_and_gapped_roots(spark, scratch):
    from quarry.streaming.batches import batch_ids, read_batch, write_batch

    schema = "n bigint"
    root = f"{scratch}/batches"
    assert batch_ids(spark, root, schema) == []
    assert weblog_jobs.latest_result(spark, root, weblog_jobs.HOURLY_COUNTS).count() == 0
    for batch_id in (0, 2, 10):
        write_batch(spark.createDataFrame([(batch_id,)], schema), root, batch_id)
    write_batch(spark.createDataFrame([(99,)], schema), root, 2)  # a replayed batch replaces its folder
    assert batch_ids(spark, root, schema) == [0, 2, 10]
    assert [r.n for r in read_batch(spark, root, schema, 2).collect()] == [99]


def _posts(seconds: list[int]) -> list[tuple]:
    return [(i, BASE + dt.timedelta(seconds=s, microseconds=i), f"post {i}") for i, s in enumerate(seconds)]


def _archive(spark, folder: str, batches: list[list[tuple]]) -> set:
    _write_files(spark, f"{folder}/in", batches, "seq bigint, posted_at timestamp, text string")
    stream = sources.stream_files(spark, f"{folder}/in", sources.POST_SCHEMA, max_files_per_trigger=1)
    post_jobs.capped_archive(stream, f"{folder}/out", f"{folder}/ckpt", max_rows=6, trigger=REPLAY).awaitTermination()
    return {row["seq"] for row in post_jobs.read_archive(spark, f"{folder}/out").collect()}


def test_archive_keeps_seconds_that_span_batches(spark, scratch):
    rows = _posts([0, 0, 0, 1, 1, 2, 2, 2, 3, 3])
    whole = _archive(spark, f"{scratch}/one", [rows])
    assert whole == set(range(8))
    assert _archive(spark, f"{scratch}/two", [rows[:2], rows[2:]]) == whole
    assert _archive(spark, f"{scratch}/three", [rows[:4], rows[4:7], rows[7:]]) == whole


def test_agent_report_merges_a_second_that_spans_batches(spark, scratch):
    rows = [(i, BASE, _line(i, 200)) for i in range(5)]
    _write_files(spark, f"{scratch}/in", [rows[:2], rows[2:]], LOG_SCHEMA)
    stream = sources.stream_files(spark, f"{scratch}/in", sources.ACCESS_LOG_SCHEMA, max_files_per_trigger=1)
    weblog_jobs.agent_report(stream, f"{scratch}/out", f"{scratch}/ckpt", REPLAY).awaitTermination()
    assert [r["count"] for r in weblog_jobs.read_agent_report(spark, f"{scratch}/out").collect()] == [5]


def test_late_lines_land_and_late_copies_do_not(spark, scratch):
    hours = [dt.timedelta(hours=h) for h in (5, 9, 1)]
    rows = [(i, BASE + h, _line(i, 200)) for i, h in enumerate(hours)]
    _write_files(spark, f"{scratch}/in", [[rows[0], rows[0]], [rows[1]], [rows[2], rows[0]]], LOG_SCHEMA)
    stream = sources.stream_files(spark, f"{scratch}/in", sources.ACCESS_LOG_SCHEMA, max_files_per_trigger=1)
    weblog_jobs.dedupe_log(stream, f"{scratch}/out", f"{scratch}/ckpt", trigger=REPLAY).awaitTermination()
    assert sorted(r["seq"] for r in landed_rows(spark, f"{scratch}/out", LOG_SCHEMA).collect()) == [0, 1, 2]


def test_routing_forwards_lagging_partitions_once(spark, scratch):
    # Made-up accounts.
    schema = "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp"
    rows = [
        (b'"12345"', b"{}", "first_topic", p, o, BASE + dt.timedelta(hours=h))
        for p, o, h in [(0, 1, 9), (0, 2, 10), (1, 1, 2), (0, 1, 9)]
    ]
    _write_files(spark, f"{scratch}/in", [rows[:2], rows[2:]], schema)
    records = sources.stream_keyed_records(spark, f"{scratch}/in", max_files_per_trigger=1)
    allowed = spark.createDataFrame([("12345",)], "account string")
    query = account_jobs.route_accounts(records, allowed, f"{scratch}/ckpt", f"{scratch}/out", trigger=REPLAY)
    query.awaitTermination()
    found = account_jobs.read_forwarded(spark, f"{scratch}/out").collect()
    assert sorted((r["partition"], r["offset"]) for r in found) == [(0, 1), (0, 2), (1, 1)]
