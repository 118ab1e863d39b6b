"""Log jobs over plain text files: each line keeps its number however the files are read.

Log lines are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import os

import pytest

from quarry.operators import alerts, sessions, weblogs, windows
from quarry.streaming import session_jobs, sources, weblog_jobs
from quarry.streaming.common import REPLAY, landed_rows
from tests.compare import normalized
from tests.test_streams import BASE, LOG_SCHEMA, _line


@pytest.fixture()
def split_size(spark):
    """Sets the most bytes that one task reads."""
    key = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(key)
    yield lambda size: spark.conf.set(key, size)
    spark.conf.set(key, before)


def lines_of(first: int, n: int) -> list[tuple[dt.datetime | None, str]]:
    """Lines with the times they give; some give none."""
    found = []
    for i in range(first, first + n):
        when = BASE + dt.timedelta(seconds=40 * (i // 3) + 1000 * (i // 90))
        found.append((when, _line(i // 2 * 2, 500 if i % 4 else 200, f"10.0.0.{i % 3}", when)))
    found[5:5] = [(None, ""), (None, "no log line"), (None, _line(1, 200, when=BASE.replace(year=2150)))]
    return found + found[-2:]


def write_text(folder: str, files: dict[str, list]) -> None:
    """Files with modification times in their order."""
    os.makedirs(folder, exist_ok=True)
    for n, (name, rows) in enumerate(files.items()):
        with open(f"{folder}/{name}", "w") as out:
            out.writelines(f"{line}\n" for _, line in rows)
        os.utime(f"{folder}/{name}", (1_760_000_000 + n, 1_760_000_000 + n))


def test_lines_land_once_with_their_place_in_the_file(spark, scratch, split_size):
    files = {"a.log": lines_of(0, 150), "b 1.log": lines_of(150, 40), "copy.log": lines_of(150, 40), "empty.log": []}
    write_text(f"{scratch}/in", files)
    for size, files_at_once, checkpoint in (("700", 10, "first"), ("64m", 1, "again")):
        split_size(size)
        stream = sources.stream_log_text(spark, f"{scratch}/in", files_at_once)
        weblog_jobs.dedupe_log(stream, f"{scratch}/out", f"{scratch}/{checkpoint}", REPLAY).awaitTermination()
        landed = landed_rows(spark, f"{scratch}/out", weblog_jobs.FILE_LINES).collect()
        got = sorted((r.file.split("/")[-1].replace("%20", " "), r.seq, r.line) for r in landed)
        assert got == sorted((name, i, line) for name, rows in files.items() for i, (_, line) in enumerate(rows))
        times = sorted(r.arrived_at.replace(tzinfo=dt.timezone.utc) for r in landed if r.arrived_at)
        assert times == sorted(when for rows in files.values() for when, _ in rows if when)


def test_log_jobs_over_text_equal_the_batch_forms(spark, scratch, split_size):
    files = {"a.log": lines_of(0, 150), "b.log": lines_of(150, 120)}
    write_text(f"{scratch}/in", files)
    split_size("2000")
    timed = [(i, *row) for rows in files.values() for i, row in enumerate(rows) if row[0]]
    rows = spark.createDataFrame(timed, LOG_SCHEMA)

    def run(job, name):
        stream = sources.stream_log_text(spark, f"{scratch}/in", max_files_per_trigger=1)
        job(stream, f"{scratch}/{name}", f"{scratch}/{name}-ckpt", trigger=REPLAY).awaitTermination()

    run(session_jobs.live_sessions, "sessions")
    expected = sessions.sessionize(sessions.session_input(weblogs.parse_access_log(rows)))
    assert normalized(session_jobs.all_sessions(spark, f"{scratch}/sessions").collect()) == normalized(expected.collect())

    run(weblog_jobs.url_panes, "panes")
    panes = weblog_jobs.url_counts(rows)
    expected = windows.top_k_sliding(panes, "url", 300, count_name="hits")
    assert normalized(weblog_jobs.top_urls_from_panes(spark, f"{scratch}/panes").collect()) == normalized(expected.collect())

    run(weblog_jobs.error_ratio_alarm, "alarm")
    weblog_jobs.flush_alarm(spark, f"{scratch}/alarm")
    totals = windows.sliding_status_totals(windows.status_panes(weblogs.classify_status(weblogs.parse_access_log(rows))), 3600)
    expected = alerts.alerts_with_cooldown(alerts.error_ratio_breaches(totals), 10).collect()
    assert expected
    assert normalized(weblog_jobs.alarm_alerts(spark, f"{scratch}/alarm").collect()) == normalized(expected)
