"""Web access log jobs (batch forms).

Arrival time (``arrived_at``) is when the feed delivered a line; event time
is the date written in the line.  Re-delivered lines (same ``seq``) count
wherever a job says every row counts.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import alerts, sessions, sketches, weblogs, windows
from quarry.operators.running import percentiles
from quarry.session import ensure_checkpoint_dir
from quarry.sources.tables import read_table, set_aside

LOG_FIELDS = weblogs.LOG_FIELDS


def parsed_log(spark: SparkSession, root: str) -> DataFrame:
    return weblogs.parse_access_log(read_table(spark, root, "access_log"))


def parse_access_log(spark: SparkSession, root: str) -> DataFrame:
    return parsed_log(spark, root).select("seq", "arrived_at", "parsed", *LOG_FIELDS)


def request_urls(spark: SparkSession, root: str) -> DataFrame:
    return weblogs.request_urls(parsed_log(spark, root)).select("seq", "arrived_at", "url_strict", "url_lenient")


def log_event_time(spark: SparkSession, root: str) -> DataFrame:
    return weblogs.log_event_time(parsed_log(spark, root)).select("seq", "event_time", "event_time_utc")


def status_classes(spark: SparkSession, root: str) -> DataFrame:
    return weblogs.classify_status(parsed_log(spark, root)).select(
        "seq", "arrived_at", F.col("status_code").alias("status"), "class"
    )


def filtered_agents(spark: SparkSession, root: str) -> DataFrame:
    return weblogs.filter_agents(parsed_log(spark, root)).select("seq", "arrived_at", "agent")


def agent_counts(spark: SparkSession, root: str) -> DataFrame:
    return weblogs.agent_counts(parsed_log(spark, root))


def bad_log_lines(spark: SparkSession, root: str, quarantine: str | None = None) -> DataFrame:
    """Lines that do not parse, written to a quarantine table."""
    bad = weblogs.bad_lines(read_table(spark, root, "access_log")).select("seq", "arrived_at", "line")
    return set_aside(bad, "bad-log-lines", quarantine)


def late_log_lines(spark: SparkSession, root: str) -> DataFrame:
    return weblogs.late_lines(parsed_log(spark, root)).select("seq", "arrived_at", "event_time_utc", "lateness_seconds")


def dedupe_access_log(spark: SparkSession, root: str) -> DataFrame:
    return weblogs.dedupe_by(read_table(spark, root, "access_log").select("seq", "arrived_at", "line"), ["seq"])


def status_totals_by_hour(spark: SparkSession, root: str) -> DataFrame:
    classified = weblogs.classify_status(parsed_log(spark, root))
    return weblogs.status_totals(classified, [weblogs.arrival_hour().alias("hour")])


def status_code_counts(spark: SparkSession, root: str) -> DataFrame:
    return weblogs.status_code_counts(parsed_log(spark, root))


def url_traffic_summary(spark: SparkSession, root: str) -> DataFrame:
    return weblogs.url_traffic_summary(parsed_log(spark, root))


def ip_hourly_traffic(spark: SparkSession, root: str) -> DataFrame:
    return weblogs.ip_hourly_traffic(parsed_log(spark, root))


def error_urls_by_hour(spark: SparkSession, root: str) -> DataFrame:
    return weblogs.error_urls_by_hour(parsed_log(spark, root))


def referer_counts(spark: SparkSession, root: str) -> DataFrame:
    """Requests per referer of parsed lines, without the '-' placeholder or an
    empty referer."""
    rows = parsed_log(spark, root).where(F.col("parsed") & ~F.col("referer").isin("-", ""))
    return rows.groupBy("referer").agg(F.count(F.lit(1)).alias("requests"))


def approx_distinct_ips_by_hour(spark: SparkSession, root: str) -> DataFrame:
    rows = parsed_log(spark, root).where(F.col("parsed") & F.col("ip").isNotNull())
    est = sketches.approx_distinct(rows, "ip", [weblogs.arrival_hour().alias("hour")])
    return est.select("hour", F.col("estimate").alias("distinct_ips"))


def bytes_quantiles_by_status(spark: SparkSession, root: str) -> DataFrame:
    rows = parsed_log(spark, root).where(F.col("parsed")).withColumn("_bytes", weblogs.digits_bytes())
    rows = rows.where(F.col("_bytes").isNotNull())
    return sketches.approx_quantiles(rows, "_bytes", ["status"], {"p50": 0.5, "p90": 0.9, "p99": 0.99})


def hourly_status_counts_batch(spark: SparkSession, root: str) -> DataFrame:
    """Requests per logged status and event-time hour (the stream's final table)."""
    return windows.hourly_status_counts(parsed_log(spark, root))


def sliding_status_totals(spark: SparkSession, root: str, window_seconds: int = 3600) -> DataFrame:
    panes = windows.status_panes(weblogs.classify_status(parsed_log(spark, root)))
    return windows.sliding_status_totals(panes, window_seconds)


def error_ratio_breaches(spark: SparkSession, root: str) -> DataFrame:
    return alerts.error_ratio_breaches(sliding_status_totals(spark, root))


def error_ratio_alarm_batch(spark: SparkSession, root: str) -> DataFrame:
    return alerts.alerts_with_cooldown(error_ratio_breaches(spark, root))


def error_incident_report(spark: SparkSession, root: str) -> DataFrame:
    """Each period of excessive server errors, with its start, end and worst URL."""
    ensure_checkpoint_dir(spark)
    rows = weblogs.request_urls(weblogs.classify_status(parsed_log(spark, root)))
    second = weblogs.arrival_second("arrived_at")
    panes = weblogs.status_totals(rows, [second.alias("s"), F.col("url_strict").alias("url")]).checkpoint()
    totals = panes.groupBy("s").agg(F.sum("success").alias("success"), F.sum("error").alias("error"))
    breaches = alerts.error_ratio_breaches(windows.sliding_status_totals(totals))
    return alerts.incident_report(breaches, panes.where("error > 0").select("s", "url", "error"))


def page_click_paths(spark: SparkSession, root: str) -> DataFrame:
    """Which page visitors request after which, re-delivered lines counted once."""
    rows = weblogs.parse_access_log(dedupe_access_log(spark, root), on_error="drop").where("ip is not null")
    page = weblogs.url_of("request", strict=False)
    return sessions.page_steps(rows.select("ip", "arrived_at", "seq", page.alias("page")))


def _without_query(url: str):
    return F.substring_index(url, "?", 1)


def checkout_funnel(spark: SparkSession, root: str) -> DataFrame:
    """How many visits get from a product page to the cart and on to the checkout, by the hour in which they start."""
    rows = weblogs.parse_access_log(dedupe_access_log(spark, root), on_error="drop").where("ip is not null")
    rows = weblogs.request_urls(rows).select("ip", "arrived_at", "seq", _without_query("url_lenient").alias("url"))
    page = F.col("url")
    steps = {
        "product_visits": (page == "/products") | page.startswith("/products/"),
        "cart_visits": page == "/cart",
        "checkout_visits": page == "/checkout",
    }
    return sessions.funnel(rows, steps)


def slow_pages_by_hour(spark: SparkSession, root: str) -> DataFrame:
    """Exact response time percentiles of each page in each hour of arrivals.

    Lines are parsed first, so that only pages and times are shuffled.
    """
    requests = weblogs.request_urls(parsed_log(spark, root).where("parsed")).select(
        "seq", _without_query("url_strict").alias("page"), F.date_trunc("hour", "arrived_at").alias("hour")
    )
    reports = read_table(spark, root, "request_times").where("duration_us >= 0").select("seq", "duration_us")
    timed = requests.dropDuplicates(["seq"]).join(reports.dropDuplicates(["seq"]), "seq")
    percents = {"p50_us": 50, "p95_us": 95, "p99_us": 99}
    return percentiles(timed, ["page", "hour"], "duration_us", percents).select(
        "page", "hour", F.col("rows").alias("requests"), *percents, F.col("max").alias("max_us")
    )


def top_urls_sliding_batch(spark: SparkSession, root: str, window_seconds: int = 300, k: int = 10) -> DataFrame:
    urls = weblogs.request_urls(parsed_log(spark, root))
    panes = windows.key_panes(urls, F.col("url_strict"), "arrived_at", "url")
    return windows.top_k_sliding(panes, "url", window_seconds, k, count_name="hits")


def top_referers_sliding(spark: SparkSession, root: str, window_seconds: int = 300, k: int = 10) -> DataFrame:
    """Every second, the ``k`` referers of parsed lines (without the '-'
    placeholder or an empty one) most common over the trailing five minutes
    of arrivals: where traffic is coming from right now."""
    rows = parsed_log(spark, root).where(F.col("parsed") & ~F.col("referer").isin("-", ""))
    panes = windows.key_panes(rows, F.col("referer"), "arrived_at", "referer")
    return windows.top_k_sliding(panes, "referer", window_seconds, k, count_name="requests")


def ip_sessions_batch(spark: SparkSession, root: str) -> DataFrame:
    return sessions.sessionize(sessions.session_input(parsed_log(spark, root)))


def session_length_histogram(spark: SparkSession, root: str) -> DataFrame:
    return sessions.length_histogram(ip_sessions_batch(spark, root))


# The moment whose open sessions are reported by default.
DEFAULT_AS_OF = dt.datetime(2025, 6, 2, 3, 0, 0, tzinfo=dt.timezone.utc)


def active_sessions_at(spark: SparkSession, root: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    return sessions.active_sessions(sessions.session_input(parsed_log(spark, root)), as_of)


def agent_report_batch(spark: SparkSession, root: str) -> DataFrame:
    """Requests per arrival second and agent (each second on its own)."""
    agents = weblogs.filter_agents(parsed_log(spark, root))
    return agents.groupBy(F.date_trunc("second", "arrived_at").alias("second"), "agent").agg(
        F.count(F.lit(1)).alias("count")
    )


# Reference SQL (DuckDB dialect).  RE2 differs from Java regex in '.', \s and
# \S, so the log pattern is spelled with explicit classes that mean the same.
_ANY = r"[^\n\r\x{85}\x{2028}\x{2029}]"
_NS = r"[^ \t\n\x0B\f\r]"
_SQL_LOG_PATTERN = (
    r"\A([0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3})? "
    + f'({_NS}+) ({_NS}+) (\\[{_ANY}+?\\]) "({_ANY}*?)" ([0-9]{{3}}) ({_NS}+) "({_ANY}*?)" "({_ANY}*?)"'
    + r"\z"
)
_SQL_DATE = (
    r"\A\[([0-9]{2}/(?:Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec)/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2}) "
    r"([+-])([0-9]{2})([0-9]{2})\]\z"
)

_PARSED_CTE = f"""
p0 AS (SELECT seq, arrived_at, line, regexp_matches(line, '{_SQL_LOG_PATTERN}') AS parsed FROM access_log),
p AS (
  SELECT seq, arrived_at, line, parsed,
    CASE WHEN parsed THEN nullif(regexp_extract(line, '{_SQL_LOG_PATTERN}', 1), '') END AS ip,
    CASE WHEN parsed THEN regexp_extract(line, '{_SQL_LOG_PATTERN}', 2) END AS ident,
    CASE WHEN parsed THEN regexp_extract(line, '{_SQL_LOG_PATTERN}', 3) END AS remote_user,
    CASE WHEN parsed THEN regexp_extract(line, '{_SQL_LOG_PATTERN}', 4) END AS date_time,
    CASE WHEN parsed THEN regexp_extract(line, '{_SQL_LOG_PATTERN}', 5) END AS request,
    CASE WHEN parsed THEN regexp_extract(line, '{_SQL_LOG_PATTERN}', 6) END AS status,
    CASE WHEN parsed THEN regexp_extract(line, '{_SQL_LOG_PATTERN}', 7) END AS bytes,
    CASE WHEN parsed THEN regexp_extract(line, '{_SQL_LOG_PATTERN}', 8) END AS referer,
    CASE WHEN parsed THEN regexp_extract(line, '{_SQL_LOG_PATTERN}', 9) END AS agent
  FROM p0
),
u0 AS (
  SELECT *, regexp_replace(request, ' +$', '') AS rq FROM p
),
u AS (
  SELECT *,
    CASE WHEN rq = '' AND request <> '' THEN []::VARCHAR[] ELSE string_split(rq, ' ') END AS pieces
  FROM u0
),
x AS (
  SELECT *,
    CASE WHEN parsed AND len(pieces) = 3 THEN pieces[2] ELSE '[ERROR]' END AS url_strict,
    CASE WHEN parsed AND len(pieces) >= 2 THEN pieces[2] ELSE '[ERROR]' END AS url_lenient,
    CASE WHEN parsed THEN TRY_CAST(status AS INTEGER) END AS status_code,
    CASE WHEN regexp_matches(bytes, '^[0-9]+$') THEN TRY_CAST(bytes AS BIGINT) END AS nbytes,
    CASE WHEN regexp_matches(date_time, '{_SQL_DATE}')
         THEN try_strptime(regexp_extract(date_time, '{_SQL_DATE}', 1), '%d/%b/%Y:%H:%M:%S') END AS event_time,
    CASE WHEN regexp_extract(date_time, '{_SQL_DATE}', 2) = '-' THEN -1 ELSE 1 END
      * (TRY_CAST(regexp_extract(date_time, '{_SQL_DATE}', 3) AS INTEGER) * 3600
         + TRY_CAST(regexp_extract(date_time, '{_SQL_DATE}', 4) AS INTEGER) * 60) AS offset_s
  FROM u
),
l AS (
  SELECT *, event_time - to_seconds(offset_s) AS event_time_utc,
    CASE WHEN status_code BETWEEN 200 AND 299 THEN 'SUCCESS'
         WHEN status_code BETWEEN 500 AND 599 THEN 'ERROR' ELSE 'OTHER' END AS class,
    CASE WHEN parsed THEN agent ELSE '[ERROR]' END AS agent_or_mark,
    CAST(floor(epoch_us(arrived_at) / 1000000) AS BIGINT) AS s
  FROM x
)
"""

PARSE_ACCESS_LOG_SQL = f"""
WITH {_PARSED_CTE}
SELECT seq, arrived_at, parsed, ip, ident, remote_user, date_time, request, status, bytes, referer, agent FROM l
"""

REQUEST_URLS_SQL = f"WITH {_PARSED_CTE} SELECT seq, arrived_at, url_strict, url_lenient FROM l"

LOG_EVENT_TIME_SQL = f"WITH {_PARSED_CTE} SELECT seq, event_time, event_time_utc FROM l"

STATUS_CLASSES_SQL = f"WITH {_PARSED_CTE} SELECT seq, arrived_at, status_code AS status, class FROM l"

_AGENTS = "regexp_matches(agent_or_mark, '[^\\x00-\\x20]') AND NOT contains(agent_or_mark, '-')"

FILTERED_AGENTS_SQL = f"WITH {_PARSED_CTE} SELECT seq, arrived_at, agent_or_mark AS agent FROM l WHERE {_AGENTS}"

AGENT_COUNTS_SQL = f"""
WITH {_PARSED_CTE} SELECT agent_or_mark AS agent, count(*) AS requests FROM l WHERE {_AGENTS} GROUP BY 1
"""

BAD_LOG_LINES_SQL = f"WITH {_PARSED_CTE} SELECT seq, arrived_at, line FROM l WHERE NOT parsed"

LATE_LOG_LINES_SQL = f"""
WITH {_PARSED_CTE}
SELECT seq, arrived_at, event_time_utc, lateness_seconds FROM (
  SELECT *, CAST(s - epoch(event_time_utc) AS BIGINT) AS lateness_seconds FROM l
  WHERE parsed AND event_time_utc IS NOT NULL) WHERE lateness_seconds > 60
"""

DEDUPE_ACCESS_LOG_SQL = "SELECT DISTINCT seq, arrived_at, line FROM access_log"

STATUS_TOTALS_BY_HOUR_SQL = f"""
WITH {_PARSED_CTE}
SELECT date_trunc('hour', arrived_at) AS hour, count(*) FILTER (WHERE class = 'SUCCESS') AS success,
       count(*) FILTER (WHERE class = 'ERROR') AS error
FROM l GROUP BY 1
"""

STATUS_CODE_COUNTS_SQL = f"WITH {_PARSED_CTE} SELECT status, count(*) AS requests FROM l WHERE parsed GROUP BY 1"

URL_TRAFFIC_SUMMARY_SQL = f"""
WITH {_PARSED_CTE}
SELECT url_strict AS url, count(*) AS requests,
       count(*) FILTER (WHERE status_code BETWEEN 500 AND 599) AS errors,
       CAST(coalesce(sum(nbytes), 0) AS BIGINT) AS bytes, count(DISTINCT ip) AS clients
FROM l WHERE parsed GROUP BY 1
"""

IP_HOURLY_TRAFFIC_SQL = f"""
WITH {_PARSED_CTE}
SELECT ip, date_trunc('hour', arrived_at) AS hour, count(*) AS requests,
       CAST(coalesce(sum(nbytes), 0) AS BIGINT) AS bytes
FROM l WHERE parsed AND ip IS NOT NULL GROUP BY 1, 2
"""

ERROR_URLS_BY_HOUR_SQL = f"""
WITH {_PARSED_CTE}
SELECT date_trunc('hour', event_time) AS hour, url_strict AS url, count(*) AS errors
FROM l WHERE parsed AND status_code BETWEEN 500 AND 599 AND event_time IS NOT NULL GROUP BY 1, 2
"""

HOURLY_STATUS_COUNTS_BATCH_SQL = f"""
WITH {_PARSED_CTE}
SELECT date_trunc('hour', event_time) AS window_start, date_trunc('hour', event_time) + INTERVAL 1 HOUR AS window_end,
       status, count(*) AS count
FROM l WHERE parsed AND event_time IS NOT NULL GROUP BY 1, 2, 3
"""

_SLIDING_CTE = f"""{_PARSED_CTE},
pane AS (SELECT s, count(*) FILTER (WHERE class = 'SUCCESS') AS su, count(*) FILTER (WHERE class = 'ERROR') AS er
         FROM l GROUP BY s),
secs AS (SELECT unnest(range((SELECT min(s) FROM pane), (SELECT max(s) FROM pane) + 3601)) AS s),
dense AS (SELECT secs.s, coalesce(su, 0) AS su, coalesce(er, 0) AS er FROM secs LEFT JOIN pane USING (s)),
tot AS (
  SELECT s AS t,
    coalesce(sum(su) OVER (ORDER BY s ROWS BETWEEN 3600 PRECEDING AND 1 PRECEDING), 0) AS success,
    coalesce(sum(er) OVER (ORDER BY s ROWS BETWEEN 3600 PRECEDING AND 1 PRECEDING), 0) AS error
  FROM dense
),
ticks AS (SELECT make_timestamp(t * 1000000) AS tick, CAST(success AS BIGINT) AS success,
                 CAST(error AS BIGINT) AS error, t FROM tot WHERE t > (SELECT min(s) FROM pane))
"""

SLIDING_STATUS_TOTALS_SQL = f"WITH {_SLIDING_CTE} SELECT tick, success, error FROM ticks"

_BREACH_CTE = f"""{_SLIDING_CTE},
breaches AS (
  SELECT tick, success, error, CASE WHEN success = 0 THEN NULL ELSE error / success END AS ratio, t
  FROM ticks WHERE success + error > 100 AND error > 0.5 * success
)
"""

ERROR_RATIO_BREACHES_SQL = f"WITH {_BREACH_CTE} SELECT tick, success, error, ratio FROM breaches"

ERROR_RATIO_ALARM_BATCH_SQL = f"""
WITH RECURSIVE {_BREACH_CTE.strip()},
alerts(t) AS (
  SELECT min(t) FROM breaches
  UNION ALL
  SELECT (SELECT min(b.t) FROM breaches b WHERE b.t > alerts.t + 10) FROM alerts WHERE t IS NOT NULL
)
SELECT tick, success, error, ratio FROM breaches WHERE t IN (SELECT t FROM alerts WHERE t IS NOT NULL)
"""

ERROR_INCIDENT_REPORT_SQL = f"""
WITH {_BREACH_CTE},
marked AS (SELECT t, CASE WHEN t - lag(t) OVER (ORDER BY t) <= 10 THEN 0 ELSE 1 END AS opens FROM breaches),
numbered AS (SELECT t, sum(opens) OVER (ORDER BY t) AS n FROM marked),
incidents AS (SELECT min(t) AS a, max(t) AS b FROM numbered GROUP BY n),
per_url AS (SELECT a, b, url_strict AS url, count(*) AS n FROM incidents
            JOIN l ON l.class = 'ERROR' AND l.s >= a - 3600 AND l.s < b GROUP BY 1, 2, 3)
SELECT make_timestamp(a * 1000000) AS started_at, make_timestamp(b * 1000000) AS ended_at,
       CAST(sum(n) AS BIGINT) AS errors, first(url ORDER BY n DESC, url) AS worst_url, max(n) AS worst_url_errors
FROM per_url GROUP BY a, b
"""

TOP_URLS_SLIDING_BATCH_SQL = f"""
WITH {_PARSED_CTE},
pane AS (SELECT url_strict AS url, s, count(*) AS n FROM l GROUP BY 1, 2),
spread AS (SELECT url, unnest(range(s + 1, s + 301)) AS t, n FROM pane),
cnt AS (SELECT url, t, sum(n) AS hits FROM spread GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY t ORDER BY hits DESC, url) AS rk FROM cnt)
SELECT make_timestamp(t * 1000000) AS tick, CAST(rk AS INTEGER) AS rank, url, CAST(hits AS BIGINT) AS hits
FROM r WHERE rk <= 10
"""

TOP_REFERERS_SLIDING_SQL = f"""
WITH {_PARSED_CTE},
pane AS (SELECT referer, s, count(*) AS n FROM l WHERE parsed AND referer NOT IN ('-', '') GROUP BY 1, 2),
spread AS (SELECT referer, unnest(range(s + 1, s + 301)) AS t, n FROM pane),
cnt AS (SELECT referer, t, sum(n) AS requests FROM spread GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY t ORDER BY requests DESC, referer) AS rk FROM cnt)
SELECT make_timestamp(t * 1000000) AS tick, CAST(rk AS INTEGER) AS rank, referer, CAST(requests AS BIGINT) AS requests
FROM r WHERE rk <= 10
"""

_SESSION_CTE = f"""{_PARSED_CTE},
k AS (SELECT CASE WHEN parsed THEN ip ELSE '[ERROR]' END AS ip, arrived_at, seq, url_lenient AS url,
             epoch_us(arrived_at) AS us FROM l),
g AS (SELECT *, CASE WHEN lag(us) OVER w IS NULL OR us - lag(us) OVER w > 300000000 THEN 1 ELSE 0 END AS st
      FROM k WINDOW w AS (PARTITION BY ip ORDER BY us, seq)),
sid AS (SELECT *, sum(st) OVER (PARTITION BY ip ORDER BY us, seq ROWS UNBOUNDED PRECEDING) AS sn FROM g),
sessions AS (
  SELECT ip, min(arrived_at) AS session_start, max(arrived_at) AS session_end, count(*) AS requests,
         list(url ORDER BY us, seq)[1:10] AS urls
  FROM sid GROUP BY ip, sn
)
"""

IP_SESSIONS_BATCH_SQL = f"WITH {_SESSION_CTE} SELECT * FROM sessions"

PAGE_CLICK_PATHS_SQL = f"""
WITH {_PARSED_CTE},
r AS (SELECT DISTINCT ip, seq, epoch_us(arrived_at) AS us, url_lenient AS page FROM l WHERE parsed AND ip IS NOT NULL),
g AS (SELECT page, us, lag(us) OVER w AS us0, lag(page) OVER w AS page0, lead(us) OVER w AS us1
      FROM r WINDOW w AS (PARTITION BY ip ORDER BY us, seq)),
steps AS (SELECT CASE WHEN us - us0 <= 300000000 THEN page0 END AS from_page, page AS to_page FROM g
          UNION ALL SELECT page, NULL FROM g WHERE us1 IS NULL OR us1 - us > 300000000)
SELECT from_page, to_page, count(*) AS steps FROM steps GROUP BY 1, 2
"""

SESSION_LENGTH_HISTOGRAM_SQL = f"WITH {_SESSION_CTE} SELECT requests, count(*) AS sessions FROM sessions GROUP BY 1"

ACTIVE_SESSIONS_AT_SQL = (
    f"WITH {_SESSION_CTE} SELECT * FROM sessions".replace(
        "epoch_us(arrived_at) AS us FROM l)",
        "epoch_us(arrived_at) AS us FROM l WHERE arrived_at < TIMESTAMPTZ '2025-06-02 03:00:00+00')",
    )
    + " WHERE session_end >= TIMESTAMPTZ '2025-06-02 02:55:00+00'"
)

AGENT_REPORT_BATCH_SQL = f"""
WITH {_PARSED_CTE}
SELECT date_trunc('second', arrived_at) AS second, agent_or_mark AS agent, count(*) AS count
FROM l WHERE {_AGENTS} GROUP BY 1, 2
"""

REFERER_COUNTS_SQL = f"""
WITH {_PARSED_CTE} SELECT referer, count(*) AS requests FROM l WHERE parsed AND referer NOT IN ('-', '') GROUP BY 1
"""

CHECKOUT_FUNNEL_SQL = f"""
WITH {_PARSED_CTE},
r AS (SELECT DISTINCT ip, seq, epoch_us(arrived_at) AS us, string_split(url_lenient, '?')[1] AS page
      FROM l WHERE parsed AND ip IS NOT NULL),
g AS (SELECT *, coalesce(us - lag(us) OVER w > 300000000, true) AS opens FROM r
      WINDOW w AS (PARTITION BY ip ORDER BY us, seq)),
v AS (SELECT *, sum(CAST(opens AS INTEGER)) OVER (PARTITION BY ip ORDER BY us, seq ROWS UNBOUNDED PRECEDING) AS visit FROM g),
trails AS (
  SELECT min(us) AS start, string_agg(CASE WHEN page = '/products' OR starts_with(page, '/products/') THEN 'p'
                                           WHEN page = '/cart' THEN 'c' WHEN page = '/checkout' THEN 'k' ELSE '-' END, ''
                                      ORDER BY us, seq) AS trail
  FROM v GROUP BY ip, visit
)
SELECT date_trunc('hour', make_timestamptz(start)) AS hour, count(*) AS visits,
       count(*) FILTER (contains(trail, 'p')) AS product_visits,
       count(*) FILTER (regexp_matches(trail, 'p.*c')) AS cart_visits,
       count(*) FILTER (regexp_matches(trail, 'p.*c.*k')) AS checkout_visits
FROM trails GROUP BY 1
"""

SLOW_PAGES_BY_HOUR_SQL = f"""
WITH {_PARSED_CTE},
timed AS (
  SELECT DISTINCT seq, string_split(url_strict, '?')[1] AS page, date_trunc('hour', arrived_at) AS hour, duration_us
  FROM l JOIN (SELECT DISTINCT seq, duration_us FROM request_times WHERE duration_us >= 0) USING (seq) WHERE parsed
)
SELECT page, hour, count(*) AS requests, quantile_disc(duration_us, 0.5) AS p50_us,
       quantile_disc(duration_us, 0.95) AS p95_us, quantile_disc(duration_us, 0.99) AS p99_us, max(duration_us) AS max_us
FROM timed GROUP BY page, hour
"""
