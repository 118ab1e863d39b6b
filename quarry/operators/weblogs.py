"""Web access logs in combined format: parsing, URLs, event time, status
classes, agents, quarantine and traffic summaries.

Every field is a column expression over the raw line, so the parse stays in
generated JVM code and unused fields are pruned by the optimizer.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.functions.strings import parse_int, split_keep_leading
from quarry.session import use_utc

# Combined log format, anchored to the whole line.  Groups: ip (optional,
# IPv4-shaped), ident, remote user, [date time], request, status, bytes,
# referer, agent.
LOG_PATTERN = (
    r'\A(\d{1,3}\.\d{1,3}\.\d{1,3}\.\d{1,3})? (\S+) (\S+) (\[.+?\]) "(.*?)" (\d{3}) (\S+) "(.*?)" "(.*?)"\z'
)
LOG_FIELDS = ["ip", "ident", "remote_user", "date_time", "request", "status", "bytes", "referer", "agent"]

# A line feed can never sit inside a captured group ('.', \S and \d all
# exclude it), so one regex rewrite can join the nine groups with it and a
# split recovers them: one regex pass per line instead of ten.
_JOINED_GROUPS = "\n".join(f"${i}" for i in range(1, 10))

# The logged date: [dd/MMM/yyyy:HH:mm:ss +hhmm], two-digit day, English month.
DATE_PATTERN = (
    r"\A\[(\d{2}/(?:Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec)/\d{4}:\d{2}:\d{2}:\d{2}) ([+-])(\d{2})(\d{2})\]\z"
)

ERROR_MARK = "[ERROR]"


def parse_access_log(logs: DataFrame, line: str = "line", on_error: str = "mark") -> DataFrame:
    """Add ``parsed`` and the nine log fields (strings) to each row.

    ``on_error="mark"`` keeps unparsed rows with NULL fields;
    ``on_error="drop"`` removes them.  ``ip`` is NULL when the line opens
    with no address.  Log times are UTC wall-clock, so the session time zone
    is pinned to UTC.
    """
    use_utc(logs.sparkSession)
    parts = F.split(F.regexp_replace(F.col(line), LOG_PATTERN, _JOINED_GROUPS), "\n", -1)
    pre = logs.select(*logs.columns, parts.alias("_p"))
    # A line that does not match stays as it is; only one with line feeds of its own has several parts then.
    matched = (F.size("_p") == len(LOG_FIELDS)) & ~F.contains(F.col(line), F.lit("\n"))
    pre = pre.withColumn("_m", F.when(F.col(line).isNotNull(), matched))
    fields = []
    for i, name in enumerate(LOG_FIELDS):
        value = F.get(F.col("_p"), i)
        if name == "ip":
            value = F.nullif(value, F.lit(""))
        fields.append(F.when(F.col("_m"), value).alias(name))
    # The fields leave through a one-row generator over the once-computed
    # match: the optimizer does not rewrite later filters on the fields in
    # terms of the raw line, so each line is matched exactly once however the
    # result is used.
    record = F.struct(F.col("_m").alias("parsed"), *fields)
    out = pre.select(*logs.columns, F.inline(F.array(record)))
    if on_error == "drop":
        out = out.where(F.col("parsed"))
    return out


def url_of(request: Column | str, strict: bool = True) -> Column:
    """Second single-space-separated piece of a request, or ``[ERROR]``.

    Trailing spaces drop out as trailing empty pieces.  Strict needs exactly
    three pieces (method, URL, protocol); lenient needs at least two.
    """
    pieces = split_keep_leading(request, " ")
    ok = (F.size(pieces) == 3) if strict else (F.size(pieces) >= 2)
    return F.coalesce(F.when(ok, F.get(pieces, 1)), F.lit(ERROR_MARK))


def request_urls(parsed_logs: DataFrame) -> DataFrame:
    """``url_strict`` and ``url_lenient``; unparsed lines give ``[ERROR]``."""
    return parsed_logs.withColumn("url_strict", url_of("request", True)).withColumn(
        "url_lenient", url_of("request", False)
    )


def event_time(date_time: Column | str, use_offset: bool = False) -> Column:
    """Timestamp from ``[dd/MMM/yyyy:HH:mm:ss +hhmm]``.

    Without ``use_offset`` the wall-clock time is read as UTC and the offset
    ignored; with it the offset is applied.  Invalid or ill-formed dates
    (day 32, one-digit day) give NULL.
    """
    c = F.col(date_time) if isinstance(date_time, str) else date_time
    # An ill-formed date has an empty extract, which is no time.
    local = F.try_to_timestamp(F.regexp_extract(c, DATE_PATTERN, 1), F.lit("dd/MMM/yyyy:HH:mm:ss"))
    if not use_offset:
        return local
    sign = F.when(F.regexp_extract(c, DATE_PATTERN, 2) == "-", F.lit(-1)).otherwise(F.lit(1))
    offset = sign * (
        F.regexp_extract(c, DATE_PATTERN, 3).cast("int") * 3600 + F.regexp_extract(c, DATE_PATTERN, 4).cast("int") * 60
    )
    return F.timestamp_micros(F.unix_micros(local) - offset.cast("long") * F.lit(1_000_000))


def log_event_time(parsed_logs: DataFrame) -> DataFrame:
    """``event_time`` (offset ignored) and ``event_time_utc`` (offset applied)."""
    return parsed_logs.withColumn("event_time", event_time("date_time")).withColumn(
        "event_time_utc", event_time("date_time", use_offset=True)
    )


def status_class(status: Column | str) -> Column:
    """SUCCESS for 200-299, ERROR for 500-599, OTHER otherwise (NULL included)."""
    s = F.col(status) if isinstance(status, str) else status
    return (
        F.when(s.between(200, 299), F.lit("SUCCESS"))
        .when(s.between(500, 599), F.lit("ERROR"))
        .otherwise(F.lit("OTHER"))
    )


def classify_status(parsed_logs: DataFrame) -> DataFrame:
    """Integer ``status_code`` and its ``class``."""
    code = parse_int("status")
    return parsed_logs.withColumn("status_code", code).withColumn("class", status_class(code))


def agent_or_mark(parsed_logs: DataFrame) -> Column:
    return F.when(F.col("parsed"), F.col("agent")).otherwise(F.lit(ERROR_MARK))


def filter_agents(parsed_logs: DataFrame, placeholder_only: bool = False) -> DataFrame:
    """Keep rows whose agent (``[ERROR]`` for unparsed lines) is not blank and
    holds no '-'.  ``placeholder_only`` drops only a lone '-' instead."""
    with_agent = parsed_logs.withColumn("agent", agent_or_mark(parsed_logs))
    not_blank = F.col("agent").rlike(r"[^\x00-\x20]")
    if placeholder_only:
        return with_agent.where(not_blank & (F.col("agent") != F.lit("-")))
    return with_agent.where(not_blank & ~F.col("agent").contains("-"))


def agent_counts(parsed_logs: DataFrame) -> DataFrame:
    """Requests per (untrimmed, case-sensitive) agent after :func:`filter_agents`."""
    return filter_agents(parsed_logs).groupBy("agent").agg(F.count(F.lit(1)).alias("requests"))


def digits_bytes(col: str = "bytes") -> Column:
    """The bytes field as a number when it is all digits, else NULL."""
    return F.when(F.col(col).rlike(r"\A[0-9]+\z"), F.col(col).try_cast("long"))


def typed_fields(parsed_logs: DataFrame) -> DataFrame:
    """Parsed fields with their types.  A field of just '-' has no value and is
    NULL, as are bytes that are no 64-bit number; nothing is trimmed."""
    given = {name: F.nullif(F.col(name), F.lit("-")).alias(name) for name in ("remote_user", "referer", "agent")}
    return parsed_logs.select(
        "ip",
        given["remote_user"],
        event_time("date_time").alias("event_time"),
        event_time("date_time", use_offset=True).alias("event_time_utc"),
        url_of("request").alias("url"),
        parse_int("status").cast("int").alias("status"),
        digits_bytes().alias("bytes"),
        given["referer"],
        given["agent"],
    )


def arrival_hour(col: str = "arrived_at") -> Column:
    return F.date_trunc("hour", F.col(col))


def arrival_second(col: str) -> Column:
    """Epoch second of a timestamp (truncated toward the past)."""
    return F.floor(F.unix_micros(F.col(col)) / F.lit(1_000_000)).cast("long")


def status_totals(classified: DataFrame, by: list[Column | str]) -> DataFrame:
    """Success and error counts per group; OTHER is ignored, a missing class is 0."""
    return classified.groupBy(*by).agg(
        F.count_if(F.col("class") == "SUCCESS").alias("success"),
        F.count_if(F.col("class") == "ERROR").alias("error"),
    )


def url_traffic_summary(parsed_logs: DataFrame) -> DataFrame:
    """Per strict URL of parsed lines: requests, 5xx errors, bytes, distinct clients."""
    rows = request_urls(parsed_logs.where(F.col("parsed"))).withColumn("_code", parse_int("status"))
    return rows.groupBy(F.col("url_strict").alias("url")).agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_if(F.col("_code").between(500, 599)).alias("errors"),
        F.coalesce(F.sum(digits_bytes()), F.lit(0)).cast("long").alias("bytes"),
        F.count_distinct("ip").alias("clients"),
    )


def ip_hourly_traffic(parsed_logs: DataFrame) -> DataFrame:
    """Requests and all-digit bytes per client address and arrival hour."""
    rows = parsed_logs.where(F.col("parsed") & F.col("ip").isNotNull())
    return rows.groupBy("ip", arrival_hour().alias("hour")).agg(
        F.count(F.lit(1)).alias("requests"),
        F.coalesce(F.sum(digits_bytes()), F.lit(0)).cast("long").alias("bytes"),
    )


def status_code_counts(parsed_logs: DataFrame) -> DataFrame:
    """Requests per logged status text, parsed lines only."""
    return (
        parsed_logs.where(F.col("parsed")).groupBy("status").agg(F.count(F.lit(1)).alias("requests"))
    )


def error_urls_by_hour(parsed_logs: DataFrame) -> DataFrame:
    """5xx responses per event-time hour (offset ignored) and strict URL."""
    rows = request_urls(parsed_logs.where(F.col("parsed")))
    rows = rows.where(parse_int("status").between(500, 599)).withColumn("_t", event_time("date_time"))
    return (
        rows.where(F.col("_t").isNotNull())
        .groupBy(F.date_trunc("hour", "_t").alias("hour"), F.col("url_strict").alias("url"))
        .agg(F.count(F.lit(1)).alias("errors"))
    )


def late_lines(parsed_logs: DataFrame, threshold_seconds: int = 60) -> DataFrame:
    """Lines whose arrival second is more than ``threshold_seconds`` after the
    logged time (offset applied)."""
    rows = parsed_logs.where(F.col("parsed")).withColumn("event_time_utc", event_time("date_time", True))
    lateness = arrival_second("arrived_at") - F.unix_seconds("event_time_utc")
    return (
        rows.where(F.col("event_time_utc").isNotNull())
        .withColumn("lateness_seconds", lateness.cast("long"))
        .where(F.col("lateness_seconds") > threshold_seconds)
    )


def bad_lines(logs: DataFrame, line: str = "line") -> DataFrame:
    """Rows whose line does not match the log format."""
    return logs.where(~F.col(line).rlike(LOG_PATTERN))


def dedupe_by(df: DataFrame, keys: list[str]) -> DataFrame:
    """One row per key for inputs whose equal-key rows are exact copies.

    A hash aggregate on the key with map-side combining, so a burst of
    re-deliveries of one record collapses before the shuffle.
    """
    return df.dropDuplicates(keys)
