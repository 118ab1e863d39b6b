"""Time windows over arrival or event time.

Sliding windows of ``W`` seconds advancing every second are not built with
``F.window(ts, W, 1)``, which copies every row ``W`` times.  Instead rows are
counted once per second (a *pane*), each pane adds ``+n`` at ``s + 1`` and
``-n`` at ``s + W + 1``, and a running sum of these deltas gives the
window's value at every change point.  Running sums are split into buckets
(one hour by default): each bucket is summed in its own window partition and
starts from the total of all earlier buckets, taken from a small per-bucket
table, so no single task sees the whole time line.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F

from quarry.operators.weblogs import arrival_second
from quarry.session import ensure_checkpoint_dir

DEFAULT_BUCKET = 3600
# Seconds per span over which sliding top-k computes its count floors.
PRUNE_SPAN = 60


def status_panes(classified: DataFrame, time_col: str = "arrived_at") -> DataFrame:
    """Success and error counts per arrival second ``s`` (epoch seconds).  Rows without a time don't count."""
    return classified.where(F.col(time_col).isNotNull()).groupBy(arrival_second(time_col).alias("s")).agg(
        F.count_if(F.col("class") == "SUCCESS").alias("success"),
        F.count_if(F.col("class") == "ERROR").alias("error"),
    )


def key_panes(df: DataFrame, key: Column, time_col: str, key_name: str) -> DataFrame:
    """Rows per key and arrival second ``s``.  Rows without a time don't count."""
    return df.where(F.col(time_col).isNotNull()).groupBy(key.alias(key_name), arrival_second(time_col).alias("s")).agg(F.count(F.lit(1)).alias("n"))


def bucketed_running_sum(
    df: DataFrame, keys: list[str], order_col: str, values: list[str], bucket: int = DEFAULT_BUCKET
) -> DataFrame:
    """Running sums of ``values`` per ``keys`` in ``order_col`` order (an integer
    unique within a key), computed bucket by bucket plus opening totals."""
    df = df.withColumn("_b", F.floor(F.col(order_col) / F.lit(bucket)).cast("long"))
    totals = df.groupBy(*keys, "_b").agg(*[F.sum(v).alias(f"_t_{v}") for v in values])
    before = Window.partitionBy(*keys).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    opening = totals.select(
        *keys, "_b", *[F.coalesce(F.sum(f"_t_{v}").over(before), F.lit(0)).alias(f"_o_{v}") for v in values]
    )
    upto = Window.partitionBy(*keys, "_b").orderBy(order_col).rowsBetween(Window.unboundedPreceding, 0)
    joined = df.join(opening, [*keys, "_b"])
    return joined.select(
        *keys,
        order_col,
        "_b",
        *[(F.col(f"_o_{v}") + F.sum(v).over(upto)).cast("long").alias(v) for v in values],
    )


def _deltas(panes: DataFrame, keys: list[str], values: list[str], window: int) -> DataFrame:
    """Each pane enters the window at ``s + 1`` and leaves at ``s + window + 1``;
    both signed rows come from one pass over the panes."""
    enter = F.struct((F.col("s") + 1).alias("tick"), *[F.col(v).alias(v) for v in values])
    leave = F.struct((F.col("s") + window + 1).alias("tick"), *[(-F.col(v)).alias(v) for v in values])
    signed = panes.select(*keys, F.explode(F.array(enter, leave)).alias("_d"))
    return signed.groupBy(*keys, F.col("_d.tick").alias("tick")).agg(*[F.sum(f"_d.{v}").alias(v) for v in values])


def sliding_totals_filled(
    panes: DataFrame, values: list[str], window: int, bucket: int = DEFAULT_BUCKET
) -> DataFrame:
    """Window totals at every tick from the first pane + 1 to the last pane + ``window``.

    The panes are checkpointed (one row per second), the tick range is
    generated with ``spark.range`` (distributed) from their two bounds, and
    quiet ticks carry zeros.
    """
    spark = panes.sparkSession
    # Panes hold one row per second; they are written once, and their first
    # and last second are observed while they are written.
    ensure_checkpoint_dir(spark)
    bounds = Observation()
    panes = panes.observe(bounds, F.min("s").alias("lo"), F.max("s").alias("hi")).checkpoint()
    lo, hi = bounds.get["lo"], bounds.get["hi"]
    if lo is None:
        return spark.createDataFrame([], "tick timestamp, " + ", ".join(f"{v} bigint" for v in values))
    deltas = _deltas(panes, [], values, window)
    n_ticks = hi + window - lo
    parts = max(1, min(spark.sparkContext.defaultParallelism * 4, n_ticks // bucket + 1))
    ticks = spark.range(lo + 1, hi + window + 1, numPartitions=parts).withColumnRenamed("id", "tick")
    filled = ticks.join(deltas, "tick", "left").select(
        "tick", *[F.coalesce(F.col(v), F.lit(0)).alias(v) for v in values]
    )
    sums = bucketed_running_sum(filled, [], "tick", values, bucket)
    return sums.select(F.timestamp_seconds("tick").alias("tick"), *values)


def sliding_status_totals(panes: DataFrame, window: int = 3600, bucket: int = DEFAULT_BUCKET) -> DataFrame:
    """Success and error totals over the trailing ``window`` seconds at every tick."""
    return sliding_totals_filled(panes, ["success", "error"], window, bucket)


def panes_since(panes: DataFrame, window: int, since: int | None) -> DataFrame:
    """Panes that count at some tick after ``since`` (all panes when ``None``):
    a pane at second ``s`` counts at ticks ``s + 1`` to ``s + window``."""
    return panes if since is None else panes.where(F.col("s") > F.lit(since - window))


def ticks_after(report: DataFrame, since: int | None) -> DataFrame:
    """Rows of a per-tick report whose tick is after ``since`` epoch seconds."""
    return report if since is None else report.where(F.col("tick") > F.timestamp_seconds(F.lit(since)))


def count_segments(
    panes: DataFrame, key: str, window: int, value: str = "n", bucket: int = DEFAULT_BUCKET
) -> DataFrame:
    """Per key, the runs ``[tick, _end)`` of ticks with one constant, positive
    trailing-window count ``value``.  Panes without a key don't count; those of
    one key and second add up.

    Every run lies inside one bucket.  A pane that leaves the window in the next
    bucket (``window`` must not exceed ``bucket``) enters again at its start, so
    each bucket is summed on its own and the rows are shuffled once.
    """
    if window > bucket:
        raise ValueError("window must not exceed the bucket size")
    n, enter, leave = F.col(value), F.col("s") + 1, F.col("s") + window + 1
    next_start = (F.floor(enter / F.lit(bucket)) + 1) * bucket

    def change(tick: Column, by: Column) -> Column:
        return F.struct(tick.cast("long").alias("tick"), by.cast("long").alias(value))

    inside = F.array(change(enter, n), change(leave, -n))
    across = F.array(change(enter, n), change(next_start, n), change(leave, -n))
    points = (
        panes.where(F.col(key).isNotNull())
        .select(key, F.inline(F.when(leave < next_start, inside).otherwise(across)))
        .withColumn("_b", F.floor(F.col("tick") / F.lit(bucket)).cast("long"))
        .repartition(key, "_b")
        .groupBy(key, "_b", "tick")
        .agg(F.sum(value).alias(value))
    )
    order = Window.partitionBy(key, "_b").orderBy("tick")
    upto = order.rowsBetween(Window.unboundedPreceding, 0)
    end = F.coalesce(F.lead("tick").over(order), (F.col("_b") + 1) * F.lit(bucket))
    runs = points.select(key, "tick", end.alias("_end"), F.sum(value).over(upto).alias(value))
    return runs.where(F.col(value) > 0)


def sliding_counts(
    panes: DataFrame, key: str, window: int, value: str = "n", bucket: int = DEFAULT_BUCKET
) -> DataFrame:
    """Per key, the trailing-window count at every tick where it is positive."""
    segments = count_segments(panes, key, window, value, bucket)
    return segments.select(
        key, F.explode(F.sequence(F.col("tick"), F.col("_end") - 1)).alias("tick"), F.col(value)
    )


def top_k_sliding(
    panes: DataFrame,
    key: str,
    window: int,
    k: int = 10,
    value: str = "n",
    count_name: str = "count",
    span: int = PRUNE_SPAN,
) -> DataFrame:
    """The ``k`` keys with the highest trailing-window count at each tick,
    ranked by count descending then key ascending.

    Expanding every key to every tick at which it is counted multiplies the
    rows by up to the window length, mostly for rarely seen keys that never
    rank.  So the constant-count runs are first cut at ``span``-second
    boundaries.  Within a span, the keys counted at every tick give a floor
    for the ``k``-th count: if ``k`` keys hold at least ``L`` throughout, a
    piece whose count is below ``L`` is beaten at each of its ticks by all of
    them and cannot rank.  Only the remaining pieces are expanded to ticks.
    The floor is a proven bound, so no key that can rank is dropped.
    """
    # The runs feed both the floors and the kept pieces; they are written once.
    ensure_checkpoint_dir(panes.sparkSession)
    segments = count_segments(panes, key, window, value).checkpoint()
    first = F.floor(F.col("tick") / F.lit(span)).cast("long")
    last = F.floor((F.col("_end") - 1) / F.lit(span)).cast("long")
    pieces = segments.select(key, value, "tick", "_end", F.explode(F.sequence(first, last)).alias("_g")).select(
        key,
        value,
        "_g",
        F.greatest(F.col("tick"), F.col("_g") * F.lit(span)).alias("_lo"),
        F.least(F.col("_end"), (F.col("_g") + 1) * F.lit(span)).alias("_hi"),
    )
    # Keys counted at every tick of a span, with their smallest count there.
    steady = (
        pieces.groupBy(key, "_g")
        .agg(F.sum(F.col("_hi") - F.col("_lo")).alias("_covered"), F.min(value).alias("_least"))
        .where(F.col("_covered") == span)
    )
    floors = (
        steady.withColumn("_r", F.row_number().over(Window.partitionBy("_g").orderBy(F.col("_least").desc())))
        .where(F.col("_r") == k)
        .select("_g", F.col("_least").alias("_floor"))
    )
    kept = pieces.join(floors, "_g", "left").where(F.col("_floor").isNull() | (F.col(value) >= F.col("_floor")))
    counts = kept.select(key, F.explode(F.sequence(F.col("_lo"), F.col("_hi") - 1)).alias("tick"), value)
    w = Window.partitionBy("tick").orderBy(F.col(value).desc(), F.col(key).asc())
    ranked = counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select(
        F.timestamp_seconds("tick").alias("tick"),
        F.col("rank").cast("int"),
        F.col(key),
        F.col(value).cast("long").alias(count_name),
    )


def hourly_status_counts(parsed_logs: DataFrame, size: str = "1 hour") -> DataFrame:
    """Lines per logged status and event-time window (offset ignored), parsed
    lines with a valid date only; works on batch and streaming inputs."""
    from quarry.operators.weblogs import event_time

    rows = parsed_logs.where(F.col("parsed")).withColumn("_et", event_time("date_time"))
    rows = rows.where(F.col("_et").isNotNull())
    counts = rows.groupBy(F.window("_et", size).alias("w"), "status").agg(F.count(F.lit(1)).alias("count"))
    return counts.select(
        F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "status", "count"
    )


def cumulative_totals(
    per_second: DataFrame, sums: list[str], maxima: list[str], bucket: int = DEFAULT_BUCKET
) -> DataFrame:
    """Running sums and running maxima over seconds ``s`` since the first one.

    Sums go through :func:`bucketed_running_sum`; maxima use the same bucket
    split with the earlier buckets' maximum as the opening value.
    """
    run = bucketed_running_sum(per_second.select("s", *sums), [], "s", sums, bucket)
    df = per_second.select("s", *maxima).withColumn("_b", F.floor(F.col("s") / F.lit(bucket)).cast("long"))
    bmax = df.groupBy("_b").agg(*[F.max(m).alias(f"_m_{m}") for m in maxima])
    before = Window.orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    opening = bmax.select("_b", *[F.max(f"_m_{m}").over(before).alias(f"_o_{m}") for m in maxima])
    upto = Window.partitionBy("_b").orderBy("s").rowsBetween(Window.unboundedPreceding, 0)
    mx = df.join(opening, "_b").select(
        "s", *[F.greatest(F.col(f"_o_{m}"), F.max(m).over(upto)).alias(m) for m in maxima]
    )
    return run.drop("_b").join(mx, "s")
