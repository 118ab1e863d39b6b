"""Error-ratio alarm: breach detection and alerts with a cooldown."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.session import ensure_checkpoint_dir

EPISODE_BUCKET = 3600


def error_ratio_breaches(totals: DataFrame, min_events: int = 100, threshold: float = 0.5) -> DataFrame:
    """Ticks with more than ``min_events`` requests and errors above
    ``threshold`` times the successes (all strict; compared by
    multiplication so no successes cannot divide by zero).  ``ratio`` is
    errors over successes, NULL without successes."""
    s, e = F.col("success"), F.col("error")
    return totals.where((s + e > min_events) & (e > F.lit(threshold) * s)).select(
        "tick", "success", "error", F.try_divide(e.cast("double"), s.cast("double")).alias("ratio")
    )


def alerts_with_cooldown(breaches: DataFrame, cooldown: int = 10, bucket: int = EPISODE_BUCKET) -> DataFrame:
    """Alert on the first breach, then on each breach more than ``cooldown``
    seconds after the last *alert*.  ``breaches`` has one row per tick.

    Each breach points to the next one that may alert after it.  A breach with
    none in the ``cooldown`` seconds before it always alerts; the others that do
    are found by pointer doubling: every round doubles the alerts that a pointer
    skips and marks what the marked breaches point to.  So an outage of n
    alerts takes log2(n) joins, spread over all tasks.
    """
    ensure_checkpoint_dir(breaches.sparkSession)
    t, reach = F.unix_seconds("tick"), max(2 * cooldown, cooldown + 1)
    # Ticks near the edge of a bucket are in both, so no task orders more than one bucket.
    buckets = F.array_distinct(F.array(*(F.floor((t + d) / bucket) for d in (-reach, 0, reach))))
    near = Window.partitionBy("_b").orderBy("_t")
    jumps = (
        breaches.select(t.alias("_t"), F.explode(buckets).alias("_b"))
        .select(
            "_t",
            "_b",
            # A later breach than this one starts anew and needs no pointer.
            F.min("_t").over(near.rangeBetween(cooldown + 1, reach)).alias("_next"),
            (F.count("_t").over(near.rangeBetween(-cooldown, 0)) == 1).alias("_alerts"),
        )
        .where(F.col("_b") == F.floor(F.col("_t") / bucket))
        .drop("_b")
        .checkpoint()
    )
    while not jumps.where("_alerts and _next is not null").isEmpty():
        further = jumps.select(F.col("_t").alias("_next"), F.col("_next").alias("_after"))
        reached = jumps.where("_alerts and _next is not null").select(F.col("_next").alias("_t"), F.lit(True).alias("_hit"))
        jumps = (
            jumps.join(further, "_next", "left")
            .join(reached, "_t", "left")
            .select("_t", F.col("_after").alias("_next"), (F.col("_alerts") | F.coalesce("_hit", F.lit(False))).alias("_alerts"))
            .checkpoint()
        )
    alerts = jumps.where("_alerts").select("_t")
    return breaches.join(alerts, t == F.col("_t"), "left_semi").select("tick", "success", "error", "ratio")


def episodes(breaches: DataFrame, cooldown: int = 10, bucket: int = EPISODE_BUCKET) -> DataFrame:
    """Add the epoch second ``_t`` of each breach and the first one of its
    ``_episode``: a series of breaches at most ``cooldown`` seconds apart.

    Episode starts are found per hour bucket with ``lag`` and stitched across
    buckets through a per-bucket table, so no task orders the whole time line.
    """
    rows = breaches.withColumn("_t", F.unix_seconds("tick")).withColumn(
        "_b", F.floor(F.col("_t") / F.lit(bucket)).cast("long")
    )
    in_bucket = Window.partitionBy("_b").orderBy("_t")
    rows = rows.withColumn("_prev", F.lag("_t").over(in_bucket))
    per_bucket = rows.groupBy("_b").agg(
        F.min("_t").alias("_first"),
        F.max("_t").alias("_last"),
        F.max(F.when(F.col("_prev").isNotNull() & (F.col("_t") - F.col("_prev") > cooldown), F.col("_t"))).alias(
            "_gap_start"
        ),
    )
    order = Window.orderBy("_b")
    per_bucket = per_bucket.withColumn("_prev_last", F.lag("_last").over(order)).withColumn(
        "_first_starts", F.col("_prev_last").isNull() | (F.col("_first") - F.col("_prev_last") > cooldown)
    )
    per_bucket = per_bucket.withColumn(
        "_last_start", F.coalesce("_gap_start", F.when(F.col("_first_starts"), F.col("_first")))
    ).withColumn(
        "_carried",
        F.last("_last_start", ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, -1)),
    )
    rows = rows.join(per_bucket.select("_b", "_first_starts", "_carried"), "_b")
    is_start = F.when(F.col("_prev").isNull(), F.col("_first_starts")).otherwise(
        F.col("_t") - F.col("_prev") > cooldown
    )
    upto = in_bucket.rowsBetween(Window.unboundedPreceding, 0)
    return rows.withColumn(
        "_episode", F.coalesce(F.max(F.when(is_start, F.col("_t"))).over(upto), F.col("_carried"))
    )


def incident_report(breaches: DataFrame, errors: DataFrame, window: int = 3600, quiet: int = 10) -> DataFrame:
    """One row per incident, a series of breaches at most ``quiet`` seconds apart.

    ``errors`` counts the errors per second and URL (``s, url, error``).  An
    incident has all that any of its ticks counted, those of the ``window``
    seconds before its start included; they are found by the hours it covers.
    """
    incidents = episodes(breaches, quiet).groupBy(F.col("_episode").alias("start")).agg(F.max("_t").alias("end"))
    covered = F.sequence(F.expr(f"(start - {window}) div 3600"), F.expr("(end - 1) div 3600"))
    per_url = (
        incidents.withColumn("hour", F.explode(covered))
        .join(errors.withColumn("hour", F.expr("s div 3600")), "hour")
        .where((F.col("s") >= F.col("start") - window) & (F.col("s") < F.col("end")))
        .groupBy("start", "end", "url")
        .agg(F.sum("error").alias("n"))
    )
    worst = F.min(F.struct((-F.col("n")).alias("less"), "url"))
    return (
        per_url.groupBy("start", "end")
        .agg(F.sum("n").alias("errors"), worst.alias("worst"))
        .select(
            F.timestamp_seconds("start").alias("started_at"),
            F.timestamp_seconds("end").alias("ended_at"),
            "errors",
            F.col("worst.url").alias("worst_url"),
            (-F.col("worst.less")).alias("worst_url_errors"),
        )
    )
