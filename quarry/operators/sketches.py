"""Approximate aggregates: distinct counts, heavy hitters and quantiles.

All are mergeable sketches that Spark computes partially per task and merges
after the shuffle, so their memory is fixed whatever the input size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# HyperLogLog++ relative standard deviation: 1% keeps the 3-sigma error under
# a 5% target; a 2% target needs 0.5% (four times the registers).
DISTINCT_RSD = 0.01
FINE_DISTINCT_RSD = 0.005
# percentile_approx accuracy: rank error is at most n / accuracy.
QUANTILE_ACCURACY = 10_000


def approx_distinct(df: DataFrame, col: str, by: list[Column | str] | None = None, rsd: float = DISTINCT_RSD) -> DataFrame:
    """HyperLogLog++ estimate of distinct ``col`` values, overall or per group."""
    est = F.approx_count_distinct(col, rsd).cast("double").alias("estimate")
    return df.groupBy(*by).agg(est) if by else df.agg(est)


def approx_quantiles(
    df: DataFrame, value: str, by: list[str], quantiles: dict[str, float], accuracy: int = QUANTILE_ACCURACY
) -> DataFrame:
    """Exact group size ``n`` and approximate quantiles (Greenwald-Khanna) per group."""
    probs = list(quantiles.values())
    agg = df.groupBy(*by).agg(
        F.count(value).alias("n"), F.percentile_approx(value, probs, accuracy).alias("_q")
    )
    return agg.select(*by, "n", *[F.get(F.col("_q"), i).alias(name) for i, name in enumerate(quantiles)])


def heavy_hitters(df: DataFrame, item: str, support: float = 0.01) -> DataFrame:
    """Items holding more than ``support`` of all occurrences, with their counts.

    The per-item count is a partial aggregate combined map-side, so a hot
    item never gathers its rows in one task, and the threshold is compared
    with the grand total (the sum of the counts) through a scalar subquery.  Counts are exact,
    which satisfies any error bound on the estimate.
    """
    counts = df.groupBy(item).agg(F.count(F.lit(1)).alias("uses"))
    # The total is summed from the per-item counts, so the subquery reuses the
    # counts' shuffle instead of scanning the input again.
    total = counts.agg(F.sum("uses")).scalar()
    return counts.where(F.col("uses") > F.lit(support) * total).select(
        item, F.col("uses").cast("double").alias("uses_estimate")
    )
