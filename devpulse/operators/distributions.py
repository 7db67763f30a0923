"""Distribution profiles: exact quantiles, capping, histograms and densities.

Whole-column statistics (least, greatest, a quantile used as a cap) are
computed once as scalar subqueries: Spark runs each as its own small
aggregate job and injects the single value into the main plan, so no row is
collected to the driver and no frame is cross-joined. Before that, values are
folded to distinct ones with their multiplicity and kept in the shared folder,
so the documents behind them are read once however many statistics follow.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from devpulse.session import ensure_checkpoint_dir

DENSITY_POINTS = 200


def values_of(df: DataFrame, column: str) -> DataFrame:
    """A one-column frame ``v`` (double) of the values to profile."""
    return df.select(F.col(column).cast("double").alias("v"))


def folded(values: DataFrame) -> DataFrame:
    """Distinct values ``v``, NULLs left out, with their number of rows ``n``, computed now."""
    ensure_checkpoint_dir(values.sparkSession)
    return values.filter(F.col("v").isNotNull()).groupBy("v").agg(F.count(F.lit(1)).alias("n")).checkpoint()


def quantile(values: DataFrame, q: float) -> Column:
    """Exact quantile of folded values, interpolated linearly at position (n-1)q."""
    return values.select(F.percentile("v", q, F.col("n"))).scalar()


def clip_upper(values: DataFrame, cap: Column | float) -> DataFrame:
    """Replace every folded value above ``cap`` by ``cap``; none is dropped."""
    cap = cap if isinstance(cap, Column) else F.lit(float(cap))
    v, c = F.col("v"), F.col("cap")
    bound = values.select("v", "n", cap.alias("cap"))
    return bound.select(F.when(v > c, c).otherwise(v).alias("v"), "n")


def _stats(values: DataFrame) -> Column:
    """One scalar subquery with count, least, greatest and sample deviation.

    Every reference to a field of it reuses the same subquery, so the values
    are scanned once for all four statistics.
    """
    v, n = F.col("v"), F.col("n")
    total = F.sum(n).cast("double")
    squares = F.sum(n * v * v) - F.pow(F.sum(n * v), F.lit(2)) / total
    deviation = F.sqrt(F.try_divide(F.greatest(squares, F.lit(0.0)), total - 1))
    return values.select(
        F.struct(
            F.coalesce(total, F.lit(0.0)).alias("n"),
            F.min(v).alias("lo"),
            F.max(v).alias("hi"),
            F.when(F.min(v) == F.max(v), 0.0).otherwise(deviation).alias("s"),
        )
    ).scalar()


def _range(stats: Column, widen_equal: bool) -> tuple[Column, Column]:
    lo, hi = stats["lo"], stats["hi"]
    if not widen_equal:
        return lo, hi
    same = lo == hi
    return (
        F.when(same, lo - F.lit(0.5)).otherwise(lo),
        F.when(same, hi + F.lit(0.5)).otherwise(hi),
    )


def histogram(values: DataFrame, bins: int) -> DataFrame:
    """Equal-width histogram of folded values from the least to the greatest.

    Bin i holds lo+(i-1)*width <= v < lo+i*width, the last bin also holds the
    greatest value, and equal least and greatest values widen the range by
    0.5 each way. Every bin has a row, empty ones too; empty input gives no
    rows. The floor division is checked against the bin edges so rounding
    never moves a value across an edge.
    """
    stats = _stats(values)
    lo, hi = _range(F.col("st"), widen_equal=True)
    width = (hi - lo) / F.lit(float(bins))
    # The statistics subquery is bound to one column once, so the per-row
    # expressions below refer to a column instead of repeating the subquery.
    framed = values.select("v", "n", stats.alias("st")).select("v", "n", lo.alias("lo"), width.alias("width"))
    v, lo_c, w = F.col("v"), F.col("lo"), F.col("width")
    guess = F.floor((v - lo_c) / w) + F.lit(1)
    fixed = (
        F.when(v < lo_c + (guess - 1) * w, guess - 1)
        .when(v >= lo_c + guess * w, guess + 1)
        .otherwise(guess)
    )
    bin_of = F.least(F.greatest(fixed, F.lit(1)), F.lit(bins)).cast("int")
    counts = framed.groupBy(bin_of.alias("bin")).agg(F.sum("n").alias("count"))
    spark = values.sparkSession
    all_bins = (
        spark.range(1)
        .select(stats.alias("st"))
        .filter(F.col("st.n") > 0)
        .select(
            F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"),
            lo.alias("lo"),
            width.alias("width"),
        )
    )
    b = F.col("bin")
    return (
        all_bins.join(counts, "bin", "left")
        .select(
            b.cast("int").alias("bin"),
            (lo_c + (b - 1) * w).cast("double").alias("bin_start"),
            (lo_c + b * w).cast("double").alias("bin_end"),
            F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count"),
        )
        .orderBy("bin")
    )


def density(values: DataFrame, bins: int, points: int = DENSITY_POINTS) -> DataFrame:
    """Gaussian kernel density of folded values on the count scale of their histogram.

    Bandwidth is Scott's rule, h = s * n^(-1/5) with s the sample standard
    deviation. The curve is evaluated at ``points`` evenly spaced points from
    the least to the greatest value and scaled by n times the bin width, so
    it overlays a ``bins``-bin histogram. Each distinct value adds its kernel
    to every point and the per-point sums are aggregated, so the work is
    points x distinct values and never a pairing of rows.
    No rows when n < 2 or s = 0.
    """
    stats = _stats(values)
    st = F.col("st")
    n, s = st["n"], st["s"]
    lo, hi = _range(st, widen_equal=False)
    h = s * F.pow(n, F.lit(-0.2))
    step = (hi - lo) / F.lit(float(points - 1))
    width = (hi - lo) / F.lit(float(bins))
    norm = width / (h * F.lit(math.sqrt(2.0 * math.pi)))
    distinct = values.groupBy("v").agg(F.sum("n").cast("double").alias("c"))
    # Bind the statistics to columns once; a subquery may not appear inside a
    # lambda, and binding keeps it from being repeated per expression.
    params = (
        distinct.select("v", "c", stats.alias("st"))
        .filter((n >= 2) & (s > 0))
        .select("v", "c", lo.alias("lo"), step.alias("step"), h.alias("h"), norm.alias("norm"))
    )
    kernels = params.select(
        "lo",
        "step",
        "norm",
        F.posexplode(
            F.transform(
                F.sequence(F.lit(0), F.lit(points - 1)),
                lambda k: F.col("c")
                * F.exp(
                    -0.5 * F.pow((F.col("lo") + k * F.col("step") - F.col("v")) / F.col("h"), 2)
                ),
            )
        ).alias("point", "kernel"),
    )
    sums = kernels.groupBy("point").agg(
        F.sum("kernel").alias("total"),
        F.first("lo").alias("lo"),
        F.first("step").alias("step"),
        F.first("norm").alias("norm"),
    )
    return sums.select(
        F.col("point").cast("int").alias("point"),
        (F.col("lo") + F.col("point") * F.col("step")).cast("double").alias("x"),
        (F.col("total") * F.col("norm")).cast("double").alias("density"),
    ).orderBy("point")
