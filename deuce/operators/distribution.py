"""Histograms with automatic equal-width bins and Gaussian kernel densities.

Both work on a long table of (variable, value).  Per-variable statistics are
one aggregation; values are then binned (or counted and spread over the
density grid) with partial aggregation, so no variable's values are ever
gathered in one task.  The per-variable statistics table has one row per
variable and is the only side that is broadcast.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deuce.operators.quantiles import exact_quantiles


def long_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """(variable, value) rows for the non-NULL values of ``columns``."""
    cells = F.array(*[F.struct(F.lit(c).alias("variable"), F.col(c).cast("double").alias("value")) for c in columns])
    return df.select(F.inline(cells)).filter(F.col("value").isNotNull())


def auto_bins(values: DataFrame) -> DataFrame:
    """Per variable: n, min, max, the bin width and the number of bins.

    Width h = min(R / (log2 n + 1), max(2 IQR n^(-1/3), R / (2 sqrt n))),
    the smaller of the Sturges width and the larger of the Freedman-Diaconis
    and half square-root widths; k = ceil(R / h), or 1 when R or h is 0.
    """
    stats = values.groupBy("variable").agg(
        F.count(F.lit(1)).cast("bigint").alias("n"),
        F.min("value").alias("min"),
        F.max("value").alias("max"),
        F.stddev_samp("value").alias("std"),
    )
    quartiles = exact_quantiles(values, F.col("variable"), F.col("value"), [0.25, 0.75])
    stats = stats.join(quartiles.select(F.col("key").alias("variable"), F.col("quantiles").alias("_q")), "variable")
    n = F.col("n").cast("double")
    r = F.col("max") - F.col("min")
    iqr = F.col("_q")[1] - F.col("_q")[0]
    sturges = r / (F.log2(n) + F.lit(1.0))
    fd = F.lit(2.0) * iqr * F.pow(n, F.lit(-1.0 / 3.0))
    sqrt_half = r / (F.lit(2.0) * F.sqrt(n))
    h = F.least(sturges, F.greatest(fd, sqrt_half))
    k = F.when((r == 0) | (h == 0), F.lit(1)).otherwise(F.ceil(r / h)).cast("int")
    return stats.select("variable", "n", "min", "max", "std", h.alias("h"), k.alias("bins"))


def _edge(i: Column) -> Column:
    return F.col("min") + i * (F.col("max") - F.col("min")) / F.col("bins")


def histogram(values: DataFrame, bins: DataFrame | None = None) -> DataFrame:
    """Equal-width histogram per variable: variable, bin, lower, upper, count.

    Bin i spans [min + iR/k, min + (i+1)R/k); the last bin also holds the
    maximum.  Empty bins are listed with count 0.
    """
    bins = bins if bins is not None else auto_bins(values)
    shape = F.broadcast(bins.select("variable", "min", "max", "bins"))
    r = F.col("max") - F.col("min")
    guess = F.when(r > 0, F.floor((F.col("value") - F.col("min")) * F.col("bins") / r)).otherwise(F.lit(0)).cast("int")
    placed = values.join(shape, "variable").select("variable", "value", "min", "max", "bins", guess.alias("_g"))
    lower_fix = F.when(F.col("value") < _edge(F.col("_g")), F.col("_g") - 1).otherwise(F.col("_g"))
    upper_fix = F.when(F.col("value") >= _edge(F.col("_b") + 1), F.col("_b") + 1).otherwise(F.col("_b"))
    placed = placed.withColumn("_b", lower_fix).withColumn("_b", upper_fix)
    clamp = F.least(F.greatest(F.col("_b"), F.lit(0)), F.col("bins") - 1)
    counts = placed.groupBy("variable", clamp.alias("bin")).agg(F.count(F.lit(1)).cast("bigint").alias("count"))
    grid = bins.select("variable", "min", "max", "bins", F.explode(F.sequence(F.lit(0), F.col("bins") - 1)).alias("bin"))
    return grid.join(counts, ["variable", "bin"], "left").select(
        "variable",
        F.col("bin").cast("int").alias("bin"),
        _edge(F.col("bin")).alias("lower"),
        _edge(F.col("bin") + 1).alias("upper"),
        F.coalesce("count", F.lit(0).cast("bigint")).alias("count"),
    )


def gaussian_kde(values: DataFrame, bins: DataFrame | None = None, points: int = 200) -> DataFrame:
    """Gaussian kernel density per variable on ``points`` grid points.

    Bandwidth b = s n^(-1/5) (s the sample std); the grid runs from the
    smallest to the largest value.  ``scaled`` multiplies the density by n
    and the histogram bin width, to overlay the histogram's counts.
    Variables with s = 0 or NULL give no rows.  Distinct values are counted
    first, so the work is distinct values times grid points.
    """
    bins = bins if bins is not None else auto_bins(values)
    width = (F.col("max") - F.col("min")) / F.col("bins")
    stats = bins.filter(F.col("std").isNotNull() & (F.col("std") > 0)).select(
        "variable",
        "n",
        "min",
        "max",
        (F.col("std") * F.pow(F.col("n").cast("double"), F.lit(-0.2))).alias("bw"),
        width.alias("width"),
    )
    counted = values.groupBy("variable", "value").agg(F.count(F.lit(1)).alias("c"))
    spread = counted.join(F.broadcast(stats), "variable").select(
        "variable", "value", "c", "min", "max", "bw", F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("point")
    )
    gx = F.col("min") + F.col("point") * (F.col("max") - F.col("min")) / F.lit(points - 1)
    z = (gx - F.col("value")) / F.col("bw")
    kernel = F.col("c") * F.exp(F.lit(-0.5) * z * z)
    sums = spread.groupBy("variable", "point").agg(F.sum(kernel).alias("_k"), F.first(gx).alias("x"))
    density = F.col("_k") / (F.col("n") * F.col("bw") * F.lit((2.0 * 3.141592653589793) ** 0.5))
    return sums.join(F.broadcast(stats), "variable").select(
        "variable",
        F.col("point").cast("int").alias("point"),
        "x",
        density.alias("density"),
        (density * F.col("n") * F.col("width")).alias("scaled"),
    )

