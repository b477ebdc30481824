"""Residual diagnostics: standardized residuals, their density, normal Q-Q points and
autocorrelation, as one long table per series (the data behind four diagnostic panels)."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from snowline.operators.series import autocorrelation

# Rational approximation of the inverse standard normal CDF (P. J. Acklam), relative
# error below 1.2e-9: numerator and denominator coefficients of the central region,
# then of the tails, and the break point between them.
_A = [-3.969683028665376e01, 2.209460984245205e02, -2.759285104469687e02, 1.383577518672690e02, -3.066479806614716e01, 2.506628277459239e00]
_B = [-5.447609879822406e01, 1.615858368580409e02, -1.556989798598866e02, 6.680131188771972e01, -1.328068155288572e01]
_C = [-7.784894002430293e-03, -3.223964580411365e-01, -2.400758277161838e00, -2.549732539343734e00, 4.374664141464968e00, 2.938163982698783e00]
_D = [7.784695709041462e-03, 3.224671290700398e-01, 2.445134137142996e00, 3.754408661907416e00]
_P_LOW = 0.02425


def _horner(coefs: Sequence[float], x: Column) -> Column:
    acc = F.lit(coefs[0])
    for c in coefs[1:]:
        acc = acc * x + F.lit(c)
    return acc


def normal_quantile(p: Column) -> Column:
    """Inverse standard normal CDF for 0 < p < 1, as a built-in column expression."""
    q = p - 0.5
    r = q * q
    central = q * _horner(_A, r) / (_horner(_B, r) * r + 1.0)
    ql = F.sqrt(-2.0 * F.log(p))
    low = _horner(_C, ql) / (_horner(_D, ql) * ql + 1.0)
    qh = F.sqrt(-2.0 * F.log(1.0 - p))
    high = -_horner(_C, qh) / (_horner(_D, qh) * qh + 1.0)
    return F.when(p < _P_LOW, low).when(p > 1.0 - _P_LOW, high).otherwise(central)


def residual_diagnostics(
    residuals: DataFrame,
    keys: Sequence[str],
    time: str = "ds",
    value: str = "resid",
    bin_width: float = 0.25,
    max_lag: int = 10,
) -> DataFrame:
    """Long table ``(keys, panel, position, ds, x, y)`` with panels:

    * ``standardized``: residual minus its mean, over its standard deviation, by time;
    * ``density``: histogram density of standardized residuals (bins of ``bin_width``);
    * ``normal``: the standard normal density at the same bin centres;
    * ``qq``: sorted standardized residuals against normal quantiles of (i - 0.5) / n;
    * ``acf``: autocorrelation at lags 0..max_lag.
    """
    keys = list(keys)
    r = residuals.filter(F.col(value).isNotNull()).select(*keys, time, F.col(value).alias("_r"))
    whole = Window.partitionBy(*keys)
    std = (
        r.withColumn("_sd", F.stddev_samp("_r").over(whole))
        .withColumn("_n", F.count(F.lit(1)).over(whole))
        .filter(F.col("_sd") > 0)
        .withColumn("_z", (F.col("_r") - F.avg("_r").over(whole)) / F.col("_sd"))
    )
    by_time = Window.partitionBy(*keys).orderBy(time)
    by_value = Window.partitionBy(*keys).orderBy("_z", time)
    standardized = std.select(
        *keys,
        F.lit("standardized").alias("panel"),
        F.row_number().over(by_time).cast("int").alias("position"),
        F.col(time).alias("ds"),
        F.row_number().over(by_time).cast("double").alias("x"),
        F.col("_z").alias("y"),
    )
    rank = F.row_number().over(by_value)
    qq = std.select(
        *keys,
        F.lit("qq").alias("panel"),
        rank.cast("int").alias("position"),
        F.col(time).alias("ds"),
        normal_quantile((rank - 0.5) / F.col("_n")).alias("x"),
        F.col("_z").alias("y"),
    )
    bins = std.groupBy(*keys, F.floor(F.col("_z") / bin_width).alias("_b")).agg(
        F.count(F.lit(1)).alias("_c"), F.first("_n").alias("_n")
    )
    centre = (F.col("_b") + 0.5) * bin_width
    density = bins.select(
        *keys,
        F.lit("density").alias("panel"),
        F.col("_b").cast("int").alias("position"),
        F.lit(None).cast("date").alias("ds"),
        centre.alias("x"),
        (F.col("_c") / (F.col("_n") * bin_width)).alias("y"),
    )
    normal = bins.select(
        *keys,
        F.lit("normal").alias("panel"),
        F.col("_b").cast("int").alias("position"),
        F.lit(None).cast("date").alias("ds"),
        centre.alias("x"),
        (F.exp(-0.5 * centre * centre) / math.sqrt(2 * math.pi)).alias("y"),
    )
    acf = autocorrelation(residuals, keys, max_lag, time, value).select(
        *keys,
        F.lit("acf").alias("panel"),
        F.col("lag").cast("int").alias("position"),
        F.lit(None).cast("date").alias("ds"),
        F.col("lag").cast("double").alias("x"),
        F.col("acf").alias("y"),
    )
    return standardized.unionByName(density).unionByName(normal).unionByName(qq).unionByName(acf)
