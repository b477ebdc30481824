"""Ordered per-series operations as windows partitioned by the series keys.

Series are first reduced to one value per key and day, so a
station's window partition holds at most one row per calendar day (about 15,000 rows
for 40 years) however many copies of its readings arrive. Frames only grow forward
(``unboundedPreceding .. currentRow``), which Spark evaluates in one pass; values
"from the next known row" are read with a descending order instead of a following frame.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from snowline.functions.numbers import nan_to_null
from snowline.schemas import STATION_KEYS, SWE
from snowline.session import spread

ROUNDING = 1e-12  # relative error that sums and differences of a series' values may leave


def to_series(df: DataFrame, keys: Sequence[str] = STATION_KEYS, time: str = "date", value: str = SWE) -> DataFrame:
    """Project any measure to the model input form ``(keys..., ds, y)``."""
    return df.select(*keys, F.col(time).alias("ds"), F.col(value).alias("y"))


def daily_series(
    df: DataFrame, keys: Sequence[str] = STATION_KEYS, time: str = "date", value: str = SWE
) -> DataFrame:
    """One value per key and day: the mean of the day's non-missing values.

    Days without any value are absent.
    """
    return (
        df.select(*keys, F.col(time).alias("ds"), nan_to_null(value).alias("y"))
        .filter(F.col("y").isNotNull())
        .groupBy(*keys, "ds")
        .agg(F.avg("y").alias("y"))
    )


def resample_daily(series: DataFrame, keys: Sequence[str] = STATION_KEYS) -> DataFrame:
    """Every calendar day from each series' first day to its last; new days are NULL.

    Each row expands to the days up to the next row's day, so no calendar table is joined.
    Days must be unique per key (as :func:`daily_series` guarantees).
    """
    w = Window.partitionBy(*keys).orderBy("ds")
    nxt = F.lead("ds").over(w)
    spans = series.withColumn("_last", F.coalesce(F.date_sub(nxt, 1), F.col("ds")))
    days = spans.select(*keys, "ds", "y", F.explode(F.sequence("ds", "_last")).alias("_day"))
    return days.select(
        *keys,
        F.col("_day").alias("ds"),
        F.when(F.col("_day") == F.col("ds"), F.col("y")).alias("y"),
    )


def interpolate_linear(df: DataFrame, keys: Sequence[str] = STATION_KEYS, time: str = "ds", value: str = "y") -> DataFrame:
    """Fill NULLs on the straight line between the nearest known days, by day count.

    Leading NULLs stay NULL; trailing NULLs repeat the last known value; no gap limit.
    """
    fwd = Window.partitionBy(*keys).orderBy(F.col(time).asc()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    bwd = Window.partitionBy(*keys).orderBy(F.col(time).desc()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    y = F.col(value)
    known_t = F.when(y.isNotNull(), F.col(time))
    filled = (
        df.withColumn("_t0", F.last(known_t, ignorenulls=True).over(fwd))
        .withColumn("_y0", F.last(y, ignorenulls=True).over(fwd))
        .withColumn("_t1", F.last(known_t, ignorenulls=True).over(bwd))
        .withColumn("_y1", F.last(y, ignorenulls=True).over(bwd))
    )
    frac = F.datediff(F.col(time), F.col("_t0")) / F.datediff(F.col("_t1"), F.col("_t0"))
    line = F.col("_y0") + (F.col("_y1") - F.col("_y0")) * frac
    out = (
        F.when(y.isNotNull(), y)
        .when(F.col("_t0").isNull(), F.lit(None).cast("double"))
        .when(F.col("_t1").isNull(), F.col("_y0"))
        .otherwise(line)
    )
    return filled.withColumn(value, out).drop("_t0", "_y0", "_t1", "_y1")


def gaps(series: DataFrame, keys: Sequence[str] = STATION_KEYS, time: str = "ds", min_days: int = 1) -> DataFrame:
    """Runs of missing days between consecutive days of each series: first and last
    missing day and their count, for runs of at least ``min_days`` days."""
    w = Window.partitionBy(*keys).orderBy(time)
    prev = F.lag(time).over(w)
    staged = series.select(*keys, time).withColumn("_prev", prev)
    missing = F.datediff(F.col(time), F.col("_prev")) - 1
    return staged.filter(missing >= min_days).select(
        *keys,
        F.date_add(F.col("_prev"), 1).alias("gap_start"),
        F.date_sub(F.col(time), 1).alias("gap_end"),
        missing.cast("int").alias("missing_days"),
    )


def sample_every(df: DataFrame, keys: Sequence[str] = STATION_KEYS, step: int = 7, time: str = "ds") -> DataFrame:
    """Rows 1, 1+step, 1+2*step... of each series, counted from its own first row."""
    w = Window.partitionBy(*keys).orderBy(time)
    return (
        df.withColumn("_rn", F.row_number().over(w))
        .filter((F.col("_rn") - 1) % step == 0)
        .drop("_rn")
    )


def by_series(df: DataFrame, keys: Sequence[str] = STATION_KEYS, partitions: int | None = None) -> DataFrame:
    """Hash-spread rows by series over a fixed number of tasks (default: the session's
    shuffle partitions).

    Windows and grouped model fits over the series then reuse this partitioning without
    another shuffle. The count is explicit because per-series work is CPU-heavy on little
    data: adaptive execution would otherwise merge the partitions into a few tasks.
    """
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(n, *keys)


def weekly_series(
    df: DataFrame,
    keys: Sequence[str] = STATION_KEYS,
    time: str = "date",
    value: str = SWE,
    step: int = 7,
    partitions: int | None = None,
) -> DataFrame:
    """Daily means, resampled to every day, filled on straight lines, then every
    ``step``-th day from each series' first day; spread by series (see :func:`by_series`),
    by default over as many tasks as the rows of ``df`` need."""
    rows = df.select(*keys, time, value)
    dealt = rows if partitions else spread(rows, keys)
    daily = daily_series(dealt, keys, time, value)
    daily = by_series(daily, keys, partitions) if dealt is rows else daily
    return sample_every(interpolate_linear(resample_daily(daily, keys), keys), keys, step)


def first_valid_after(
    df: DataFrame, keys: Sequence[str], cutoff, time: str = "date", value: str = SWE, name: str = "first_date"
) -> DataFrame:
    """First time strictly after ``cutoff`` that has a value, per key."""
    from snowline.operators.filters import _date

    c = F.col(time)
    return (
        df.filter((c > F.lit(_date(cutoff))) & nan_to_null(value).isNotNull())
        .groupBy(*keys)
        .agg(F.min(time).alias(name))
    )


def seasonal_decompose(
    df: DataFrame, keys: Sequence[str] = STATION_KEYS, period: int = 52, time: str = "ds", value: str = "y"
) -> DataFrame:
    """Classical additive decomposition into trend, seasonal and residual.

    * trend: centred moving average; an even period uses period+1 points with half
      weight at both ends, an odd period a plain mean; NULL where the window is short.
    * phase: zero-based row position modulo the period (not the calendar week).
    * seasonal: mean of ``y - trend`` per phase, minus the mean of those period means.
    * resid: ``y - trend - seasonal``.

    Series need no gaps (use :func:`weekly_series`) and at least two full periods;
    shorter series give no rows.
    """
    keys = list(keys)
    order = Window.partitionBy(*keys).orderBy(time)
    whole = Window.partitionBy(*keys)
    y = F.col(value)
    half = period // 2
    if period % 2 == 0:
        core = F.sum(y).over(order.rowsBetween(-(half - 1), half - 1))
        trend = (0.5 * F.lag(y, half).over(order) + core + 0.5 * F.lead(y, half).over(order)) / period
    else:
        frame = order.rowsBetween(-half, half)
        trend = F.when(F.count(y).over(frame) == period, F.avg(y).over(frame))
    by_phase = Window.partitionBy(*keys, "phase")
    staged = (
        df.withColumn("_rn", F.row_number().over(order))
        .withColumn("_n", F.count(F.lit(1)).over(whole))
        .filter(F.col("_n") >= 2 * period)
        .withColumn("trend", trend)
        .withColumn("phase", ((F.col("_rn") - 1) % period).cast("int"))
        .withColumn("_mean_k", F.avg(y - F.col("trend")).over(by_phase))
        .withColumn("_rows_k", F.count(F.lit(1)).over(by_phase))
    )
    centre = F.sum(F.col("_mean_k") / F.col("_rows_k")).over(whole) / period
    out = staged.withColumn("seasonal", F.col("_mean_k") - centre).withColumn(
        "resid", y - F.col("trend") - F.col("seasonal")
    )
    return out.drop("_rn", "_n", "_mean_k", "_rows_k")


def autocorrelation(
    df: DataFrame, keys: Sequence[str], max_lag: int = 10, time: str = "ds", value: str = "resid", source: str | None = None
) -> DataFrame:
    """Sample autocorrelation at lags 0..max_lag over each key's non-NULL values.

    ``source`` names the column that the values were computed from: deviations as small as
    its rounding error then count as none.

    acf_k = sum_{t<=n-k} (x_t - mean)(x_{t+k} - mean) / sum_t (x_t - mean)^2, with the
    whole-series mean. Keys with n <= max_lag values or a constant series give no rows.
    """
    keys = list(keys)
    x = df.filter(F.col(value).isNotNull()).select(*keys, time, F.col(value).alias("_x"), F.abs(source or value).alias("_size"))
    order = Window.partitionBy(*keys).orderBy(time)
    whole = Window.partitionBy(*keys)
    dev = x.withColumn("_d", F.col("_x") - F.avg("_x").over(whole))
    for k in range(1, max_lag + 1):
        dev = dev.withColumn(f"_l{k}", F.lead("_d", k).over(order))
    sums = dev.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("_n"),
        F.sum(F.col("_d") * F.col("_d")).alias("_s0"),
        F.max("_size").alias("_size"),
        *[F.sum(F.col("_d") * F.col(f"_l{k}")).alias(f"_s{k}") for k in range(1, max_lag + 1)],
    )
    sums = sums.filter((F.col("_n") > max_lag) & (F.sqrt(F.col("_s0") / F.col("_n")) > ROUNDING * F.col("_size")))
    lags = F.array(
        F.struct(F.lit(0).alias("lag"), F.lit(1.0).alias("acf")),
        *[F.struct(F.lit(k).alias("lag"), (F.col(f"_s{k}") / F.col("_s0")).alias("acf")) for k in range(1, max_lag + 1)],
    )
    return sums.select(*keys, F.inline(lags))
