"""Orderings, positions and limits.

Positions inside a station or state come from windows over that key. A position over a
whole table is built from per-value counts, value-range buckets and prefix sums, so no
single task sees the whole table; the only unpartitioned window runs over one row per
bucket.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from snowline.functions.text import station_label
from snowline.session import kept


def attach_scalars(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Add the columns of a global aggregate (exactly one row) to every row of ``df``.

    The one-row side has a proven size, so it is broadcast; the join is on a constant.
    """
    return df.withColumn("_one", F.lit(0)).join(
        F.broadcast(one_row.withColumn("_one", F.lit(0))), "_one"
    ).drop("_one")


def rank_position(df: DataFrame, col: str, name: str = "position", buckets: int | None = None) -> DataFrame:
    """``1 + number of rows whose value is smaller``; equal values share a position and
    NULLs come after all others (SQL ``rank()`` over the ascending order, nulls last).

    Distinct values are counted first (hot values collapse map-side), split into value
    ranges by approximate quantiles, prefix-summed inside each range, offset by the
    counts of lower ranges, and joined back to the rows. The rows are kept first: sums of
    fractions could differ in the last bit if they were computed twice.
    """
    spark = df.sparkSession
    df = kept(df, "ranked-rows")
    b = buckets or max(2, int(spark.conf.get("spark.sql.shuffle.partitions")))
    counts = df.groupBy(col).agg(F.count(F.lit(1)).alias("_c"))
    bounds = counts.agg(
        F.percentile_approx(col, [i / b for i in range(1, b)], 10000).alias("_bounds")
    )
    v = F.col(col)
    with_bucket = attach_scalars(counts, bounds).withColumn(
        "_bucket",
        F.when(v.isNull(), F.lit(b)).otherwise(F.size(F.filter("_bounds", lambda x: x < v))),
    ).drop("_bounds")
    per_bucket = with_bucket.groupBy("_bucket").agg(F.sum("_c").alias("_bc"))
    # At most ``b + 1`` rows: a global running sum over them is tiny.
    offsets = per_bucket.withColumn(
        "_offset",
        F.coalesce(
            F.sum("_bc").over(Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ),
    ).drop("_bc")
    inner = Window.partitionBy("_bucket").orderBy(v.asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    positions = (
        with_bucket.join(offsets, "_bucket")
        .withColumn("_before", F.coalesce(F.sum("_c").over(inner), F.lit(0)))
        .select(v.alias("_v"), (F.col("_offset") + F.col("_before") + 1).alias(name))
    )
    return df.join(positions, df[col].eqNullSafe(positions["_v"]), "inner").drop("_v")


def sort_rows(df: DataFrame, by: Sequence[str | Column], ascending: bool = True) -> DataFrame:
    """Order rows by the given columns with missing values last (presentation order)."""
    cols = [F.col(c) if isinstance(c, str) else c for c in by]
    ordered = [c.asc_nulls_last() if ascending else c.desc_nulls_last() for c in cols]
    return df.orderBy(*ordered)


def station_options(stations: DataFrame) -> DataFrame:
    """Per state, stations sorted by name then by id compared as text (so 100 before 99).

    ``position`` is 1-based; the first station is the dropdown's default.
    """
    distinct = stations.select("state", "site_id", "site_name").distinct()
    w = Window.partitionBy("state").orderBy(F.col("site_name"), F.col("site_id").cast("string"))
    return distinct.select(
        "state",
        F.row_number().over(w).alias("position"),
        "site_id",
        "site_name",
        station_label("site_name", "site_id").alias("label"),
    ).withColumn("is_default", F.col("position") == 1)


def limit_series(groups: DataFrame, order: Sequence[str], n: int = 500, count_name: str = "n_selected") -> DataFrame:
    """Keep the first ``n`` groups in ``order`` and report how many there were before.

    The cut is a distributed top-k (each partition keeps its best ``n``); the count is a
    global aggregate attached to the kept rows.
    """
    top = groups.orderBy(*order).limit(n)
    total = groups.agg(F.count(F.lit(1)).alias(count_name))
    return attach_scalars(top, total)


def band_outline(
    df: DataFrame,
    keys: Sequence[str],
    time: str = "date",
    upper: str = "yhat_upper",
    lower: str = "yhat_lower",
) -> DataFrame:
    """Closed outline of an interval band: upper bounds by rising time (points 1..n), then
    lower bounds by falling time (points n+1..2n). Point ``2n+1-i`` carries the lower
    bound of point ``i``'s row. Ties in time are ordered by upper, then lower bound."""
    w = Window.partitionBy(*keys).orderBy(F.col(time), F.col(upper), F.col(lower))
    ranked = df.withColumn("_i", F.row_number().over(w)).withColumn(
        "_n", F.count(F.lit(1)).over(Window.partitionBy(*keys))
    )
    points = F.array(
        F.struct(F.col("_i").cast("int").alias("i"), F.col(time).alias(time), F.col(upper).alias("value")),
        F.struct(
            (2 * F.col("_n") + 1 - F.col("_i")).cast("int").alias("i"),
            F.col(time).alias(time),
            F.col(lower).alias("value"),
        ),
    )
    return ranked.select(*keys, F.inline(points))


def union_stations(frames: Sequence[DataFrame]) -> DataFrame:
    """UNION ALL by column name; columns a frame lacks are NULL."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out
