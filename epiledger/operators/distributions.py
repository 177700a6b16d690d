"""Exact statistics computed from frequency tables.

The statistics functions take one row per distinct ``value`` (and group) with its frequency ``n``.
Counting first allows partial aggregation before the shuffle, so exact quartiles cost no more than
a ``GROUP BY``, regardless of how many rows share a value.
"""

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    ceil,
    col,
    collect_list,
    count,
    exp,
    explode,
    floor,
    least,
    lit,
    sequence,
    sort_array,
    sqrt,
    struct,
    try_divide,
    when,
)

from epiledger.functions.rates import zero_if_negligible

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}
WHISKER_IQR_MULTIPLIER = 1.5

# Running totals are computed within value ranges of this width and then across ranges, so for
# 32-bit values no task sorts more than this many rows of a group.
_RANGE_WIDTH = 1 << 16


def count_frequencies(
    df: DataFrame, value: Column, *group_cols: str | Column
) -> DataFrame:
    """Return the frequency table of ``value``, including nulls."""
    return df.groupBy(*group_cols, value.alias("value")).agg(count("*").alias("n"))


def _interpolated_quartiles(wrap_agg: Callable[[Column], Column]) -> dict[str, Column]:
    """Interpolate quartiles at p*(n-1) from the cumulative frequency ``upto`` and ``total``."""

    def value_at(position):
        return wrap_agg(F.min(when(col("upto") > position, col("value")))).cast(
            "double"
        )

    quartiles = {}
    for name, quantile in QUARTILES.items():
        position = (col("total") - 1) * quantile
        lower = value_at(floor(position))
        upper = value_at(ceil(position))
        quartiles[name] = lower + (upper - lower) * wrap_agg(
            F.min(position - floor(position))
        )
    return quartiles


def _with_running_total(counts_df: DataFrame, group_col: str) -> DataFrame:
    """Add ``upto`` and ``total`` over the non-null values. For low-cardinality values only."""
    window = Window.partitionBy(group_col)
    non_null_count = F.sum(when(col("value").isNotNull(), col("n")).otherwise(0))
    return counts_df.withColumns(
        {
            "upto": non_null_count.over(window.orderBy("value")),
            "total": non_null_count.over(window),
        }
    )


def _with_distributed_running_total(counts_df: DataFrame, group_col: str) -> DataFrame:
    """Drop null values and add ``upto``, ``total`` and ``mean``. Supports any cardinality.

    ``counts_df`` is read twice and may contain multiple rows for the same value.
    """
    value, n = col("value"), col("n")
    counts_df = counts_df.filter(value.isNotNull()).withColumn(
        "range", floor(value / _RANGE_WIDTH)
    )
    group_window = Window.partitionBy(group_col)
    ranges_df = (
        counts_df.groupBy(group_col, "range")
        .agg(F.sum(value.cast("double") * n).alias("mass"), F.sum(n).alias("n"))
        .select(
            group_col,
            "range",
            (F.sum(n).over(group_window.orderBy("range")) - n).alias("before"),
            F.sum(n).over(group_window).alias("total"),
            (F.sum("mass").over(group_window) / F.sum(n).over(group_window)).alias(
                "mean"
            ),
        )
    )
    running_total = col("before") + F.sum(n).over(
        Window.partitionBy(group_col, "range").orderBy(value)
    )
    return counts_df.join(ranges_df, [group_col, "range"]).withColumn(
        "upto", running_total
    )


def describe(counts_df: DataFrame, group_col: str) -> DataFrame:
    """Compute count, mean, sample standard deviation, min, max and quartiles per group.

    Groups with only null values are omitted.
    """
    value, n = col("value"), col("n")
    raw_sum_of_squares = F.sum(n * (value - col("mean")) ** 2)
    sum_of_squares = when(F.min(value) < F.max(value), raw_sum_of_squares).otherwise(
        0.0
    )
    quartiles = _interpolated_quartiles(lambda agg_expr: agg_expr)
    return (
        _with_distributed_running_total(counts_df, group_col)
        .groupBy(group_col)
        .agg(
            F.sum(n).alias("value_count"),
            F.min("mean").alias("mean_value"),
            sqrt(try_divide(sum_of_squares, F.sum(n) - 1)).alias("std_value"),
            F.min(value).alias("min_value"),
            *(quartile.alias(name) for name, quartile in quartiles.items()),
            F.max(value).alias("max_value"),
        )
    )


def compute_boxplot_stats(counts_df: DataFrame, group_col: str) -> DataFrame:
    """Compute quartiles, whiskers and outlier counts per group for low-cardinality values.

    ``row_count`` includes null values; ``value_count`` excludes them.
    """
    value, n = col("value"), col("n")
    fence_offset = (col("q3") - col("q1")) * WHISKER_IQR_MULTIPLIER
    within_fences = value.between(col("q1") - fence_offset, col("q3") + fence_offset)
    quartiles = _interpolated_quartiles(
        lambda agg_expr: agg_expr.over(Window.partitionBy(group_col))
    )
    return (
        _with_running_total(counts_df, group_col)
        .withColumns(quartiles)
        .groupBy(group_col)
        .agg(
            F.sum(n).alias("row_count"),
            F.min("total").alias("value_count"),
            *(F.min(name).alias(name) for name in QUARTILES),
            F.min(when(within_fences, value)).alias("whisker_low"),
            F.max(when(within_fences, value)).alias("whisker_high"),
            F.sum(when(~within_fences, n).otherwise(0)).alias("outlier_count"),
        )
    )


def compute_five_number_summary(
    counts_df: DataFrame, group_col: str, *, small_domain: bool
) -> DataFrame:
    """Compute the min, max and nearest-rank quartiles (no interpolation) per group."""
    add_running_total = (
        _with_running_total if small_domain else _with_distributed_running_total
    )
    value = col("value")
    quartiles = (
        F.min(when(col("upto") >= col("total") * quantile, value)).alias(name)
        for name, quantile in QUARTILES.items()
    )
    return (
        add_running_total(counts_df, group_col)
        .groupBy(group_col)
        .agg(
            F.min("total").alias("value_count"),
            F.min(value).alias("min_value"),
            *quartiles,
            F.max(value).alias("max_value"),
        )
    )


def _pack_frequencies(counts_df: DataFrame) -> DataFrame:
    """Aggregate a low-cardinality frequency table into one row, or no rows if it is empty."""
    return counts_df.agg(
        sort_array(collect_list(struct("value", "n"))).alias("entries"),
        F.min("value").alias("low"),
        F.max("value").alias("high"),
        F.sum("n").alias("total"),
    ).filter(col("total") > 0)


def _weighted_sum(
    term_fn: Callable[[Column], Column], data_type: str = "double"
) -> Column:
    return aggregate(
        "entries",
        lit(0).cast(data_type),
        lambda acc, entry: acc + entry.n * term_fn(entry.value),
    )


def compute_histogram(counts_df: DataFrame, num_bins: int) -> DataFrame:
    """Compute an equal-width histogram of low-cardinality integers, including empty bins.

    Bins span the minimum to the maximum. A single distinct value is centred in a one-unit range.
    """
    margin = when(col("low") == col("high"), 0.5).otherwise(0.0)
    start = col("low") - margin
    span = col("high") - col("low") + 2 * margin
    bin_no = col("bin_no")

    def is_in_bin(value):
        value_bin = least(floor((value - start) * num_bins / span), lit(num_bins - 1))
        return (value_bin == bin_no).cast("int")

    return (
        _pack_frequencies(counts_df)
        .withColumn("bin_no", explode(sequence(lit(0), lit(num_bins - 1))))
        .select(
            bin_no,
            (start + span * bin_no / num_bins).alias("bin_low"),
            (start + span * (bin_no + 1) / num_bins).alias("bin_high"),
            _weighted_sum(is_in_bin, "bigint").alias("frequency"),
        )
    )


def estimate_kernel_density(counts_df: DataFrame, num_points: int) -> DataFrame:
    """Compute a Gaussian kernel density estimate of low-cardinality values with Scott's bandwidth.

    The density is evaluated at evenly spaced points ``x`` across the value range. Requires at
    least two distinct values.
    """
    low, high, total, bandwidth = (
        col(name) for name in ("low", "high", "total", "bandwidth")
    )
    variance = _weighted_sum(lambda value: (value - col("mean")) ** 2) / (total - 1)
    kernel_sum = _weighted_sum(
        lambda value: exp(-0.5 * ((col("x") - value) / bandwidth) ** 2)
    )
    density = kernel_sum / (total * bandwidth * math.sqrt(2 * math.pi))
    return (
        _pack_frequencies(counts_df)
        .filter(low < high)
        .withColumn("mean", _weighted_sum(lambda value: value) / total)
        .withColumn("bandwidth", sqrt(variance) * total**-0.2)
        .withColumn("point_no", explode(sequence(lit(0), lit(num_points - 1))))
        .withColumn("x", low + (high - low) * col("point_no") / (num_points - 1))
        .select(
            "point_no",
            "x",
            zero_if_negligible(density, 1e-12).alias("density"),
            bandwidth,
        )
    )
