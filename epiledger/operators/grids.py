"""Reshape aggregated results for charts: add ranks, totals and zero-filled missing categories."""

from collections.abc import Iterable, Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    collect_list,
    desc,
    explode,
    inline,
    lit,
    row_number,
    struct,
)

from epiledger.sources.scratch import materialize


def global_window_agg(agg_expr: Column) -> Column:
    """Aggregate over an unpartitioned window. Use only with one row per state, year or week."""
    return agg_expr.over(Window.partitionBy())


def rank_by(metric_col: str, tiebreak_col: str) -> Column:
    """Number rows from 1 by descending metric. Use only with one row per state, year or week."""
    return row_number().over(Window.orderBy(desc(metric_col), tiebreak_col))


def create_categories_df(
    spark: SparkSession, col_name: str, categories: Iterable
) -> DataFrame:
    """Create a single-column DataFrame of fixed categories to left join results onto."""
    return spark.range(0, 1, 1, 1).select(
        explode(lit(list(categories))).alias(col_name)
    )


def cross_join_chart_rows(values_df: DataFrame, chart_rows_df: DataFrame) -> DataFrame:
    """Cross join ``values_df`` with the distinct rows of a chart, such as states.

    The few chart rows are collected into one array by a scalar subquery. ``values_df`` stays
    distributed because dirty data can inflate its cardinality.
    """
    row_array_df = chart_rows_df.distinct().agg(
        collect_list(struct(*chart_rows_df.columns))
    )
    return values_df.withColumn("listed", row_array_df.scalar()).select(
        inline("listed"), *values_df.columns
    )


def fill_grid(
    counts_df: DataFrame, row_keys: Sequence[str], column_key: str, value_col: str
) -> DataFrame:
    """Return every combination of observed row and column keys, filling missing counts with 0.

    ``counts_df`` is a sparse table with non-null keys and at most one entry per combination.
    """
    counts_df = materialize(counts_df.select(*row_keys, column_key, value_col))
    grid_df = cross_join_chart_rows(
        counts_df.select(column_key).distinct(), counts_df.select(*row_keys)
    )
    return grid_df.join(counts_df, [*row_keys, column_key], "left").fillna(0, value_col)


def combine_single_rows(dfs: Iterable[DataFrame]) -> DataFrame:
    """Combine single-row DataFrames with different columns into one row."""
    union_df = reduce(partial(DataFrame.unionByName, allowMissingColumns=True), dfs)
    return union_df.agg(*(F.max(name).alias(name) for name in union_df.columns))
