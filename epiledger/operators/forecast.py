"""Forecast multiple weekly time series in parallel.

Spark aggregates cases to weekly counts, generates the forecast dates and distributes the series
across tasks. Only the small least-squares problem for each series is solved in numpy.
"""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_add,
    explode,
    lit,
    next_day,
    rint,
    sequence,
    when,
)
from pyspark.sql.types import DoubleType, StructField, StructType

from epiledger.functions.rates import zero_if_negligible
from epiledger.operators.additive_model import fit_and_predict
from epiledger.operators.series import filter_by_min_weeks

HORIZON_WEEKS = 52
DEFAULT_TREND_FLEXIBILITY = 0.05
MIN_HISTORY_WEEKS = 2

PREDICTION_COLUMNS = ("yhat", "yhat_lower", "yhat_upper")
FORECAST_COLUMNS = ("ds", "y", "is_future", *PREDICTION_COLUMNS, "trend", "yearly")

_FITTED_COLUMNS = ("trend", "yearly", "margin", "train_rmse")


def _fit_series(rows: pa.Table) -> pa.Table:
    rows = rows.sort_by("ds")
    days = rows["ds"].cast(pa.int32()).to_numpy().astype(float)
    train_size = len(days) - rows["is_future"].to_numpy().sum()
    counts = rows["y"].slice(0, train_size).to_numpy().astype(float)
    fitted = fit_and_predict(days, counts, rows["flexibility"][0].as_py())
    for name in _FITTED_COLUMNS:
        rows = rows.append_column(name, pa.array(fitted[name]))
    return rows


def fit_predict(rows: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Fit one model per ``key_cols`` and ``flexibility`` group, and add predictions to each row.

    ``rows`` must contain ``ds``, ``y`` and ``is_future``. Future rows are excluded from training
    and must follow at least one historical row.
    """
    group_cols = [*key_cols, "flexibility"]
    schema = StructType(
        [*rows.schema, *(StructField(name, DoubleType()) for name in _FITTED_COLUMNS)]
    )
    if key_cols:
        # Fitting is compute-heavy relative to the data size, so partitions must not be coalesced.
        rows = rows.repartition(
            rows.sparkSession.sparkContext.defaultParallelism, *group_cols
        )
    yhat = col("trend") + col("yearly")
    return (
        rows.groupBy(*group_cols)
        .applyInArrow(_fit_series, schema.toNullable())
        .withColumns(
            {
                "yhat": yhat,
                "yhat_lower": yhat - col("margin"),
                "yhat_upper": yhat + col("margin"),
                "train_rmse": zero_if_negligible(col("train_rmse")),
            }
        )
        .drop("margin")
    )


def append_future_weeks(
    series_df: DataFrame, key_cols: Sequence[str], horizon: int
) -> DataFrame:
    """Return each series as ``ds`` and ``y``, extended ``horizon`` Sundays past its last week."""
    is_last_week = col("ds") == F.max("ds").over(Window.partitionBy(*key_cols))
    week_ahead = col("week_ahead")
    future_sunday = date_add(next_day("ds", "Sunday"), (week_ahead - 1) * 7)
    return (
        series_df.withColumn("weeks_to_add", when(is_last_week, horizon).otherwise(0))
        .withColumn("week_ahead", explode(sequence(lit(0), "weeks_to_add")))
        .select(
            *key_cols,
            when(week_ahead > 0, future_sunday).otherwise(col("ds")).alias("ds"),
            when(week_ahead == 0, col("total_casos")).alias("y"),
            (week_ahead > 0).alias("is_future"),
            week_ahead,
        )
    )


def forecast(
    series_df: DataFrame,
    key_cols: Sequence[str] = (),
    horizon: int = HORIZON_WEEKS,
    flexibilities: Sequence[float] = (DEFAULT_TREND_FLEXIBILITY,),
) -> DataFrame:
    """Return history, fitted values and a ``horizon``-week forecast per series and flexibility."""
    extended_df = append_future_weeks(
        filter_by_min_weeks(series_df, key_cols, MIN_HISTORY_WEEKS), key_cols, horizon
    )
    flexibility = explode(lit([float(value) for value in flexibilities]))
    return fit_predict(extended_df.withColumn("flexibility", flexibility), key_cols)


def get_rounded_future_forecast(
    forecasts_df: DataFrame, *extra_cols: str | Column
) -> DataFrame:
    """Return only future weeks, with predictions rounded half to even to integer case counts."""
    rounded_cols = (
        rint(name).cast("bigint").alias(name.replace("yhat", "forecast"))
        for name in PREDICTION_COLUMNS
    )
    return forecasts_df.filter("is_future").select(
        "ds", "week_ahead", *rounded_cols, *extra_cols
    )
