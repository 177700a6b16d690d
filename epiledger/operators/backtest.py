"""Rolling-origin cross-validation: refit at historical cutoffs and score the forecasts."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    avg,
    col,
    collect_list,
    count,
    count_if,
    date_sub,
    datediff,
    explode,
    floor,
    greatest,
    least,
    lit,
    sequence,
    sqrt,
    stddev_pop,
    struct,
    try_divide,
    unix_date,
    when,
    zeroifnull,
)

from epiledger.functions.rates import zero_if_negligible
from epiledger.operators.forecast import (
    DEFAULT_TREND_FLEXIBILITY,
    PREDICTION_COLUMNS,
    fit_predict,
)

SEASONAL_LAG_DAYS = 364


@dataclass(frozen=True)
class Schedule:
    """Initial training period, spacing between cutoffs and forecast horizon, in days."""

    initial: int = 1095
    period: int = 180
    horizon: int = 180


def assign_weeks_to_folds(
    series: DataFrame, keys: Sequence[str], schedule: Schedule = Schedule()
) -> DataFrame:
    """Return one row per week in each ``cutoff``'s fold, with ``is_future`` marking test weeks.

    Cutoffs count back from each series' own last week. They are exploded per row to avoid a
    range join.
    """
    series_window = Window.partitionBy(*keys)
    last_cutoff = date_sub(F.max("ds").over(series_window), schedule.horizon)
    cutoff_range_days = (
        datediff(last_cutoff, F.min("ds").over(series_window)) - schedule.initial
    )
    return (
        series.withColumns({"cutoff": last_cutoff, "slack": cutoff_range_days})
        .filter(col("slack") >= 0)
        .withColumn("back", explode(sequence(lit(0), "slack", lit(schedule.period))))
        .withColumn("cutoff", date_sub("cutoff", "back"))
        .withColumn("horizon_days", datediff("ds", "cutoff"))
        .filter(col("horizon_days") <= schedule.horizon)
        .withColumn("is_future", col("horizon_days") > 0)
        .drop("slack", "back")
    )


def summarise_folds(
    series: DataFrame, keys: Sequence[str], schedule: Schedule = Schedule()
) -> DataFrame:
    """Count the train and test weeks and cases of each fold that has test data."""
    splits = {"train": ~col("is_future"), "test": col("is_future")}
    aggregations = []
    for split, condition in splits.items():
        aggregations.append(count_if(condition).alias(f"{split}_weeks"))
        aggregations.append(
            F.sum(when(condition, col("total_casos"))).alias(f"{split}_cases")
        )
    summary = (
        assign_weeks_to_folds(series, keys, schedule)
        .groupBy(*keys, "cutoff")
        .agg(*aggregations)
    )
    return summary.filter(col("test_weeks") > 0)


def model_predictions(
    series: DataFrame,
    keys: Sequence[str] = (),
    schedule: Schedule = Schedule(),
    flexibility: float = DEFAULT_TREND_FLEXIBILITY,
    min_training_weeks: int = 1,
) -> DataFrame:
    """Fit the additive model once per series and cutoff, and predict every test week."""
    fold_keys = [*keys, "cutoff"]
    train_y = when(~col("is_future"), col("y"))
    weeks = (
        assign_weeks_to_folds(
            series.select(*keys, "ds", col("total_casos").alias("y")), keys, schedule
        )
        .withColumns(
            {
                "train_weeks": count(train_y).over(Window.partitionBy(*fold_keys)),
                "train_std": stddev_pop(train_y).over(Window.partitionBy(*fold_keys)),
                "flexibility": lit(float(flexibility)),
            }
        )
        .filter(col("train_weeks") >= min_training_weeks)
    )
    return (
        fit_predict(weeks, fold_keys)
        .filter("is_future")
        .select(
            *fold_keys,
            "ds",
            "horizon_days",
            "y",
            "train_std",
            "train_rmse",
            *PREDICTION_COLUMNS,
        )
    )


def baseline_predictions(
    series: DataFrame, keys: Sequence[str] = (), schedule: Schedule = Schedule()
) -> DataFrame:
    """Predict each test week with a seasonal naive baseline: the count 52 weeks earlier."""
    lag_window = (
        Window.partitionBy(*keys)
        .orderBy(unix_date("ds"))
        .rangeBetween(-SEASONAL_LAG_DAYS, -SEASONAL_LAG_DAYS)
    )
    predictions = series.select(
        *keys,
        "ds",
        col("total_casos").alias("y"),
        zeroifnull(F.sum("total_casos").over(lag_window)).cast("double").alias("yhat"),
    )
    test_weeks = assign_weeks_to_folds(predictions, keys, schedule).filter("is_future")
    return test_weeks.select(*keys, "cutoff", "ds", "horizon_days", "y", "yhat")


def errors_by_horizon(
    predictions: DataFrame, keys: Sequence[str] = (), window_percent: int = 10
) -> DataFrame:
    """Compute rolling RMSE, MAE and MAPE of ``yhat`` against ``y`` at each ``horizon_days``.

    Each metric averages exactly ``window_size`` predictions, taken from the current horizon and
    then from shorter ones. The shortest is partially weighted to fill the window. MAPE is a
    fraction, and null if the window includes a week with zero cases.
    """
    abs_error = F.abs(col("y") - col("yhat")).cast("double")
    relative_error = try_divide(abs_error, F.abs("y"))
    per_horizon = predictions.groupBy(*keys, "horizon_days").agg(
        count("*").alias("n"),
        avg(abs_error * abs_error).alias("squared"),
        avg(abs_error).alias("absolute"),
        when(count(relative_error) == count("*"), avg(relative_error)).alias(
            "relative"
        ),
    )
    series_window = Window.partitionBy(*keys)
    running_window = series_window.orderBy("horizon_days")
    window_size = greatest(
        floor(F.sum("n").over(series_window) * window_percent / 100), lit(1)
    )
    # One entry per horizon day, so the array size is bounded by the schedule's horizon.
    horizon_stats = collect_list(
        struct("upto", "n", "squared", "absolute", "relative")
    ).over(running_window)
    window_start = col("upto") - col("window_size")

    def rolling_mean(metric):
        total = aggregate(
            F.filter("earlier", lambda entry: entry.upto > window_start),
            lit(0.0),
            lambda acc, entry: acc
            + entry[metric] * least(entry.n, entry.upto - window_start),
        )
        return total / col("window_size")

    return (
        per_horizon.withColumns(
            {"upto": F.sum("n").over(running_window), "window_size": window_size}
        )
        .withColumn("earlier", horizon_stats)
        .filter(window_start >= 0)
        .select(
            *keys,
            "horizon_days",
            "window_size",
            zero_if_negligible(sqrt(rolling_mean("squared"))).alias("rmse"),
            zero_if_negligible(rolling_mean("absolute")).alias("mae"),
            zero_if_negligible(rolling_mean("relative")).alias("mape"),
        )
    )
