"""Weekly time series, seasonality and forecasting queries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from epiledger.operators import backtest, cases, forecast, indicators, series
from epiledger.plans import forecasting, reports
from epiledger.sources.scratch import new_scratch_path
from epiledger.sources.tables import TableFolder

BY_STATE = ["sg_uf"]
BY_MUNICIPALITY = ["id_municipio"]


def weekly_cases_by_onset(spark: SparkSession, folder: str) -> DataFrame:
    """Count national notified and confirmed cases by symptom onset week."""
    return series.count_national_weekly_cases(TableFolder(spark, folder))


def weekly_series_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Return the date range, case totals and confirmation rate of the national series."""
    return series.totals(weekly_cases_by_onset(spark, folder))


def weekly_series_ends(spark: SparkSession, folder: str) -> DataFrame:
    """Return the first ten and last five weeks of the national series."""
    return series.ends(weekly_cases_by_onset(spark, folder))


def reported_week_calendar(spark: SparkSession, folder: str) -> DataFrame:
    """Count cases by reported week, keyed by the week's start date (Monday)."""
    weekly_df = indicators.count_by_reported_week(
        cases.join_clinical_cases(TableFolder(spark, folder))
    )
    return series.map_reported_weeks_to_dates(weekly_df)


def reported_week_analysis(spark: SparkSession, folder: str) -> DataFrame:
    """Write the reported-week decomposition, forecast and backtest, and return the overview."""
    tables = TableFolder(spark, folder)
    period = series.SeriesPeriod(weeks=series.REPORTED)
    return forecasting.analyse_series(
        tables, new_scratch_path(spark, "analysis"), period
    )["overview"]


def weekly_cases_by_state(spark: SparkSession, folder: str) -> DataFrame:
    """Count cases by state and symptom onset week."""
    return series.count_state_weekly_cases(TableFolder(spark, folder))


def gap_filled_municipality_series(spark: SparkSession, folder: str) -> DataFrame:
    """Return weekly case counts per municipality, filling gaps with zeros."""
    return series.fill_missing_weeks(
        series.count_municipality_weekly_cases(TableFolder(spark, folder)),
        BY_MUNICIPALITY,
    )


def week_year_heatmap(spark: SparkSession, folder: str) -> DataFrame:
    """Pivot national case counts by week number and year."""
    return series.pivot_weeks_by_year(weekly_cases_by_onset(spark, folder))


def monthly_seasonality_boxplot(spark: SparkSession, folder: str) -> DataFrame:
    """Compute box plot statistics of national weekly case counts by calendar month."""
    return series.compute_monthly_boxplot(weekly_cases_by_onset(spark, folder))


def seasonality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Write the seasonality report and return the national trend, seasonality and residual."""
    output_path = new_scratch_path(spark, "seasonality")
    return reports.write_seasonality_report(TableFolder(spark, folder), output_path)[
        "decomposition"
    ]


def municipality_seasonal_decomposition(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the trend, seasonality and residual for each municipality with enough history."""
    weekly_df = series.count_municipality_weekly_cases(TableFolder(spark, folder))
    gap_filled_df = series.fill_missing_weeks(
        series.filter_by_min_weeks(weekly_df, BY_MUNICIPALITY), BY_MUNICIPALITY
    )
    return series.decompose(gap_filled_df, BY_MUNICIPALITY).dropna(subset="seasonal")


def national_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return the national history, fitted values and 52-week forecast."""
    report = forecasting.forecast_national(
        TableFolder(spark, folder), new_scratch_path(spark, "forecast")
    )
    return report["forecast"].drop("week_ahead")


def top_state_forecasts(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return forecasts for the top five states by confirmed cases."""
    tables = TableFolder(spark, folder)
    output_path = new_scratch_path(spark, "forecast")
    return forecasting.forecast_top_states(tables, output_path)["forecast"].drop(
        "week_ahead"
    )


def municipality_forecasts(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return a forecast for every municipality with enough history."""
    tables = TableFolder(spark, folder)
    output_path = new_scratch_path(spark, "forecast")
    return forecasting.forecast_municipalities(tables, output_path)["forecast"].drop(
        "week_ahead"
    )


def forecast_flexibility_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """Return two-year national forecasts with low, default and high trend flexibility."""
    history_df = weekly_cases_by_onset(spark, folder)
    forecast_df = forecast.forecast(
        history_df, horizon=104, flexibilities=(0.01, 0.05, 0.5)
    )
    future_df = forecast.get_rounded_future_forecast(
        forecast_df, "flexibility", "train_rmse"
    )
    return future_df.select(
        col("flexibility").cast("string"),
        *future_df.drop("flexibility", "train_rmse").columns,
        col("train_rmse").alias("history_rmse"),
    )


def forecast_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """Write the national backtest and return its predictions."""
    report = forecasting.backtest_national(
        TableFolder(spark, folder), new_scratch_path(spark, "backtest")
    )
    return report["predictions"].drop("train_std", "train_rmse")


def national_forecast_errors(spark: SparkSession, folder: str) -> DataFrame:
    """Compute RMSE, MAE and MAPE by horizon for the national model's backtest."""
    predictions_df = backtest.model_predictions(weekly_cases_by_onset(spark, folder))
    return backtest.errors_by_horizon(predictions_df)


def backtest_folds(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize the training and test windows of each state's backtest folds."""
    return backtest.summarise_folds(weekly_cases_by_state(spark, folder), BY_STATE)


def state_forecast_backtests(spark: SparkSession, folder: str) -> DataFrame:
    """Return model predictions for each state and cutoff with at least a year of training data."""
    weekly_df = weekly_cases_by_state(spark, folder)
    return backtest.model_predictions(
        weekly_df, BY_STATE, min_training_weeks=series.WEEKS_PER_YEAR
    )


def forecast_error_by_horizon(spark: SparkSession, folder: str) -> DataFrame:
    """Compute seasonal naive (same week last year) forecast errors by state and horizon."""
    predictions_df = backtest.baseline_predictions(
        weekly_cases_by_state(spark, folder), BY_STATE
    )
    return backtest.errors_by_horizon(predictions_df, BY_STATE)
