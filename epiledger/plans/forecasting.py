"""Forecasting jobs for the country, the top states and each municipality."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from epiledger.functions.weeks import STUDY_YEARS
from epiledger.operators import backtest, forecast, series
from epiledger.operators.backtest import Schedule
from epiledger.operators.series import SeriesPeriod
from epiledger.operators.states import TOP_STATES, with_state_rank
from epiledger.plans.reports import write_seasonality_report
from epiledger.session import run_concurrently
from epiledger.sources.outputs import Report, write_report, write_table
from epiledger.sources.scratch import materialize, scratch_scope
from epiledger.sources.tables import CaseTables

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ForecastSettings:
    """Forecast horizon (in weeks) and trend flexibility."""

    horizon: int = forecast.HORIZON_WEEKS
    flexibility: float = forecast.DEFAULT_TREND_FLEXIBILITY

    def __post_init__(self):
        if not 4 <= self.horizon <= 104:
            raise ValueError(f"The horizon must be 4 to 104 weeks, got {self.horizon}.")
        if not 0.01 <= self.flexibility <= 0.5:
            raise ValueError(
                f"The flexibility must be 0.01 to 0.5, got {self.flexibility}."
            )


def _forecast(
    history: DataFrame, keys: list[str], settings: ForecastSettings
) -> DataFrame:
    predictions = forecast.forecast(
        history, keys, settings.horizon, [settings.flexibility]
    )
    return predictions.select(*keys, *forecast.FORECAST_COLUMNS, "week_ahead")


def forecast_national(
    tables: CaseTables,
    output_dir: str,
    settings: ForecastSettings = ForecastSettings(),
    period: SeriesPeriod = SeriesPeriod(),
) -> Report:
    """Write the national ``forecast``, including history, and the rounded ``future`` predictions."""
    return _write_forecast(period.national_series(tables), output_dir, settings)


def _write_forecast(
    history: DataFrame, output_dir: str, settings: ForecastSettings
) -> Report:
    predictions = _forecast(history, [], settings)
    saved_forecast = write_table(predictions, f"{output_dir}/forecast")
    future = write_table(
        forecast.get_rounded_future_forecast(saved_forecast), f"{output_dir}/future"
    )
    return {"forecast": saved_forecast, "future": future}


def _write_forecasts(
    predictions: DataFrame, skipped: DataFrame, output_dir: str
) -> Report:
    report = write_report({"forecast": predictions, "skipped": skipped}, output_dir)
    log.info(
        "%d series are too short; see %s/skipped", report["skipped"].count(), output_dir
    )
    return report


def forecast_top_states(
    tables: CaseTables,
    output_dir: str,
    settings: ForecastSettings = ForecastSettings(),
    years: range = STUDY_YEARS,
    top: int = TOP_STATES,
) -> Report:
    """Write a ``forecast`` for the top states by confirmed cases, and list those ``skipped``."""
    keys = ["sg_uf"]
    with scratch_scope(tables.spark):
        ranked = with_state_rank(
            series.count_state_weekly_cases_with_out_of_range(tables, years)
        )
        top_state_counts = materialize(ranked.filter(col("state_rank") <= top))
        history = series.filter_by_min_weeks(top_state_counts.dropna(subset="ds"), keys)
        skipped = series.find_short_series(top_state_counts, keys)
        return _write_forecasts(_forecast(history, keys, settings), skipped, output_dir)


def forecast_municipalities(
    tables: CaseTables,
    output_dir: str,
    settings: ForecastSettings = ForecastSettings(),
    years: range = STUDY_YEARS,
) -> Report:
    """Write a ``forecast`` for each municipality with enough history, and list those ``skipped``.

    Gaps are zero-filled because a week without cases is a valid observation in a small municipality.
    """
    keys = ["id_municipio"]
    with scratch_scope(tables.spark):
        weekly_counts = materialize(
            series.count_municipality_weekly_cases(tables, years)
        )
        history = series.fill_missing_weeks(
            series.filter_by_min_weeks(weekly_counts, keys), keys
        )
        skipped = series.find_short_series(weekly_counts, keys)
        return _write_forecasts(_forecast(history, keys, settings), skipped, output_dir)


def backtest_national(
    tables: CaseTables,
    output_dir: str,
    schedule: Schedule = Schedule(),
    flexibility: float = forecast.DEFAULT_TREND_FLEXIBILITY,
    period: SeriesPeriod = SeriesPeriod(),
) -> Report:
    """Write the national model's ``predictions`` at every cutoff and its ``errors`` by horizon."""
    return _write_backtest(
        period.national_series(tables), output_dir, schedule, flexibility
    )


def _write_backtest(
    history: DataFrame, output_dir: str, schedule: Schedule, flexibility: float
) -> Report:
    predictions = backtest.model_predictions(history, [], schedule, flexibility)
    saved_predictions = write_table(predictions, f"{output_dir}/predictions")
    errors = write_table(
        backtest.errors_by_horizon(saved_predictions), f"{output_dir}/errors"
    )
    return {"predictions": saved_predictions, "errors": errors}


def analyse_series(
    tables: CaseTables,
    output_dir: str,
    period: SeriesPeriod = SeriesPeriod(),
    settings: ForecastSettings = ForecastSettings(),
    first_weeks: int = 10,
    last_weeks: int = 5,
) -> Report:
    """Compute the national series once and write its seasonality tables, forecast and backtest.

    ``overview`` joins all three by week. ``series_ends`` previews the first and last weeks of the
    series, and ``forecast_end`` previews the last weeks of the forecast.
    """
    report = write_seasonality_report(tables, output_dir, period)
    history = report["weekly_series"]
    for partial_report in run_concurrently(
        tables.spark,
        [
            lambda: _write_forecast(history, output_dir, settings),
            lambda: _write_backtest(
                history, output_dir, Schedule(), settings.flexibility
            ),
        ],
    ):
        report |= partial_report
    summary_tables = {
        "overview": _build_overview(report),
        "series_ends": series.ends(history, first_weeks, last_weeks),
        "forecast_end": series.ends(report["forecast"], 0, last_weeks),
    }
    return report | write_report(summary_tables, output_dir)


def _build_overview(report: Report) -> DataFrame:
    backtest_columns = ("cutoff", "backtest_yhat", "backtest_lower", "backtest_upper")
    predictions = report["predictions"].select(
        "ds", "cutoff", *forecast.PREDICTION_COLUMNS
    )
    decomposition = report["decomposition"]
    return (
        decomposition.join(
            report["forecast"].select("ds", "is_future", *forecast.PREDICTION_COLUMNS),
            "ds",
            "full",
        )
        .join(predictions.toDF("ds", *backtest_columns), "ds", "left")
        .fillna({"is_future": False})
        .select(
            "ds",
            "is_future",
            *decomposition.drop("ds").columns,
            *forecast.PREDICTION_COLUMNS,
            *backtest_columns,
        )
    )
