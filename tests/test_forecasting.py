import os
from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest

from epiledger.operators import additive_model, backtest, forecast, series
from epiledger.plans import forecasting
from epiledger.queries import seasons, seasons_sql, surveillance_sql
from epiledger.schema import Table
from tests.comparison import assert_matches_sql
from tests.made_up import make_df

SERIES = Table("series", "place string, ds date, total_casos bigint")
FIRST_MONDAY = date(2018, 1, 1)


def make_weekly_df(spark, **counts):
    rows = [
        {
            "place": place,
            "ds": FIRST_MONDAY + timedelta(weeks=week),
            "total_casos": int(count),
        }
        for place, values in counts.items()
        for week, count in enumerate(values)
    ]
    return make_df(spark, SERIES, rows)


def expected_cases(num_weeks):
    """Return synthetic weekly counts: yearly seasonality plus a trend peaking at four years."""
    week = np.arange(num_weeks)
    return 400 - np.abs(week - 208) * 0.8 + 120 * np.sin(2 * np.pi * week * 7 / 365.25)


def assert_valid_forecasts(result: pd.DataFrame, keys: list[str]):
    assert np.isfinite(result[[*forecast.PREDICTION_COLUMNS, "trend", "yearly"]]).all(
        axis=None
    )
    assert np.allclose(result.yhat, result.trend + result.yearly)
    assert result.yhat.between(result.yhat_lower, result.yhat_upper).all()
    in_sample = result[~result.is_future]
    assert (
        in_sample.y.between(in_sample.yhat_lower, in_sample.yhat_upper).mean() >= 0.95
    )
    for _, rows in result.groupby(keys) if keys else [(None, result)]:
        history, future = rows[~rows.is_future], rows[rows.is_future]
        sundays = [history.ds.max() + timedelta(6 + 7 * week) for week in range(52)]
        assert sorted(future.ds) == sundays and future.y.isna().all()
        days = [(day - FIRST_MONDAY).days for day in history.ds]
        linear_fit = np.polyval(np.polyfit(days, history.y, 1), days)
        assert ((history.y - history.yhat) ** 2).sum() <= (
            (history.y - linear_fit) ** 2
        ).sum() + 1e-9


def test_solver_matches_coordinate_descent():
    rng = np.random.default_rng(0)
    design = np.column_stack([np.ones(80), rng.normal(size=(80, 8))])
    target = design @ [1, 0.5, 0.3, 0, 0, -0.01, 0, 0.2, -0.2] + rng.normal(0, 0.2, 80)
    flexibility = 0.02
    season_variance = np.array([1.0, 0.01])

    weights = np.zeros(9)
    for _ in range(2000):
        noise_variance = np.mean((target - design @ weights) ** 2)
        for i, column in enumerate(design.T):
            weights[i] = 0
            correlation = column @ (target - design @ weights)
            curvature = column @ column
            if i >= 7:
                curvature += noise_variance / season_variance[i - 7]
            elif i >= 2:
                correlation = np.sign(correlation) * max(
                    abs(correlation) - noise_variance / flexibility, 0
                )
            weights[i] = correlation / curvature

    actual = additive_model.fit_map_weights(
        design, target, season_variance, flexibility, 0.0
    )
    assert actual == pytest.approx(weights, abs=1e-3)


def test_holdout_year_falls_within_prediction_interval():
    true_mean = expected_cases(468)
    counts = np.random.default_rng(1).poisson(true_mean).astype(float)
    fitted = additive_model.fit_and_predict(7.0 * np.arange(468), counts[:416], 0.05)
    predicted = (fitted["trend"] + fitted["yearly"])[416:]
    assert np.abs(predicted - true_mean[416:]).mean() < 0.05 * true_mean[416:].mean()
    assert np.mean(np.abs(predicted - counts[416:]) <= fitted["margin"][416:]) >= 0.9
    assert fitted["margin"][-1] > fitted["margin"][0]


def test_yearly_seasonality_is_periodic_with_zero_mean():
    one_year = 2000 + np.arange(100) * 3.6525
    days = np.concatenate([7.0 * np.arange(260), one_year, one_year + 365.25])
    yearly = additive_model.fit_and_predict(days, expected_cases(260), 0.05)["yearly"]
    assert yearly[260:360] == pytest.approx(yearly[360:])
    assert yearly[260:360].mean() == pytest.approx(0, abs=1e-9)


@pytest.mark.parametrize("seed", range(40))
def test_higher_flexibility_does_not_increase_train_rmse_beyond_tolerance(seed):
    rng = np.random.default_rng(seed)
    weeks = np.sort(
        rng.choice(468, rng.choice([2, 3, 9, 30, 60, 150, 450]), replace=False)
    )
    level = expected_cases(468)[weeks] * rng.choice([0.005, 0.1, 50])
    counts = 1.0 + rng.poisson(
        level * rng.lognormal(0, rng.choice([0, 0.5]), len(weeks))
    )
    low_flex_rmse, mid_flex_rmse, high_flex_rmse = (
        additive_model.fit_and_predict(7.0 * weeks, counts, flexibility)["train_rmse"][
            0
        ]
        for flexibility in (0.01, 0.05, 0.5)
    )
    assert (
        mid_flex_rmse <= 1.01 * low_flex_rmse + 1e-9
        and high_flex_rmse <= 1.01 * mid_flex_rmse + 1e-9
    )


@pytest.mark.parametrize("weeks", [2, 22, 460])
def test_large_constant_series_is_fitted_exactly(weeks):
    fitted = additive_model.fit_and_predict(
        7.0 * np.arange(weeks + 9), np.full(weeks, 1e7), 0.5
    )
    assert (fitted["trend"] == 1e7).all() and not fitted["yearly"].any()


def test_forecast_handles_degenerate_series_and_skips_single_week_series(spark):
    history_df = make_weekly_df(
        spark,
        constant=[7] * 60,
        silent=[0] * 60,
        spike=[0] * 80 + [10**12] + [0] * 9,
        pair=[3, 9],
        single=[5],
    )
    result = forecast.forecast(history_df, ["place"]).toPandas()
    assert set(result.place) == {"constant", "silent", "spike", "pair"}
    assert_valid_forecasts(result, ["place"])
    assert np.allclose(result[result.place == "constant"].yhat, 7)


def test_backtest_has_no_leakage_from_future_weeks_or_other_series(spark):
    counts = expected_cases(300)
    altered = np.concatenate([counts[:-26], counts[-26:] * 9])

    def get_predictions(**all_series):
        df = backtest.model_predictions(make_weekly_df(spark, **all_series), ["place"])
        return sorted(df.where("place = 'here'").drop("y").collect())

    assert (
        get_predictions(here=counts)
        == get_predictions(here=altered, there=altered * 2)
        != []
    )


def test_fold_with_one_training_week_predicts_training_value(spark):
    history_df = make_weekly_df(spark, sparse=[6] * 186).where(
        "ds = '2018-01-01' OR ds > '2021-07-01'"
    )
    predictions = backtest.model_predictions(history_df, ["place"]).toPandas()
    assert list(predictions.yhat) == pytest.approx([6, 6, 6])


def test_only_mape_is_null_for_zero_case_week(spark):
    predictions_df = spark.sql(
        "VALUES (7, 0, 2.0D), (14, 4, 1.0D) AS t(horizon_days, y, yhat)"
    )
    errors = backtest.errors_by_horizon(predictions_df).collect()
    assert errors == [(7, 1, 2.0, 2.0, None), (14, 1, 3.0, 3.0, 0.75)]


def test_decomposition_requires_two_years_and_recovers_noiseless_pattern(spark):
    pattern = [10 + week % 52 + 2 * week for week in range(104)]
    history_df = make_weekly_df(spark, enough=pattern, short=pattern[:-1])
    components = series.decompose(history_df, ["place"]).toPandas()
    assert (
        components[components.place == "short"][["trend", "seasonal", "residual"]]
        .isna()
        .all(axis=None)
    )
    full_series = components[components.place == "enough"].sort_values("ds")
    assert (
        full_series.trend.count() == 52 and (full_series.residual.dropna() == 0).all()
    )
    assert list(full_series.seasonal) == pytest.approx(
        [week % 52 - 25.5 for week in range(104)]
    )


@pytest.mark.parametrize(
    "query, keys, history",
    [
        (seasons.national_forecast, [], seasons_sql.WEEKLY_CASES_BY_ONSET),
        (
            seasons.top_state_forecasts,
            ["sg_uf"],
            f"""SELECT * FROM ({seasons_sql.WEEKLY_CASES_BY_STATE})
            SEMI JOIN ({surveillance_sql.TOP_STATE_TRENDS}) USING (sg_uf)
            QUALIFY count(*) OVER (PARTITION BY sg_uf) >= 52""",
        ),
        (
            seasons.municipality_forecasts,
            ["id_municipio"],
            f"""SELECT * FROM ({seasons_sql.GAP_FILLED_MUNICIPALITY_SERIES})
            QUALIFY count(nullif(total_casos, 0)) OVER (PARTITION BY id_municipio) >= 52""",
        ),
    ],
    ids=["country", "states", "municipalities"],
)
@pytest.mark.parametrize("tables", ["sample_folder", "awkward_folder"])
def test_forecast_jobs(spark, request, tables, query, keys, history):
    data_dir = request.getfixturevalue(tables)
    result_df = query(spark, data_dir)
    observed_sql = (
        f"SELECT {', '.join([*keys, 'ds'])}, total_casos AS y FROM ({history})"
    )
    assert_matches_sql(
        result_df.where("NOT is_future").select(*keys, "ds", "y"),
        observed_sql,
        data_dir,
    )
    assert_valid_forecasts(result_df.toPandas(), keys)


def test_states_with_short_histories_are_reported_and_not_replaced(awkward, tmp_path):
    report = forecasting.forecast_top_states(awkward, str(tmp_path))
    skipped = dict(report["skipped"].collect())
    assert skipped and max(skipped.values()) < 52
    assert len(skipped) + report["forecast"].select("sg_uf").distinct().count() == 5


def test_flexibility_sweep_returns_two_years_of_forecasts_within_bounds(
    spark, sample_folder
):
    sweep = seasons.forecast_flexibility_sweep(spark, sample_folder).toPandas()
    weeks = sweep.groupby("flexibility").week_ahead.apply(sorted).to_dict()
    assert weeks == dict.fromkeys(["0.01", "0.05", "0.5"], list(range(1, 105)))
    assert sweep.forecast.between(sweep.forecast_lower, sweep.forecast_upper).all()
    assert sweep.groupby("flexibility").history_rmse.max().is_monotonic_decreasing


def test_national_backtest_outperforms_training_mean_baseline(spark, sample_folder):
    history = seasons.weekly_cases_by_onset(spark, sample_folder).toPandas()
    result = seasons.forecast_backtest(spark, sample_folder).toPandas()
    baseline = result.cutoff.map(
        lambda cutoff: history[history.ds <= cutoff].total_casos.mean()
    )
    assert ((result.y - result.yhat) ** 2).sum() < ((result.y - baseline) ** 2).sum()

    result = result.sort_values("horizon_days")
    horizon_mae = (
        (result.y - result.yhat).abs().groupby(result.horizon_days).transform("mean")
    )
    expected = (
        horizon_mae.rolling(len(result) // 10)
        .mean()
        .groupby(result.horizon_days)
        .last()
    )
    errors_df = seasons.national_forecast_errors(spark, sample_folder).select(
        "horizon_days", "mae"
    )
    assert dict(errors_df.collect()) == pytest.approx(expected.dropna().to_dict())


@pytest.mark.parametrize("size", ["sf0.001", "sf0.01", "sf0.1"])
def test_prediction_interval_covers_out_of_sample_weeks(spark, size):
    result = seasons.forecast_backtest(
        spark, os.path.join(os.environ["TEST_DATA_DIR"], size)
    )
    result = result.toPandas()
    assert 0.85 <= result.y.between(result.yhat_lower, result.yhat_upper).mean() <= 0.99


def test_prediction_interval_widens_at_peak_with_multiplicative_noise():
    level = 200 + 180 * np.sin(2 * np.pi * np.arange(364) * 7 / 365.25)
    counts = level * np.random.default_rng(2).lognormal(0, 0.2, 364)
    fitted = additive_model.fit_and_predict(7.0 * np.arange(364), counts[:312], 0.05)
    margin = fitted["margin"][312:]
    assert margin[level[312:].argmax()] > 2 * margin[level[312:].argmin()]


@pytest.mark.parametrize("tables", ["sample_folder", "awkward_folder"])
def test_reported_week_analysis(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    result_df = seasons.reported_week_analysis(spark, data_dir)
    history_sql = f"SELECT ds, total_casos FROM ({seasons_sql.REPORTED_WEEK_CALENDAR})"
    assert_matches_sql(
        result_df.where("total_casos > 0").select("ds", "total_casos"),
        history_sql,
        data_dir,
    )

    rows = result_df.orderBy("ds").toPandas()
    history = rows[~rows.is_future]
    future = rows[rows.is_future]
    holdout = rows.dropna(subset="cutoff")
    assert set(np.diff(history.ds)) == {timedelta(7)}
    assert list(future.ds) == [
        history.ds.max() + timedelta(6 + 7 * week) for week in range(52)
    ]
    assert (rows.yhat.isna() == (rows.total_casos == 0)).all()
    assert future[["total_casos", "trend", "seasonal", "cutoff"]].isna().all(axis=None)
    decomposed = history.dropna(subset="trend")
    assert np.allclose(
        decomposed.trend + decomposed.seasonal + decomposed.residual,
        decomposed.total_casos,
    )
    assert all(
        timedelta(1) <= horizon <= timedelta(180)
        for horizon in holdout.ds - holdout.cutoff
    )
    assert holdout.backtest_yhat.between(
        holdout.backtest_lower, holdout.backtest_upper
    ).all()
    assert len(holdout) > 10 and (holdout.total_casos > 0).all()


def test_state_backtests_cover_every_fold_with_a_year_of_training(spark, sample_folder):
    backtest_df = seasons.state_forecast_backtests(spark, sample_folder)
    assert_matches_sql(
        backtest_df.select("sg_uf", "cutoff", "ds", "horizon_days", "y", "train_std"),
        f"""SELECT sg_uf, cutoff, ds, horizon_days, total_casos AS y,
            stddev_pop(total_casos) FILTER (ds <= cutoff) OVER fold AS train_std
        FROM ({seasons_sql.STATE_FOLD_WEEKS}) WINDOW fold AS (PARTITION BY sg_uf, cutoff)
        QUALIFY ds > cutoff AND count(*) FILTER (ds <= cutoff) OVER fold >= 52""",
        sample_folder,
    )
    invalid_condition = (
        "train_rmse > train_std OR yhat NOT BETWEEN yhat_lower AND yhat_upper"
    )
    assert backtest_df.where(invalid_condition).isEmpty()


@pytest.mark.parametrize(
    "setting", [{"horizon": 3}, {"horizon": 105}, {"flexibility": 0.6}]
)
def test_out_of_range_settings_are_rejected(setting):
    with pytest.raises(ValueError):
        forecasting.ForecastSettings(**setting)
