"""DuckDB SQL equivalents of the time series queries, over views named after the Parquet tables."""

from epiledger.queries.cleaning_sql import expand_template
from epiledger.queries.exploration_sql import build_boxplot_sql
from epiledger.queries.surveillance_sql import CLINICAL_CASES, STATE_CASES

IN_STUDY_PERIOD = "year(dt_sin_pri) BETWEEN 2018 AND 2026"
ONSET_WEEK = "date_trunc('week', dt_sin_pri)::DATE AS ds"
_ISO_WEEK = (
    "isoyear(dt_sin_pri)::INTEGER AS iso_year, week(dt_sin_pri)::INTEGER AS iso_week"
)

WEEKLY_CASES_BY_ONSET = f"""
SELECT {ONSET_WEEK}, {_ISO_WEEK}, count(*) AS total_casos,
    count(*) FILTER (classi_fin = 1) AS casos_confirmados
FROM {CLINICAL_CASES} WHERE {IN_STUDY_PERIOD} GROUP BY ALL
"""

WEEKLY_SERIES_TOTALS = f"""
SELECT count(DISTINCT ds) AS weeks, min(ds) AS first_week, max(ds) AS last_week,
    count(*) AS total_casos, count(*) FILTER (classi_fin = 1) AS casos_confirmados,
    100 * casos_confirmados / nullif(total_casos, 0) AS taxa_confirmacao_pct
FROM (SELECT {ONSET_WEEK}, classi_fin FROM {CLINICAL_CASES} WHERE {IN_STUDY_PERIOD})
"""

WEEKLY_SERIES_ENDS = f"""
(SELECT 'first' AS series_end, * FROM ({WEEKLY_CASES_BY_ONSET}) ORDER BY ds LIMIT 10)
UNION ALL (SELECT 'last', * FROM ({WEEKLY_CASES_BY_ONSET}) ORDER BY ds DESC LIMIT 5)
"""

REPORTED_WEEK_CALENDAR = f"""
SELECT ds, count(*) AS total_casos, count(*) FILTER (classi_fin = 1) AS casos_confirmados,
    count(*) FILTER (sem_pri < 100000) AS bare_week_casos
FROM {CLINICAL_CASES}
    JOIN (SELECT unnest(range(DATE '2018-01-01', DATE '2027-01-01', INTERVAL 7 DAYS))::DATE AS ds)
    ON isoyear(ds) = nu_ano AND week(ds) = if(sem_pri < 100000, sem_pri, sem_pri % 100)
GROUP BY ds
"""

WEEKLY_CASES_BY_STATE = f"""
SELECT sg_uf, {ONSET_WEEK}, {_ISO_WEEK}, count(*) AS total_casos
FROM {STATE_CASES} WHERE {IN_STUDY_PERIOD} GROUP BY ALL
"""

_YEAR_CELL = "coalesce(max(total_casos) FILTER (iso_year = @), 0) AS y@"

WEEK_YEAR_HEATMAP = f"""
SELECT iso_week, {expand_template(_YEAR_CELL, map(str, range(2018, 2027)))}
FROM ({WEEKLY_CASES_BY_ONSET}) GROUP BY iso_week
"""

_WEEKS_BY_MONTH = (
    f"SELECT month(ds)::INTEGER AS g, total_casos AS v FROM ({WEEKLY_CASES_BY_ONSET})"
)

MONTHLY_SEASONALITY_BOXPLOT = f"""
SELECT g AS month_no, strftime(make_date(2000, g, 1), '%b') AS month_name,
    value_count AS week_count, q1, median, q3, whisker_low, whisker_high, outlier_count
FROM ({build_boxplot_sql(_WEEKS_BY_MONTH)})
"""


def _gap_fill_sql(weekly_sql: str, key: str) -> str:
    return f"""
    WITH counted AS ({weekly_sql})
    SELECT {key}, ds, coalesce(total_casos, 0) AS total_casos
    FROM (SELECT {key}, unnest(generate_series(min(ds), max(ds), INTERVAL 7 DAYS))::DATE AS ds
          FROM counted GROUP BY {key}) LEFT JOIN counted USING ({key}, ds)
    """


def _decomposition_sql(gap_filled_sql: str, key: str) -> str:
    return f"""
    WITH trends AS (
        SELECT *, (row_number() OVER series - 1) % 52 AS place,
            CASE WHEN count(*) OVER centred = 53 AND count(*) OVER (PARTITION BY {key}) >= 104
                THEN (sum(total_casos) OVER centred - lag(total_casos, 26) OVER series / 2
                    - lead(total_casos, 26) OVER series / 2) / 52 END AS trend
        FROM ({gap_filled_sql})
        WINDOW series AS (PARTITION BY {key} ORDER BY ds),
            centred AS (PARTITION BY {key} ORDER BY ds ROWS BETWEEN 26 PRECEDING AND 26 FOLLOWING)
    ), pattern AS (
        SELECT {key}, place, avg(total_casos - trend)
            - avg(avg(total_casos - trend)) OVER (PARTITION BY {key}) AS seasonal
        FROM trends GROUP BY {key}, place)
    SELECT {key}, ds, total_casos, trend, seasonal, total_casos - trend - seasonal AS residual
    FROM trends JOIN pattern USING ({key}, place)
    """


_MUNICIPALITY_WEEKS = f"""
SELECT id_municipio, {ONSET_WEEK}, count(*) AS total_casos
FROM {CLINICAL_CASES} JOIN case_geography USING (id_notificacao)
    JOIN municipalities ON id_municipio = id_municipio_resi
WHERE {IN_STUDY_PERIOD} GROUP BY ALL
"""

GAP_FILLED_MUNICIPALITY_SERIES = _gap_fill_sql(_MUNICIPALITY_WEEKS, "id_municipio")

MUNICIPALITY_SEASONAL_DECOMPOSITION = _decomposition_sql(
    f"""SELECT * FROM ({GAP_FILLED_MUNICIPALITY_SERIES})
    QUALIFY count(*) OVER (PARTITION BY id_municipio) >= 104
        AND count(nullif(total_casos, 0)) OVER (PARTITION BY id_municipio) >= 52""",
    "id_municipio",
)

_NATIONAL_SERIES = _gap_fill_sql(
    f"SELECT 1 AS country, * FROM ({WEEKLY_CASES_BY_ONSET})", "country"
)

SEASONALITY_REPORT = (
    f"SELECT * EXCLUDE country FROM ({_decomposition_sql(_NATIONAL_SERIES, 'country')})"
)

STATE_FOLD_WEEKS = f"""
WITH weekly AS ({WEEKLY_CASES_BY_STATE})
SELECT *, (ds - cutoff)::INTEGER AS horizon_days
FROM weekly JOIN (
    SELECT sg_uf,
        unnest(generate_series(max(ds) - 180, min(ds) + 1095, -INTERVAL 180 DAYS))::DATE AS cutoff
    FROM weekly GROUP BY sg_uf) USING (sg_uf)
WHERE ds <= cutoff + 180
"""

BACKTEST_FOLDS = f"""
SELECT sg_uf, cutoff, count(*) FILTER (ds <= cutoff) AS train_weeks,
    (sum(total_casos) FILTER (ds <= cutoff))::BIGINT AS train_cases,
    count(*) FILTER (ds > cutoff) AS test_weeks,
    (sum(total_casos) FILTER (ds > cutoff))::BIGINT AS test_cases
FROM ({STATE_FOLD_WEEKS}) GROUP BY sg_uf, cutoff HAVING test_weeks > 0
"""

# Assign each prediction its horizon's mean errors so that scoring reduces to a trailing mean.
FORECAST_ERROR_BY_HORIZON = f"""
WITH errors AS (
    SELECT t.sg_uf, horizon_days, t.total_casos AS y,
        abs(t.total_casos - coalesce(past.total_casos, 0)) AS miss
    FROM ({STATE_FOLD_WEEKS}) t
        LEFT JOIN ({WEEKLY_CASES_BY_STATE}) past ON past.sg_uf = t.sg_uf AND past.ds = t.ds - 364
    WHERE horizon_days > 0
), levelled AS (
    SELECT sg_uf, horizon_days, avg(miss * miss) OVER h AS squared, avg(miss) OVER h AS plain,
        avg(miss / y) OVER h AS share,
        greatest(count(*) OVER (PARTITION BY sg_uf) // 10, 1) AS window_size,
        row_number() OVER (PARTITION BY sg_uf ORDER BY horizon_days) AS place
    FROM errors WINDOW h AS (PARTITION BY sg_uf, horizon_days)
)
SELECT sg_uf, horizon_days, window_size, sqrt(avg(squared) OVER w) AS rmse,
    avg(plain) OVER w AS mae, avg(share) OVER w AS mape
FROM levelled WINDOW w AS (PARTITION BY sg_uf ORDER BY place ROWS window_size - 1 PRECEDING)
QUALIFY place = max(place) OVER (PARTITION BY sg_uf, horizon_days) AND place >= window_size
"""
