"""DuckDB SQL equivalents of the exploration queries, over views named after the Parquet tables."""

from epiledger.queries.cleaning_sql import (
    DUPLICATE_TOTALS,
    DEDUPLICATED_RECORDS,
    NULL_NORMALIZED_RECORDS,
    TYPED_NOTIFICATIONS,
    parse_date,
    expand_template,
    decode_load_age,
    parse_number,
    text,
)
from epiledger.schema import FORM

_NUMERIC_FIELDS = [
    *(name for name, dtype in FORM.types.items() if dtype == "int"),
    "idade_anos",
]

DESCRIPTIVE_STATISTICS = """count(v) AS value_count, avg(v) AS mean_value,
    stddev_samp(v) AS std_value, min(v) AS min_value, quantile_cont(v::DOUBLE, 0.25) AS q1,
    quantile_cont(v::DOUBLE, 0.5) AS median, quantile_cont(v::DOUBLE, 0.75) AS q3,
    max(v) AS max_value"""


def build_boxplot_sql(source_sql: str) -> str:
    """Build SQL that computes box plot statistics of column ``v``, grouped by column ``g``."""
    return f"""
    WITH observed AS ({source_sql}), boxes AS (
        SELECT g, quantile_cont(v::DOUBLE, 0.25) AS q1, quantile_cont(v::DOUBLE, 0.5) AS median,
            quantile_cont(v::DOUBLE, 0.75) AS q3
        FROM observed GROUP BY g)
    SELECT g, count(*) AS row_count, count(v) AS value_count, q1, median, q3,
        min(v) FILTER (v >= q1 - 1.5 * (q3 - q1)) AS whisker_low,
        max(v) FILTER (v <= q3 + 1.5 * (q3 - q1)) AS whisker_high,
        count(*) FILTER (v < q1 - 1.5 * (q3 - q1) OR v > q3 + 1.5 * (q3 - q1)) AS outlier_count
    FROM observed JOIN boxes USING (g) GROUP BY g, q1, median, q3
    """


ANALYSIS_RECORDS = f"""
SELECT *, dt_notific - dt_sin_pri AS latency FROM ({DEDUPLICATED_RECORDS})
WHERE dt_sin_pri >= DATE '2018-01-01'
"""

RAW_COLUMN_PROFILE = f"""
SELECT column_name, count(v) AS filled_count, count(*) - count(v) AS missing_count,
    count(v) - count({text("v")}) AS blank_count, count({parse_number("v")}) AS number_count,
    count({parse_date("v")}) AS date_count,
    CASE filled_count - blank_count WHEN 0 THEN 'empty' WHEN date_count THEN 'date'
        WHEN number_count THEN 'number' ELSE 'text' END AS inferred_type
FROM (SELECT unnest([{expand_template("'@'")}]) AS column_name, unnest([{expand_template("@")}]) AS v
      FROM ({NULL_NORMALIZED_RECORDS}))
GROUP BY column_name
"""

NUMERIC_VALUES = f"""
SELECT unnest([{expand_template("'@'", _NUMERIC_FIELDS)}]) AS column_name, unnest([{expand_template("@", _NUMERIC_FIELDS)}]) AS v
FROM (SELECT *, {decode_load_age("nu_idade_n")} AS idade_anos FROM ({TYPED_NOTIFICATIONS}))
"""

RAW_NUMERIC_SUMMARY = f"""
SELECT column_name, {DESCRIPTIVE_STATISTICS} FROM ({NUMERIC_VALUES}) GROUP BY column_name
"""

APPROX_NUMERIC_QUARTILES = f"""
SELECT column_name, count(v) AS value_count, min(v) AS min_value, quantile_disc(v, 0.25) AS q1,
    quantile_disc(v, 0.5) AS median, quantile_disc(v, 0.75) AS q3, max(v) AS max_value
FROM ({NUMERIC_VALUES}) GROUP BY column_name
"""

SOURCE_DUPLICATE_FLAG_COUNTS = f"""
SELECT nduplic_n, count(*) AS row_count FROM ({ANALYSIS_RECORDS})
WHERE nduplic_n IS NOT NULL GROUP BY nduplic_n
"""

EPIDEMIC_CURVE_BY_STATE = f"""
WITH named AS (
    SELECT coalesce(states.sg_uf, sg_uf_not::VARCHAR) AS state,
        date_trunc('month', dt_sin_pri)::DATE AS onset_month
    FROM ({ANALYSIS_RECORDS}) LEFT JOIN states ON id_uf = sg_uf_not
), leaders AS (
    SELECT state, row_number() OVER (ORDER BY count(*) DESC, state)::INTEGER AS place
    FROM named WHERE state IS NOT NULL GROUP BY state QUALIFY place <= 5
), counted AS (
    SELECT onset_month, coalesce(leaders.state, 'Outros Estados') AS series_name,
        coalesce(place, 0) AS series_order, count(*) AS n
    FROM named LEFT JOIN leaders ON named.state = leaders.state GROUP BY ALL
), grid AS (
    SELECT *, unnest((SELECT list(DISTINCT onset_month) FROM counted)) AS onset_month
    FROM (SELECT DISTINCT series_name, series_order FROM counted)
)
SELECT onset_month, series_name, series_order, coalesce(n, 0) AS cases,
    avg(coalesce(n, 0)) OVER (PARTITION BY series_order ORDER BY onset_month ROWS 2 PRECEDING)
        AS smoothed
FROM grid LEFT JOIN counted USING (onset_month, series_name, series_order)
"""

CLASSIFICATION_BY_STATE = f"""
SELECT sg_uf_not, count(*) FILTER (classi_fin = 0) AS descartado,
    count(*) FILTER (classi_fin = 1) AS confirmado,
    count(*) FILTER (classi_fin = 2) AS em_investigacao,
    count(*) FILTER (classi_fin = 8) AS inconclusivo,
    count(*) FILTER (classi_fin IS NULL OR classi_fin NOT IN (0, 1, 2, 8)) AS nao_informado,
    count(*) AS total, row_number() OVER (ORDER BY count(*) DESC, sg_uf_not)::INTEGER AS state_order
FROM ({ANALYSIS_RECORDS}) WHERE sg_uf_not IS NOT NULL GROUP BY sg_uf_not
"""

PREGNANCY_STATUS_COUNTS = f"""
WITH women AS (
    SELECT CASE WHEN cs_gestant BETWEEN 1 AND 5 THEN cs_gestant ELSE 6 END AS status
    FROM ({ANALYSIS_RECORDS}) WHERE cs_sexo = 'F' AND cs_gestant IS DISTINCT FROM 6)
SELECT status_order, status_label, count(status) AS women,
    (SELECT count(*) FROM women WHERE status <= 3) AS follow_up_total
FROM (VALUES (1, '1º trim'), (2, '2º trim'), (3, '3º trim'), (4, 'Ignorada'), (5, 'Não'),
        (6, 'Não Informado')) statuses (status_order, status_label)
    LEFT JOIN women ON status = status_order
GROUP BY status_order, status_label
"""

MISSING_RACE_BY_STATE = f"""
SELECT *, 100 * missing_rows / total_rows AS missing_pct,
    avg(100 * missing_rows / total_rows) OVER () AS mean_of_states_pct,
    100 * sum(missing_rows) OVER () / sum(total_rows) OVER () AS weighted_pct
FROM (SELECT sg_uf_not, count(*) AS total_rows,
        count(*) FILTER (cs_raca IS NULL OR cs_raca NOT BETWEEN 1 AND 5) AS missing_rows
      FROM ({ANALYSIS_RECORDS}) WHERE sg_uf_not IS NOT NULL GROUP BY sg_uf_not)
"""

_AGES = f"SELECT sg_uf_not AS g, {decode_load_age('nu_idade_n')} AS v FROM ({ANALYSIS_RECORDS})"

AGE_BOXPLOT_BY_STATE = f"""
SELECT g AS sg_uf_not, row_number() OVER (ORDER BY row_count DESC, g)::INTEGER AS state_order,
    row_count AS total_rows, value_count AS age_count, q1, median, q3, whisker_low, whisker_high,
    outlier_count
FROM ({build_boxplot_sql(_AGES)})
"""

_TYPICAL_LATENCIES = (
    f"SELECT latency FROM ({ANALYSIS_RECORDS}) WHERE latency BETWEEN 0 AND 100"
)

LATENCY_HISTOGRAM = f"""
WITH typical AS ({_TYPICAL_LATENCIES}), span AS (
    SELECT min(latency) - (min(latency) = max(latency))::INTEGER / 2 AS lo,
        max(latency) + (min(latency) = max(latency))::INTEGER / 2 AS hi
    FROM typical HAVING count(*) > 0
), bins AS (SELECT lo, hi, unnest(range(50))::INTEGER AS bin_no FROM span)
SELECT bin_no, lo + (hi - lo) * bin_no / 50 AS bin_low,
    lo + (hi - lo) * (bin_no + 1) / 50 AS bin_high,
    (SELECT count(*) FROM typical WHERE 50 * (latency - lo) >= bin_no * (hi - lo)
        AND (50 * (latency - lo) < (bin_no + 1) * (hi - lo) OR bin_no = 49)) AS frequency
FROM bins
"""

LATENCY_DENSITY = f"""
WITH typical AS ({_TYPICAL_LATENCIES}), span AS (
    SELECT min(latency) AS lo, max(latency) AS hi,
        stddev_samp(latency) * pow(count(*), -0.2) AS bandwidth
    FROM typical HAVING lo < hi
), grid AS (
    SELECT *, lo + (hi - lo) * point_no / 199 AS latency_days
    FROM (SELECT *, unnest(range(200))::INTEGER AS point_no FROM span)
)
SELECT point_no, latency_days,
    (SELECT avg(exp(-pow((latency_days - latency) / bandwidth, 2) / 2)) FROM typical)
        / (bandwidth * sqrt(2 * pi())) AS density,
    bandwidth
FROM grid
"""

EXPLORATORY_REPORT = f"""
WITH analysed AS ({ANALYSIS_RECORDS})
SELECT *, (SELECT count(*) FROM analysed) AS rows_analysed,
    (SELECT count(*) FROM analysed WHERE cs_sexo = 'F' AND cs_gestant IN (1, 2, 3))
        AS pregnant_women,
    (SELECT 100 * avg((latency BETWEEN 0 AND 100)::INTEGER) FROM analysed) AS latency_window_pct,
    (SELECT median(latency::DOUBLE) FROM analysed WHERE latency BETWEEN 0 AND 100)
        AS latency_median,
    (SELECT avg(missing_pct) FROM ({MISSING_RACE_BY_STATE})) AS mean_missing_race_pct
FROM ({DUPLICATE_TOTALS})
"""
