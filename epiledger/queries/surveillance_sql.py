"""DuckDB SQL equivalents of the surveillance queries, over views named after the Parquet tables."""

from epiledger.queries.upkeep_sql import CASE_FATALITY_RATE

CLINICAL_CASES = "notifications JOIN clinical_data USING (id_notificacao)"
STATE_CASES = f"""{CLINICAL_CASES} JOIN case_geography USING (id_notificacao)
    JOIN municipalities ON id_municipio = id_municipio_resi JOIN states USING (id_uf)"""

WEEKLY_CASES_REPORTED = f"""
SELECT nu_ano, sem_pri,
    CASE WHEN length(sem_pri::VARCHAR) = 6
        THEN left(sem_pri::VARCHAR, 4) || ' - Sem ' || right(sem_pri::VARCHAR, 2)
        ELSE sem_pri::VARCHAR END AS week_label,
    count(*) AS total_casos, count(*) FILTER (classi_fin = 1) AS casos_confirmados
FROM {CLINICAL_CASES} GROUP BY nu_ano, sem_pri
"""

AGE_PYRAMID = f"""
SELECT cs_sexo, ordem_faixa,
    ['0-4 anos', '05-09 anos', '10-19 anos', '20-29 anos', '30-39 anos', '40-49 anos',
        '50-59 anos', '60+ anos', 'Ignorado'][ordem_faixa] AS faixa_etaria,
    count(*) AS total_casos_confirmados
FROM (SELECT cs_sexo, CASE WHEN idade_anos IS NULL THEN 9 WHEN idade_anos < 5 THEN 1
          ELSE least(idade_anos // 10 + 2, 8) END AS ordem_faixa
      FROM {CLINICAL_CASES} JOIN patients USING (id_paciente) WHERE classi_fin = 1)
GROUP BY cs_sexo, ordem_faixa
"""

MIRRORED_AGE_PYRAMID = f"""
SELECT ordem_faixa, faixa_etaria,
    coalesce(max(total_casos_confirmados) FILTER (cs_sexo = 'M'), 0) AS masculino,
    -masculino AS masculino_mirrored,
    coalesce(max(total_casos_confirmados) FILTER (cs_sexo = 'F'), 0) AS feminino
FROM ({AGE_PYRAMID}) GROUP BY ordem_faixa, faixa_etaria
"""

PREGNANCY_SURVEILLANCE = f"""
SELECT nu_ano, cs_gestant, cs_gestant < 4 AS at_risk,
    CASE WHEN cs_gestant < 4 THEN cs_gestant || 'º Trimestre' END AS trimester_label,
    count(*) AS total_gestantes_notificadas,
    count(*) FILTER (classi_fin = 1) AS gestantes_confirmadas
FROM {CLINICAL_CASES} JOIN patients USING (id_paciente)
WHERE cs_sexo = 'F' AND cs_gestant BETWEEN 1 AND 4 GROUP BY nu_ano, cs_gestant
"""

APPROX_LATENCY_QUARTILES = f"""
SELECT id_municipio_not, count(*) AS case_count, quantile_disc(latency, 0.25) AS q1,
    quantile_disc(latency, 0.5) AS median, quantile_disc(latency, 0.75) AS q3
FROM (SELECT id_municipio_not, (dt_notificacao - dt_sin_pri)::INTEGER AS latency
      FROM {CLINICAL_CASES} JOIN case_geography USING (id_notificacao))
WHERE latency BETWEEN 0 AND 100 GROUP BY id_municipio_not
"""

CASES_BY_STATE_YEAR = f"""
SELECT sg_uf, nu_ano, count(*) AS total_notificacoes,
    count(*) FILTER (classi_fin = 1) AS casos_confirmados
FROM {STATE_CASES} GROUP BY sg_uf, nu_ano
"""

EPIDEMIOLOGICAL_SUMMARY = f"""
SELECT sg_uf, nu_ano, count(id_notificacao) AS total_notificacoes,
    count(*) FILTER (classi_fin = 1) AS casos_confirmados,
    count(*) FILTER (classi_fin = 0) AS casos_descartados, count(*) FILTER (evolucao = 2) AS obitos,
    {CASE_FATALITY_RATE} AS taxa_letalidade_pct
FROM (SELECT DISTINCT sg_uf, unnest((SELECT list(DISTINCT nu_ano) FROM notifications)) AS nu_ano
      FROM states)
    LEFT JOIN (SELECT * FROM {STATE_CASES}) USING (sg_uf, nu_ano)
WHERE nu_ano IS NOT NULL GROUP BY sg_uf, nu_ano
"""

TOP_STATES_PER_YEAR = f"""
SELECT nu_ano,
    row_number() OVER (PARTITION BY nu_ano ORDER BY total_notificacoes DESC, sg_uf)::INTEGER
        AS state_rank,
    sg_uf, total_notificacoes, casos_confirmados
FROM ({CASES_BY_STATE_YEAR}) WHERE nu_ano IS NOT NULL QUALIFY state_rank <= 10
"""

STATE_TREND_REPORT = f"""
SELECT sg_uf, count(*) AS total_notificacoes, count(*) FILTER (classi_fin = 1) AS casos_confirmados,
    row_number() OVER (ORDER BY casos_confirmados DESC, sg_uf)::INTEGER AS state_rank,
    state_rank <= 5 AS is_top5, min(nu_ano) AS first_year, max(nu_ano) AS last_year
FROM {STATE_CASES} GROUP BY sg_uf
"""

TOP_STATE_TRENDS = f"""
SELECT sg_uf, nu_ano, state_rank, yearly.casos_confirmados
FROM ({CASES_BY_STATE_YEAR}) yearly JOIN ({STATE_TREND_REPORT}) USING (sg_uf) WHERE is_top5
"""

STATE_YEAR_HEATMAP = f"""
WITH cells AS (SELECT * FROM ({CASES_BY_STATE_YEAR}) WHERE nu_ano IS NOT NULL), totals AS (
    SELECT sg_uf, sum(casos_confirmados)::BIGINT AS state_total,
        row_number() OVER (ORDER BY state_total DESC, sg_uf)::INTEGER AS state_order
    FROM cells GROUP BY sg_uf)
SELECT sg_uf, nu_ano, coalesce(casos_confirmados, 0) AS casos_confirmados, state_total, state_order
FROM (SELECT *, unnest((SELECT list(DISTINCT nu_ano) FROM cells)) AS nu_ano FROM totals)
    LEFT JOIN cells USING (sg_uf, nu_ano)
"""

SURVEILLANCE_DASHBOARD = f"""
WITH by_state AS ({CASES_BY_STATE_YEAR}), cases AS (
    SELECT nu_ano, sem_pri, classi_fin = 1 AS confirmed,
        c.id_notificacao IS NOT NULL AND cs_sexo = 'F' AND cs_gestant IN (1, 2, 3) AS at_risk
    FROM notifications n LEFT JOIN clinical_data c ON n.id_notificacao = c.id_notificacao
        LEFT JOIN patients USING (id_paciente)
    WHERE nu_ano IS NOT NULL)
SELECT nu_ano, row_number() OVER (ORDER BY nu_ano DESC)::INTEGER AS year_order,
    count(*) AS total_notificacoes, count(DISTINCT sem_pri) AS weeks,
    count(sem_pri) AS weekly_cases, count(sem_pri) FILTER (confirmed) AS weekly_confirmed,
    (SELECT count(*) FROM by_state WHERE by_state.nu_ano = cases.nu_ano) AS states_with_cases,
    (SELECT first(sg_uf ORDER BY by_state.total_notificacoes DESC, sg_uf) FROM by_state
        WHERE by_state.nu_ano = cases.nu_ano) AS top_state,
    count(*) FILTER (at_risk) AS pregnant_at_risk,
    count(*) FILTER (at_risk AND confirmed) AS pregnant_confirmed
FROM cases GROUP BY nu_ano
"""
