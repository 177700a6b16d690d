"""DuckDB SQL equivalents of the profile queries, over views named after the Parquet tables."""

from epiledger.operators.features import FEATURES
from epiledger.queries.cleaning_sql import expand_template
from epiledger.queries.exploration_sql import DESCRIPTIVE_STATISTICS
from epiledger.queries.surveillance_sql import STATE_CASES
from epiledger.queries.upkeep_sql import CASE_FATALITY_RATE, rounded_percentage

MUNICIPALITY_FEATURES = f"""
SELECT id_municipio, nm_municipio, sg_uf, count(*) AS total_notificacoes,
    count(*) FILTER (classi_fin = 1) AS confirmados, count(*) FILTER (evolucao = 2) AS obitos,
    {rounded_percentage("confirmados", "count(*)")} AS taxa_confirmacao_pct,
    {CASE_FATALITY_RATE} AS taxa_letalidade_pct,
    round(10 * sum(idade_anos) / nullif(count(idade_anos), 0)) / 10 AS media_idade,
    {rounded_percentage("count(*) FILTER (cs_sexo = 'F')", "count(*)")} AS pct_feminino,
    {rounded_percentage("count(*) FILTER (cs_gestant IN (1, 2, 3))", "count(*)")} AS pct_gestantes
FROM {STATE_CASES} JOIN patients USING (id_paciente)
GROUP BY id_municipio, nm_municipio, sg_uf HAVING count(*) >= 10
"""

MUNICIPALITY_FEATURE_SUMMARY = f"""
SELECT feature, {DESCRIPTIVE_STATISTICS}
FROM (SELECT unnest([{expand_template("'@'", FEATURES)}]) AS feature,
          unnest([{expand_template("@::DOUBLE", FEATURES)}]) AS v
      FROM ({MUNICIPALITY_FEATURES}))
GROUP BY feature
"""

_Z_SCORE_TEMPLATE = (
    "coalesce((@ - avg(@) OVER ()) / nullif(stddev_pop(@) OVER (), 0), 0) AS z_@"
)

STANDARDIZED_FEATURES = f"""
SELECT id_municipio, {expand_template(_Z_SCORE_TEMPLATE, FEATURES)}
FROM (SELECT id_municipio, {expand_template("coalesce(@, 0) AS @", FEATURES)} FROM ({MUNICIPALITY_FEATURES}))
"""

SILHOUETTE_SCORES = f"""
WITH points AS (
    SELECT id_municipio, sg_uf, [{expand_template("z_@", FEATURES)}] AS point
    FROM ({STANDARDIZED_FEATURES}) JOIN ({MUNICIPALITY_FEATURES}) USING (id_municipio)
), means AS (
    SELECT a.id_municipio, a.sg_uf, b.sg_uf AS other, avg(list_distance(a.point, b.point)) AS mean
    FROM points a LEFT JOIN points b ON a.id_municipio <> b.id_municipio GROUP BY ALL
)
SELECT *, avg(silhouette) OVER () AS mean_silhouette FROM (
    SELECT id_municipio, sg_uf, min(mean) FILTER (other = sg_uf) AS own_distance,
        min(mean) FILTER (other <> sg_uf) AS other_distance,
        coalesce((other_distance - own_distance)
            / nullif(greatest(other_distance, own_distance), 0), 0) AS silhouette
    FROM means GROUP BY id_municipio, sg_uf)
"""
