"""DuckDB SQL equivalents of the loading queries, over views named after the Parquet tables."""

from epiledger.queries.cleaning_sql import (
    BLOCKED_RECORDS,
    CSV_EXPORT_READ,
    DEDUPLICATE_NOTIFICATIONS,
    DEDUPLICATED_RECORDS,
    NULL_NORMALIZED_RECORDS,
    REPAIR_CLINICAL_CONTRADICTIONS,
    TYPED_NOTIFICATIONS,
    expand_template,
    parse_integer,
    decode_load_age,
    text,
)
from epiledger.queries.upkeep_sql import MAX_STORED_ID, DENORMALIZED_CASES
from epiledger.schema import CASE_KEY, FORM, FORM_KEY

STORE_RESET_AND_SEED = """
SELECT 'tb_uf' AS table_name, count(*) AS row_count FROM states
UNION ALL SELECT 'tb_agravo', count(*) FROM diseases
UNION ALL SELECT 'tb_pais', count(*) FROM countries
UNION ALL SELECT unnest(['tb_municipio', 'tb_unidade_saude', 'tb_ocupacao', 'tb_paciente',
    'tb_notificacao', 'tb_dados_clinicos', 'tb_geografia_epidemiologica',
    'tb_sistema_rastreabilidade', 'tb_auditoria']), 0
"""

LOADED_RECORDS = f"SELECT * FROM ({DEDUPLICATED_RECORDS}) ANTI JOIN ({BLOCKED_RECORDS}) USING (row_idx)"

NOTIFICATION_LOAD = f"""
SELECT row_idx, row_number() OVER (ORDER BY row_idx) AS id_notificacao,
    row_number() OVER (ORDER BY row_idx) AS id_paciente, {decode_load_age("nu_idade_n")} AS idade_anos,
    {expand_template("@", [name for name in FORM.columns if name not in ("sg_uf", "sg_uf_not")])}
FROM ({LOADED_RECORDS})
"""

CSV_EXPORT_LOAD = f"""
WITH raw_notifications AS MATERIALIZED (SELECT * FROM ({CSV_EXPORT_READ}) WHERE status = 'ok')
{NOTIFICATION_LOAD}
"""

STRICT_REPAIR_LOAD = f"""
SELECT row_idx, outcome,
    CASE WHEN loaded THEN row_number() OVER (PARTITION BY loaded ORDER BY row_idx) END
        AS id_notificacao,
    CASE WHEN loaded THEN evolucao_strict END AS evolucao,
    CASE WHEN loaded THEN dt_obito END AS dt_obito, loaded AND broken_rules IS NOT NULL AS rescued
FROM (
    SELECT *, CASE WHEN group_size IS NULL THEN 'removed_duplicate'
        WHEN broken_rules <> 'death_without_date' THEN 'quarantined' ELSE 'loaded' END AS outcome,
        outcome = 'loaded' AS loaded
    FROM ({REPAIR_CLINICAL_CONTRADICTIONS}) LEFT JOIN ({DEDUPLICATE_NOTIFICATIONS}) USING (row_idx)
        LEFT JOIN ({BLOCKED_RECORDS}) USING (row_idx))
"""

LOAD_RECONCILIATION = f"""
SELECT nu_ano, count(*) AS notification_rows, count(*) AS patient_rows, count(*) AS clinical_rows,
    count(*) AS geography_rows, count(*) AS traceability_rows, count(*) AS source_rows,
    4 * count(*) AS audit_rows
FROM ({LOADED_RECORDS}) GROUP BY nu_ano
"""

INCREMENTAL_EXPORT_MERGE = f"""
WITH kept AS ({DEDUPLICATED_RECORDS}), matches AS (
    SELECT row_idx, lowest
    FROM (SELECT row_idx, json_array({expand_template("@", FORM_KEY)})::VARCHAR AS case_key FROM kept)
        JOIN (SELECT json_array({expand_template("@", CASE_KEY)})::VARCHAR AS case_key,
                  min(id_notificacao) AS lowest
              FROM ({DENORMALIZED_CASES}) GROUP BY case_key) USING (case_key)
), decided AS (
    SELECT row_idx, lowest,
        CASE WHEN kept_row_idx IS NULL THEN 'removed_duplicate'
             WHEN broken_rules IS NOT NULL THEN 'quarantined'
             WHEN lowest IS NOT NULL THEN 'already_stored' ELSE 'appended' END AS outcome
    FROM raw_notifications LEFT JOIN kept USING (row_idx)
        LEFT JOIN ({BLOCKED_RECORDS}) USING (row_idx) LEFT JOIN matches USING (row_idx)
)
SELECT row_idx, outcome, CASE WHEN outcome = 'already_stored' THEN lowest END AS stored_id,
    CASE WHEN outcome = 'appended' THEN ({MAX_STORED_ID})
        + row_number() OVER (PARTITION BY outcome ORDER BY row_idx) END AS new_id
FROM decided
"""

STATE_DIMENSION_MERGE = f"""
SELECT *, false AS is_new FROM states
UNION ALL
SELECT DISTINCT code, code::VARCHAR, 'Desconhecido', true
FROM (SELECT unnest([sg_uf_not, sg_uf]) AS code FROM ({TYPED_NOTIFICATIONS}))
WHERE code IS NOT NULL AND code NOT IN (SELECT id_uf FROM states)
"""

MUNICIPALITY_DIMENSION_MERGE = f"""
SELECT *, false AS is_new FROM municipalities
UNION ALL
SELECT code, (SELECT id_uf FROM states WHERE plain AND id_uf::VARCHAR = left(code::VARCHAR, 2)),
    'Município ' || code, NULL, true
FROM (SELECT {parse_integer("v")} AS code, bool_or(regexp_full_match({text("v")}, '[+-]?[0-9]+')) AS plain
      FROM (SELECT unnest([id_municip, id_mn_resi, comuninf]) AS v FROM ({NULL_NORMALIZED_RECORDS}))
      GROUP BY 1)
WHERE code IS NOT NULL AND code NOT IN (SELECT id_municipio FROM municipalities)
"""

CODE_DIMENSIONS_MERGE = f"""
WITH forms AS ({TYPED_NOTIFICATIONS}), known (dimension, code, code_name) AS (
    SELECT 'tb_agravo', id_cid, nm_agravo FROM diseases
    UNION ALL SELECT 'tb_pais', id_pais::VARCHAR, nm_pais FROM countries
), used (dimension, code, word) AS (
    SELECT 'tb_unidade_saude', id_unidade, 'CNES' FROM forms WHERE length(id_unidade) <= 20
    UNION SELECT 'tb_ocupacao', id_ocupa_n, 'CBO' FROM forms WHERE length(id_ocupa_n) <= 10
    UNION SELECT 'tb_agravo', id_agravo, 'Agravo' FROM forms WHERE length(id_agravo) <= 10
    UNION SELECT 'tb_pais', unnest([id_pais, copaisinf])::VARCHAR, 'País' FROM forms
)
SELECT *, false AS is_new FROM known
UNION ALL
SELECT dimension, code,
    CASE WHEN word = 'Agravo' AND code LIKE '%A92%' THEN 'Febre pelo vírus Zika'
         WHEN word = 'País' AND code = '1' THEN 'Brasil' ELSE word || ' ' || code END, true
FROM used ANTI JOIN known USING (dimension, code) WHERE code IS NOT NULL
"""

EXPORT_TO_STATE_YEAR_CASES = f"""
SELECT states.sg_uf, nu_ano, count(*) AS total_notificacoes,
    count(*) FILTER (classi_fin = 1) AS casos_confirmados
FROM ({LOADED_RECORDS}) JOIN ({MUNICIPALITY_DIMENSION_MERGE}) ON id_municipio = id_mn_resi
    JOIN states USING (id_uf)
GROUP BY ALL
"""
