"""DuckDB SQL equivalents of the maintenance queries, over views named after the Parquet tables."""

from epiledger.queries.cleaning_sql import expand_template, decode_insert_age
from epiledger.schema import AUDITED_TABLES, CASE_KEY, CLINICAL, GEOGRAPHY

_KEY = ", ".join(CASE_KEY)
_PRIMARY_KEYS = {
    "notifications": "id_notificacao",
    "patients": "id_paciente",
    "clinical_data": "id_notificacao",
    "case_geography": "id_notificacao",
    "states": "id_uf",
    "municipalities": "id_municipio",
    "diseases": "id_cid",
    "countries": "id_pais",
}
_FOREIGN_KEYS = (
    ("notifications", "id_paciente", "patients"),
    ("notifications", "id_agravo", "diseases"),
    ("clinical_data", "id_notificacao", "notifications"),
    ("case_geography", "id_notificacao", "notifications"),
    ("case_geography", "id_municipio_not", "municipalities"),
    ("case_geography", "id_municipio_resi", "municipalities"),
    ("case_geography", "id_municipio_inf", "municipalities"),
    ("case_geography", "id_pais_resi", "countries"),
    ("case_geography", "id_pais_inf", "countries"),
    ("municipalities", "id_uf", "states"),
)
_CLINICAL_FIELDS = ("dt_encerramento", "dt_obito", "classi_fin", "criterio", "evolucao")
_MUNICIPALITY_FIELDS = ("id_municipio_not", "id_municipio_resi", "id_municipio_inf")
_UNKNOWN_MUNICIPALITY = (
    "(@ IS NOT NULL AND @ NOT IN (SELECT id_municipio FROM municipalities))"
)

DENORMALIZED_CASES = """
SELECT * FROM notifications JOIN patients USING (id_paciente)
    JOIN clinical_data USING (id_notificacao) JOIN case_geography USING (id_notificacao)
"""

MAX_STORED_ID = """
SELECT greatest(max(id), 0) FROM (
    SELECT unnest([id_notificacao, id_paciente]) AS id FROM notifications
    UNION ALL SELECT id_paciente FROM patients
    UNION ALL SELECT id_notificacao FROM clinical_data
    UNION ALL SELECT id_notificacao FROM case_geography)
"""

STORED_DUPLICATE_GROUPS = f"""
SELECT {_KEY}, count(*) AS qtd_registros,
    list(id_notificacao ORDER BY id_notificacao) AS ids_notificacao
FROM ({DENORMALIZED_CASES}) GROUP BY ALL HAVING count(*) > 1
"""

STORED_DUPLICATE_MEMBERS = f"""
SELECT unnest(ids_notificacao) AS id_notificacao, ids_notificacao[1] AS first_id, qtd_registros,
    {_KEY}
FROM ({STORED_DUPLICATE_GROUPS})
"""

_CASE_FIELDS = [
    name for table in AUDITED_TABLES for name in table.values if name != "id_paciente"
]

STORED_DUPLICATE_CLEANUP = f"""
SELECT id_notificacao, outcome, kept_id, completeness, if(outcome = 'deleted', 3, 0) AS audit_rows
FROM (
    SELECT *, CASE WHEN kept_id IS NULL THEN 'untouched'
        WHEN kept_id = id_notificacao THEN 'kept' ELSE 'deleted' END AS outcome
    FROM notifications LEFT JOIN (
        SELECT id_notificacao,
            {expand_template("(@ IS NOT NULL)::INTEGER", _CASE_FIELDS, " + ")} AS completeness,
            first_value(id_notificacao) OVER (
                PARTITION BY {_KEY} ORDER BY completeness DESC, id_notificacao) AS kept_id
        FROM ({DENORMALIZED_CASES}) QUALIFY count(*) OVER (PARTITION BY {_KEY}) > 1
    ) USING (id_notificacao))
"""

_QUALITY_CHECKS = {
    "without_patient": "p.id_paciente IS NULL",
    "without_clinical": "c.id_notificacao IS NULL",
    "without_geography": "g.id_notificacao IS NULL",
    "onset_missing": "c.id_notificacao IS NOT NULL AND dt_sin_pri IS NULL",
    "onset_outside": "year(dt_sin_pri) NOT BETWEEN 2018 AND 2026",
    "week_corrupt": """c.id_notificacao IS NOT NULL
        AND coalesce(if(sem_pri < 100000, sem_pri, sem_pri % 100), 0) NOT BETWEEN 1 AND 53""",
    "without_state": "g.id_notificacao IS NOT NULL AND sg_uf IS NULL",
}

STORE_QUALITY_REPORT = f"""
SELECT nu_ano, count(*) AS total_notificacoes,
    {", ".join(f"count(*) FILTER ({cond}) AS {name}" for name, cond in _QUALITY_CHECKS.items())},
    count(*) FILTER (({" OR ".join(_QUALITY_CHECKS.values())}) IS NOT TRUE) AS sound_cases
FROM notifications n LEFT JOIN patients p ON n.id_paciente = p.id_paciente
    LEFT JOIN clinical_data c ON n.id_notificacao = c.id_notificacao
    LEFT JOIN case_geography g ON n.id_notificacao = g.id_notificacao
    LEFT JOIN municipalities ON id_municipio = id_municipio_resi LEFT JOIN states USING (id_uf)
GROUP BY nu_ano
"""

POST_LOAD_CHECK = f"""
SELECT *, duplicate_groups = 0 AS is_clean FROM (
    SELECT {expand_template("(SELECT count(*) FROM @) AS @_rows", _PRIMARY_KEYS)},
        (SELECT count(*) FROM ({DENORMALIZED_CASES})) AS joined_cases,
        (SELECT count(idade_anos) FROM patients) AS patients_with_age,
        (SELECT count(*) FROM ({STORED_DUPLICATE_GROUPS})) AS duplicate_groups)
"""

FOREIGN_KEY_ORPHANS = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, '{column}' AS column_name,
        {column}::VARCHAR AS missing_value, count(*) AS row_count
    FROM {table}
    WHERE {column} IS NOT NULL AND {column} NOT IN (SELECT {_PRIMARY_KEYS[target]} FROM {target})
    GROUP BY {column}""" for table, column, target in _FOREIGN_KEYS
)

PRIMARY_KEY_CHECK = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, count(*) AS row_count, count(*) - count({key}) AS null_keys,
        count(DISTINCT {key}) FILTER (copies > 1) AS repeated_keys,
        count(DISTINCT {key}) = count(*) AS is_sound
    FROM (SELECT {key}, count(*) OVER (PARTITION BY {key}) AS copies FROM {table})"""
    for table, key in _PRIMARY_KEYS.items()
)

STORED_CLINICAL_VIOLATIONS = """
SELECT id_notificacao, rule_name,
    if(rule_name = 'closure_before_investigation', 'warning', 'blocking') AS severity
FROM (
    SELECT id_notificacao, unnest([
        CASE WHEN classi_fin NOT IN (0, 1, 2, 8) THEN 'classi_fin_domain' END,
        CASE WHEN criterio NOT IN (0, 1, 2) THEN 'criterio_domain' END,
        CASE WHEN evolucao NOT IN (0, 1, 2, 3, 9) THEN 'evolucao_domain' END,
        CASE WHEN evolucao IN (2, 3) AND dt_obito IS NULL THEN 'death_without_date' END,
        CASE WHEN evolucao = 1 AND dt_obito IS NOT NULL THEN 'cure_with_death' END,
        CASE WHEN dt_obito < dt_sin_pri THEN 'death_before_onset' END,
        CASE WHEN dt_encerramento < dt_investigacao THEN 'closure_before_investigation' END
    ]) AS rule_name
    FROM clinical_data)
WHERE rule_name IS NOT NULL
"""

JOINED_CASE_TABLE = f"""
SELECT id_notificacao, id_paciente, id_agravo, dt_notificacao, nu_ano, cs_sexo, idade_anos,
    cs_gestant, cs_raca, dt_sin_pri, dt_obito, classi_fin, evolucao, id_municipio_not,
    id_municipio_resi, nm_municipio, sg_uf
FROM ({DENORMALIZED_CASES}) LEFT JOIN municipalities ON id_municipio = id_municipio_resi
    LEFT JOIN states USING (id_uf)
"""


def rounded_percentage(numerator: str, denominator: str) -> str:
    return (
        f"((20000 * {numerator} + {denominator}) // nullif(2 * {denominator}, 0)) / 100"
    )


CASE_FATALITY_RATE = rounded_percentage(
    "count(*) FILTER (classi_fin = 1 AND evolucao = 2)",
    "count(*) FILTER (classi_fin = 1)",
)

KPI_METRICS = f"""
SELECT (SELECT count(*) FROM notifications) AS total_notificacoes,
    count(*) FILTER (classi_fin = 1) AS total_confirmados,
    count(*) FILTER (evolucao = 2) AS total_obitos, {CASE_FATALITY_RATE} AS taxa_letalidade_pct
FROM clinical_data
"""

KPI_SNAPSHOT_REFRESH = f"""
SELECT *, coalesce(taxa_letalidade_pct, 0) AS taxa_letalidade_card FROM ({KPI_METRICS})
"""

# Audit ids are excluded because only their uniqueness is guaranteed, not their values.
INSERT_AUDIT_ENTRIES = " UNION ALL ".join(
    f"""SELECT '{name}' AS nome_tabela, {_PRIMARY_KEYS[table]} AS row_key, {id_expr} AS id_registro,
        'I' AS tipo_operacao, NULL::VARCHAR AS dados_antigos, to_json(t)::VARCHAR AS dados_novos
    FROM {table} t"""
    for name, table, id_expr in (
        ("tb_paciente", "patients", "id_paciente"),
        ("tb_notificacao", "notifications", "coalesce(id_paciente, id_notificacao)"),
        ("tb_dados_clinicos", "clinical_data", "id_notificacao"),
        ("tb_geografia_epidemiologica", "case_geography", "id_notificacao"),
    )
)

CHECKED_SUBMISSIONS = f"""
SELECT *,
    CASE WHEN classi_fin NOT IN (0, 1, 2, 8) THEN 'classi_fin'
         WHEN length(cs_sexo) > 1 OR length(nu_idade_n) > 10 THEN 'too_long'
         WHEN id_agravo IS NOT NULL AND id_agravo NOT IN (SELECT id_cid FROM diseases)
            THEN 'disease'
         WHEN evolucao NOT IN (0, 1, 9) THEN 'evolucao'
         WHEN {expand_template(_UNKNOWN_MUNICIPALITY, _MUNICIPALITY_FIELDS[:2], " OR ")} THEN 'municipality' END AS failed,
    EXISTS (SELECT 1 FROM ({DENORMALIZED_CASES}) c WHERE c.id_agravo = s.id_agravo
        AND {expand_template("c.@ IS NOT DISTINCT FROM s.@", CASE_KEY[1:], " AND ")}) AS is_stored
FROM (SELECT DISTINCT * FROM submissions) s
"""

VALIDATED_INSERT = f"""
SELECT submission_id, status, CASE WHEN status = 'rejected' THEN failed END AS reason,
    CASE status WHEN 'duplicate' THEN -1 WHEN 'inserted' THEN ({MAX_STORED_ID})
        + row_number() OVER (PARTITION BY status ORDER BY submission_id) END AS id_notificacao,
    CASE WHEN status = 'inserted' THEN {decode_insert_age("nu_idade_n")} END AS idade_anos
FROM (
    SELECT *, CASE WHEN is_stored THEN 'duplicate'
        WHEN id_agravo IS NOT NULL AND bool_or(failed IS NULL) OVER earlier THEN 'duplicate'
        WHEN failed IS NULL THEN 'inserted' ELSE 'rejected' END AS status
    FROM ({CHECKED_SUBMISSIONS})
    WINDOW earlier AS (PARTITION BY {_KEY} ORDER BY submission_id
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))
"""

# Changes excluding no-ops, each with a flag for whether it is rejected.
APPLICABLE_CHANGES = f"""
SELECT change.*,
    CASE change_kind WHEN 'places' THEN {expand_template(_UNKNOWN_MUNICIPALITY, [f"change.{c}" for c in _MUNICIPALITY_FIELDS], " OR ")}
        WHEN 'clinical' THEN change.classi_fin NOT IN (0, 1, 2, 8)
            OR change.criterio NOT IN (0, 1, 2) OR change.evolucao NOT IN (0, 1, 2, 3, 9)
            OR change.evolucao IN (2, 3) AND change.dt_obito IS NULL
            OR change.evolucao = 1 AND change.dt_obito IS NOT NULL
            OR change.dt_obito < c.dt_sin_pri END IS TRUE AS refused
FROM (SELECT DISTINCT * FROM case_changes) change
    LEFT JOIN notifications n ON n.id_notificacao = change.id_notificacao
    LEFT JOIN clinical_data c ON c.id_notificacao = change.id_notificacao
    LEFT JOIN case_geography g ON g.id_notificacao = change.id_notificacao
WHERE CASE change_kind WHEN 'delete' THEN n.id_notificacao WHEN 'clinical' THEN c.id_notificacao
        WHEN 'places' THEN g.id_notificacao END IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM case_changes d WHERE d.change_kind = 'delete'
        AND d.id_notificacao = n.id_notificacao AND d.change_id < change.change_id)
"""


def _apply_changes_sql(table: str, kind: str, fields: tuple[str, ...]) -> str:
    return f"""
    WITH applied AS (SELECT * FROM ({APPLICABLE_CHANGES}) WHERE NOT refused)
    SELECT t.* REPLACE ({expand_template("CASE WHEN change_id IS NULL THEN t.@ ELSE u.@ END AS @", fields)})
    FROM {table} t LEFT JOIN (
        SELECT * FROM applied WHERE change_kind = '{kind}'
        QUALIFY change_id = max(change_id) OVER (PARTITION BY id_notificacao)
    ) u ON t.id_notificacao = u.id_notificacao
    WHERE t.id_notificacao NOT IN (SELECT id_notificacao FROM applied WHERE change_kind = 'delete')
    """


CLINICAL_AFTER_CHANGES = _apply_changes_sql(
    "clinical_data", "clinical", _CLINICAL_FIELDS
)
GEOGRAPHY_AFTER_CHANGES = _apply_changes_sql(
    "case_geography", "places", _MUNICIPALITY_FIELDS
)

APPLY_CASE_CHANGES = f"""
SELECT id_notificacao, {expand_template("@", _CLINICAL_FIELDS + _MUNICIPALITY_FIELDS)},
    coalesce(accepted, 0) AS changes_applied, coalesce(turned_down, 0) AS changes_refused
FROM notifications
    LEFT JOIN ({CLINICAL_AFTER_CHANGES}) USING (id_notificacao)
    LEFT JOIN ({GEOGRAPHY_AFTER_CHANGES}) USING (id_notificacao)
    LEFT JOIN (SELECT id_notificacao, count(*) FILTER (NOT refused) AS accepted,
                   count(*) FILTER (refused) AS turned_down,
                   bool_or(change_kind = 'delete') AS deleted
               FROM ({APPLICABLE_CHANGES}) GROUP BY id_notificacao) USING (id_notificacao)
WHERE deleted IS NOT TRUE
"""


def _change_audit_sql(
    name: str, table: str, columns: list, kind: str, fields: tuple
) -> str:
    def row_to_json(prefix):
        values = (
            f"{column} := {prefix if column in fields else ''}{column}"
            for column in columns
        )
        return f"to_json(struct_pack({', '.join(values)}))::VARCHAR"

    return f"""
    SELECT change_id, '{name}', id_notificacao, if(change_kind = 'delete', 'D', 'U'),
        {row_to_json("old_")}, if(change_kind = 'delete', NULL, {row_to_json("new_")}),
        if(change_kind = 'delete', NULL,
            {expand_template("(old_@ IS DISTINCT FROM new_@)::INTEGER", fields, " + ")}),
        usuario_db, changed_at
    FROM (
        SELECT t.*, change_id, change_kind, usuario_db, changed_at, {expand_template("a.@ AS new_@", fields)},
            {expand_template("if(row_number() OVER w = 1, t.@, lag(a.@) OVER w) AS old_@", fields)}
        FROM applied a JOIN {table} t ON a.id_notificacao = t.id_notificacao
        WHERE change_kind IN ('{kind}', 'delete')
        WINDOW w AS (PARTITION BY a.id_notificacao ORDER BY change_id))
    """


CHANGE_AUDIT_LOG = f"""
WITH applied AS (SELECT * FROM ({APPLICABLE_CHANGES}) WHERE NOT refused)
SELECT change_id, 'tb_notificacao' AS nome_tabela,
    coalesce(id_paciente, n.id_notificacao) AS id_registro, 'D' AS tipo_operacao,
    to_json(n)::VARCHAR AS dados_antigos, NULL::VARCHAR AS dados_novos,
    NULL::INTEGER AS columns_changed, usuario_db, changed_at AS dt_auditoria
FROM applied a JOIN notifications n ON a.id_notificacao = n.id_notificacao
WHERE change_kind = 'delete'
UNION ALL
{_change_audit_sql(CLINICAL.name, "clinical_data", CLINICAL.columns, "clinical", _CLINICAL_FIELDS)}
UNION ALL
{_change_audit_sql(GEOGRAPHY.name, "case_geography", GEOGRAPHY.columns, "places", _MUNICIPALITY_FIELDS)}
"""
