"""DuckDB SQL equivalents of the cleaning queries, over views named after the Parquet tables."""

from epiledger.schema import FORM, FORM_KEY, REQUIRED_FIELDS

_MISSING_TOKENS = """('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', '-NaN', '-nan', 'None', '<NA>',
    '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN')"""
_WHITESPACE_PATTERN = r"[\t-\r\x{85}\p{Z}]"
_KEY_COLUMNS = ", ".join(FORM_KEY)


def expand_template(
    template: str, columns=tuple(FORM.columns), separator: str = ", "
) -> str:
    """Render the template for each column, replacing ``@`` with its name, and join the results."""
    return separator.join(template.replace("@", name) for name in columns)


def null_if_missing(value: str) -> str:
    return f"CASE WHEN {value} NOT IN {_MISSING_TOKENS} THEN {value} END"


def text(value: str) -> str:
    return f"nullif(regexp_replace({value}, '^{_WHITESPACE_PATTERN}+|{_WHITESPACE_PATTERN}+$', '', 'g'), '')"


def parse_number(value: str) -> str:
    decimal_pattern = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
    return f"TRY_CAST(regexp_extract({text(value)}, '{decimal_pattern}') AS DOUBLE)"


def parse_integer(value: str) -> str:
    return f"TRY_CAST(trunc({parse_number(value)}) AS INTEGER)"


def parse_date(value: str) -> str:
    date_pattern = r"^(\d{4}-\d\d-\d\d|\d{8}|\d\d/\d\d/\d{4})$"
    parsed = (
        f"try_strptime(regexp_extract({text(value)}, '{date_pattern}'), "
        "['%Y-%m-%d', '%Y%m%d', '%d/%m/%Y'])::DATE"
    )
    return f"CASE WHEN year({parsed}) BETWEEN 1678 AND 2261 THEN {parsed} END"


def decode_load_age(code: str) -> str:
    digits = f"printf('%04d', {parse_integer(code)})"
    quantity = f"TRY_CAST(substr({digits}, 2) AS INTEGER)"
    return f"""CASE WHEN left({digits}, 1) IN ('1', '2', '3') THEN 0
        WHEN left({digits}, 1) = '4' AND {quantity} <= 120 THEN {quantity} END"""


def decode_insert_age(code: str) -> str:
    return f"""CASE WHEN length({code}) >= 4
            AND regexp_full_match(substr({code}, 2, 3), ' *[+-]?[0-9]+ *')
        THEN CASE WHEN left({code}, 1) IN ('1', '2', '3') THEN 0
                  WHEN left({code}, 1) = '4' THEN TRY_CAST(substr({code}, 2, 3) AS INTEGER) END
        END"""


def select_typed_fields(subquery: str) -> str:
    """Build a query that casts the form fields of a subquery whose missing tokens are already null."""
    parsers = {"string": text, "int": parse_integer, "date": parse_date}
    fields = ", ".join(
        f"{parsers[dtype](name)} AS {name}" for name, dtype in FORM.types.items()
    )
    return f"SELECT * REPLACE ({fields}) FROM ({subquery})"


NULL_NORMALIZED_RECORDS = f"SELECT row_idx, {expand_template(null_if_missing('@') + ' AS @')} FROM raw_notifications"

TYPED_NOTIFICATIONS = select_typed_fields(NULL_NORMALIZED_RECORDS)

DECODE_AGES = f"""
SELECT *, load_age IS DISTINCT FROM insert_age AS ages_differ
FROM (SELECT row_idx, {decode_load_age("nu_idade_n")} AS load_age, {decode_insert_age("nu_idade_n")} AS insert_age
      FROM raw_notifications)
"""

LABEL_NOTIFICATIONS = f"""
SELECT row_idx,
    CASE cs_raca WHEN 1 THEN 'Branca' WHEN 2 THEN 'Preta' WHEN 3 THEN 'Amarela' WHEN 4 THEN 'Parda'
        WHEN 5 THEN 'Indígena' ELSE 'Não Informado' END AS raca,
    CASE cs_sexo WHEN 'M' THEN 'Masculino' WHEN 'F' THEN 'Feminino'
        ELSE 'Não Informado' END AS sexo,
    CASE WHEN cs_gestant BETWEEN 1 AND 3 THEN cs_gestant || 'º trim'
        WHEN cs_gestant = 4 THEN 'Ignorada' WHEN cs_gestant = 5 THEN 'Não'
        WHEN cs_gestant = 6 THEN 'Não se aplica' ELSE 'Não Informado' END AS gestacao,
    CASE evolucao WHEN 0 THEN 'Em investigação' WHEN 1 THEN 'Cura' WHEN 2 THEN 'Óbito pelo agravo'
        WHEN 3 THEN 'Óbito outra causa' ELSE 'Não Informado' END AS desfecho,
    CASE classi_fin WHEN 0 THEN 'Descartado' WHEN 1 THEN 'Confirmado' WHEN 2 THEN 'Em investigação'
        WHEN 8 THEN 'Inconclusivo' ELSE 'Não Informado' END AS classificacao,
    coalesce(states.sg_uf, sg_uf_not::VARCHAR) AS uf_sigla,
    date_trunc('month', dt_sin_pri)::DATE AS onset_month,
    (dt_notific - dt_sin_pri)::INTEGER AS latency_days
FROM ({TYPED_NOTIFICATIONS}) LEFT JOIN states ON id_uf = sg_uf_not
"""

REPAIRED_RAW_RECORDS = f"""
SELECT * REPLACE (
    CASE WHEN death_without_date OR cure_with_death THEN '9' ELSE evolucao END AS evolucao,
    CASE WHEN NOT death_before_onset THEN dt_obito END AS dt_obito)
FROM (
    SELECT *,
        ({parse_number("evolucao")} IN (2, 3) AND {parse_date("dt_obito")} IS NULL) IS TRUE
            AS death_without_date,
        ({parse_number("evolucao")} = 1 AND {parse_date("dt_obito")} IS NOT NULL) IS TRUE AS cure_with_death,
        ({parse_date("dt_obito")} < {parse_date("dt_sin_pri")}) IS TRUE AS death_before_onset
    FROM ({NULL_NORMALIZED_RECORDS}))
"""

REPAIR_CLINICAL_CONTRADICTIONS = f"""
SELECT row_idx, evolucao, dt_obito, death_without_date, cure_with_death, death_before_onset,
    CASE WHEN evolucao IN (2, 3) AND dt_obito IS NULL THEN 9 ELSE evolucao END AS evolucao_strict
FROM ({select_typed_fields(REPAIRED_RAW_RECORDS)})
"""

CLINICAL_REPAIR_COUNTS = f"""
SELECT count(*) AS total_rows,
    count(*) FILTER (death_without_date) AS obito_sem_data,
    count(*) FILTER (cure_with_death) AS cura_com_obito,
    count(*) FILTER (death_before_onset) AS obito_antes_sintoma,
    count(*) FILTER (death_without_date OR cure_with_death OR death_before_onset) AS rows_repaired,
    count(*) FILTER (evolucao IN (2, 3) AND dt_obito IS NULL) AS deaths_left_undated
FROM ({REPAIR_CLINICAL_CONTRADICTIONS})
"""

LOAD_RULE_VIOLATIONS = f"""
SELECT row_idx, rule_name,
    if(rule_name = 'closure_before_investigation', 'warning', 'blocking') AS severity
FROM (
    SELECT row_idx, unnest([
        CASE WHEN classi_fin NOT IN (0, 1, 2, 8) THEN 'classi_fin_domain' END,
        CASE WHEN criterio NOT IN (0, 1, 2) THEN 'criterio_domain' END,
        CASE WHEN evolucao NOT IN (0, 1, 2, 3, 9) THEN 'evolucao_domain' END,
        CASE WHEN evolucao IN (2, 3) AND dt_obito IS NULL THEN 'death_without_date' END,
        CASE WHEN evolucao = 1 AND dt_obito IS NOT NULL THEN 'cure_with_death' END,
        CASE WHEN dt_encerra < dt_invest THEN 'closure_before_investigation' END,
        CASE WHEN length(cs_sexo) > 1 THEN 'cs_sexo_too_long' END,
        CASE WHEN length(cs_suspeit) > 1 THEN 'cs_suspeit_too_long' END,
        CASE WHEN length(id_agravo) > 10 THEN 'id_agravo_too_long' END,
        CASE WHEN length(nu_idade_n) > 10 THEN 'nu_idade_n_too_long' END,
        CASE WHEN length(id_ocupa_n) > 10 THEN 'id_ocupa_n_too_long' END,
        CASE WHEN length(id_unidade) > 20 THEN 'id_unidade_too_long' END,
        CASE WHEN length(tp_sistema) > 20 THEN 'tp_sistema_too_long' END,
        CASE WHEN length(arquivo_origem) > 50 THEN 'arquivo_origem_too_long' END]) AS rule_name
    FROM ({select_typed_fields(REPAIRED_RAW_RECORDS)}))
WHERE rule_name IS NOT NULL
"""

BLOCKED_RECORDS = f"""
SELECT row_idx, string_agg(rule_name, ',' ORDER BY rule_name) AS broken_rules
FROM ({LOAD_RULE_VIOLATIONS}) WHERE severity = 'blocking' GROUP BY row_idx
"""

RANKED_RAW_RECORDS = f"""
SELECT *, count(*) OVER (PARTITION BY {_KEY_COLUMNS}) AS group_size,
    first_value(row_idx) OVER (PARTITION BY {_KEY_COLUMNS}
        ORDER BY flagged, completeness DESC, typed_on NULLS LAST, row_idx) AS kept_row_idx
FROM (
    SELECT *, ({parse_number("nduplic_n")} > 1) IS TRUE AS flagged, {parse_date("dt_digita")} AS typed_on,
        {expand_template("(@ IS NOT NULL)::INTEGER", separator=" + ")} AS completeness
    FROM ({REPAIRED_RAW_RECORDS}))
"""

DEDUPLICATED_RECORDS = select_typed_fields(
    f"SELECT * FROM ({RANKED_RAW_RECORDS}) WHERE row_idx = kept_row_idx"
)

DEDUPLICATE_NOTIFICATIONS = f"""
SELECT row_idx, flagged, completeness, group_size FROM ({RANKED_RAW_RECORDS}) WHERE row_idx = kept_row_idx
"""

REMOVED_DUPLICATES_REPORT = f"""
SELECT concat_ws('|', {expand_template("coalesce(@, '∅')", FORM_KEY)}) AS chave_grupo, row_idx, kept_row_idx,
    {expand_template("@")}
FROM ({RANKED_RAW_RECORDS}) WHERE row_idx <> kept_row_idx
"""

DUPLICATE_TOTALS = f"""
SELECT rows_before, rows_before - rows_after AS duplicates_removed, rows_after,
    100 * duplicates_removed / nullif(rows_before, 0) AS duplicate_pct
FROM (SELECT count(*) AS rows_before, count(DISTINCT [{_KEY_COLUMNS}]) AS rows_after
      FROM ({NULL_NORMALIZED_RECORDS}))
"""

DISTINCT_KEYS_PER_YEAR = f"""
SELECT {parse_integer("nu_ano")} AS nu_ano, count(*) AS total_rows,
    count(DISTINCT [{_KEY_COLUMNS}]) AS distinct_keys
FROM ({NULL_NORMALIZED_RECORDS}) GROUP BY 1
"""

DUPLICATES_MISSED_BY_LOAD = f"""
SELECT {_KEY_COLUMNS}, count(*) AS qtd_registros, list(row_idx ORDER BY row_idx) AS row_idxs
FROM ({DEDUPLICATED_RECORDS}) GROUP BY ALL HAVING count(*) > 1
"""

_CSV_FIELD_PATTERN = '(?:"(?:[^"]|"")*"(?:[^",][^,]*)?|[^",][^,]*|)'
_CSV_VALUE = null_if_missing("fields[list_position(names, upper('@'))]")

CSV_EXPORT_READ = f"""
WITH split AS (
    SELECT file_name, line_no, line_text,
        CASE WHEN regexp_full_match(line_text || ',', '({_CSV_FIELD_PATTERN},)*') THEN list_transform(
            regexp_extract_all(line_text || ',', '({_CSV_FIELD_PATTERN}),', 1),
            lambda field: CASE WHEN field LIKE '"%'
                THEN replace(regexp_extract(field, '^"((?:[^"]|"")*)"', 1), '""', '"')
                    || regexp_replace(field, '^"((?:[^"]|"")*)"', '')
                ELSE field END) END AS fields
    FROM export_lines
), assessed AS (
    SELECT line.*,
        list_transform(header.fields, lambda n: if(n = 'arquivo_origem', upper(n), n)) AS names,
        CASE WHEN list_has_all(header.fields, [{expand_template("upper('@')", REQUIRED_FIELDS)}]) IS NOT TRUE
                THEN 'missing_column'
             WHEN line.fields IS NULL OR len(line.fields) > len(header.fields) THEN 'malformed'
             ELSE 'ok' END AS status
    FROM split line
        LEFT JOIN split header ON header.file_name = line.file_name AND header.line_no = 1
    WHERE line.line_no > 1 AND replace(line.line_text, ' ', '') <> ''
)
SELECT file_name, line_no, status,
    CASE WHEN status = 'ok'
        THEN row_number() OVER (PARTITION BY status ORDER BY file_name, line_no) - 1 END AS row_idx,
    {expand_template(f"CASE WHEN status = 'ok' THEN {_CSV_VALUE} END AS @")}
FROM assessed
"""
