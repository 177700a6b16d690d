"""DuckDB SQL for the record streams' expected output after processing all ``raw_notifications``."""

from epiledger.queries import cleaning_sql, seasons_sql
from epiledger.schema import FORM_KEY

_FIELDS = cleaning_sql.expand_template("@")
_KEYED = f"SELECT *, [{', '.join(FORM_KEY)}] AS spelt FROM ({cleaning_sql.NULL_NORMALIZED_RECORDS})"

ACCEPTED_RECORDS = f"""
SELECT row_idx, {_FIELDS}, {cleaning_sql.decode_load_age("nu_idade_n")} AS idade_anos
FROM ({cleaning_sql.select_typed_fields(cleaning_sql.REPAIRED_RAW_RECORDS)})
    ANTI JOIN ({cleaning_sql.BLOCKED_RECORDS}) USING (row_idx)
"""

QUARANTINED_RECORDS = f"""
SELECT row_idx, broken_rules, {_FIELDS}
FROM raw_notifications JOIN ({cleaning_sql.BLOCKED_RECORDS}) USING (row_idx)
"""

BEST_RECORDS = f"""
SELECT * FROM ({cleaning_sql.DEDUPLICATE_NOTIFICATIONS}) JOIN raw_notifications USING (row_idx)
"""

WEEKLY_STATE_CASES = f"""
SELECT states.sg_uf, {seasons_sql.ONSET_WEEK}, count(*) AS reports,
    count(DISTINCT spelt) AS total_casos
FROM ({cleaning_sql.select_typed_fields(_KEYED)}) JOIN municipalities ON id_municipio = id_mn_resi
    JOIN states USING (id_uf)
WHERE {seasons_sql.IN_STUDY_PERIOD} GROUP BY ALL
"""
