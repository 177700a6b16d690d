"""Reference implementations of inserts and changes, applied row by row to Python dictionaries."""

from epiledger import schema
from epiledger.schema import CASE_KEY, CLINICAL, GEOGRAPHY, NOTIFICATIONS, PATIENTS

CLINICAL_FIELDS = ("dt_encerramento", "dt_obito", "classi_fin", "criterio", "evolucao")
MUNICIPALITY_FIELDS = ("id_municipio_not", "id_municipio_resi", "id_municipio_inf")


def index_by_key(table, rows):
    """Return a table's rows as dictionaries, indexed and sorted by primary key."""
    full_rows = ({name: row.get(name) for name in table.columns} for row in rows)
    return dict(sorted({row[table.key[0]]: row for row in full_rows}.items()))


def _find_failed_check(submission, tables):
    disease_ids = {None, *index_by_key(schema.DISEASES, tables[schema.DISEASES])}
    municipality_ids = {
        None,
        *index_by_key(schema.MUNICIPALITIES, tables[schema.MUNICIPALITIES]),
    }
    if submission["classi_fin"] not in (None, 0, 1, 2, 8):
        return "classi_fin"
    if len(submission["cs_sexo"] or "") > 1 or len(submission["nu_idade_n"] or "") > 10:
        return "too_long"
    if submission["id_agravo"] not in disease_ids:
        return "disease"
    if submission["evolucao"] not in (None, 0, 1, 9):
        return "evolucao"
    if {
        submission["id_municipio_resi"],
        submission["id_municipio_not"],
    } - municipality_ids:
        return "municipality"
    return None


def reference_insert_submissions(tables, batches):
    """Return each submission's status and reason, processing each batch in submission order."""
    patients, clinical, geography = (
        index_by_key(t, tables[t]) for t in (PATIENTS, CLINICAL, GEOGRAPHY)
    )
    existing_keys = set()
    for row_id, row in index_by_key(NOTIFICATIONS, tables[NOTIFICATIONS]).items():
        if (
            row["id_paciente"] in patients
            and row_id in clinical
            and row_id in geography
        ):
            case = (
                row
                | patients[row["id_paciente"]]
                | clinical[row_id]
                | geography[row_id]
            )
            existing_keys.add(tuple(case[name] for name in CASE_KEY))

    results = {}
    for batch in batches:
        for row_id, submission in index_by_key(schema.SUBMISSIONS, batch).items():
            key = tuple(submission[name] for name in CASE_KEY)
            if row_id in results:
                continue
            if key in existing_keys and submission["id_agravo"] is not None:
                results[row_id] = ("duplicate", None)
            elif reason := _find_failed_check(submission, tables):
                results[row_id] = ("rejected", reason)
            else:
                results[row_id] = ("inserted", None)
                existing_keys.add(key)
    return results


def _is_consistent(row):
    death_date = row["dt_obito"]
    onset_date = row["dt_sin_pri"]
    return (
        row["classi_fin"] in (None, 0, 1, 2, 8)
        and row["criterio"] in (None, 0, 1, 2)
        and row["evolucao"] in ((None, 0, 2, 3, 9) if death_date else (None, 0, 1, 9))
        and not (death_date and onset_date and death_date < onset_date)
    )


def reference_apply_changes(tables):
    """Return the updated tables, before/after images of changed rows, and rejected change ids."""
    stored = {
        table: index_by_key(table, tables[table])
        for table in (NOTIFICATIONS, CLINICAL, GEOGRAPHY)
    }
    municipality_ids = {
        None,
        *index_by_key(schema.MUNICIPALITIES, tables[schema.MUNICIPALITIES]),
    }
    update_rules = {
        "clinical": (CLINICAL, CLINICAL_FIELDS, _is_consistent),
        "places": (
            GEOGRAPHY,
            MUNICIPALITY_FIELDS,
            lambda row: {row[f] for f in MUNICIPALITY_FIELDS} <= municipality_ids,
        ),
    }
    audit_trail, rejected_ids = {}, set()
    for change_id, change in index_by_key(
        schema.CASE_CHANGES, tables[schema.CASE_CHANGES]
    ).items():
        case_id = change["id_notificacao"]
        kind = change["change_kind"]
        if kind == "delete" and case_id in stored[NOTIFICATIONS]:
            for table, rows in stored.items():
                if case_id in rows:
                    audit_trail[change_id, table.name] = (rows.pop(case_id), None)
        elif kind in update_rules:
            table, fields, is_valid = update_rules[kind]
            if old := stored[table].get(case_id):
                new = old | {name: change[name] for name in fields}
                if is_valid(new):
                    stored[table][case_id], audit_trail[change_id, table.name] = new, (
                        old,
                        new,
                    )
                else:
                    rejected_ids.add(change_id)
    return stored, audit_trail, rejected_ids
