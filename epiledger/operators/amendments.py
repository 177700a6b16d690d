"""Batch processing of amendments to stored patients and notifications.

An amendment references a notification and overwrites a fixed set of fields, nulls included. Its
validity therefore doesn't depend on earlier amendments, and the last valid one for each row wins.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, length, lit, max_by, struct, when

from epiledger.functions.ages import decode_age_for_insert
from epiledger.operators import audit
from epiledger.operators.changes import APPLIED, CASE_ID_COLUMN, IDLE, REFUSED
from epiledger.operators.joins import (
    join_lookup,
    flag_unknown_codes,
    build_join_prefilter,
)
from epiledger.operators.numbering import assign_row_numbers
from epiledger.schema import MAX_LENGTHS, NOTIFICATIONS, PATIENTS, Table
from epiledger.sources.scratch import materialize
from epiledger.sources.tables import CaseTables

AMENDED_FIELDS = {
    PATIENTS: ("cs_sexo", "nu_idade_n", "cs_gestant", "cs_raca", "cs_escolaridade"),
    NOTIFICATIONS: ("id_agravo", "dt_notificacao", "nu_ano"),
}
METADATA_SCHEMA = (
    "change_id bigint, changed_at timestamp, usuario_db string, id_notificacao bigint"
)


def feed_schema(table: Table) -> Table:
    """Return the required schema of an amendment feed for ``table``."""
    fields = ", ".join(f"{name} {table.types[name]}" for name in AMENDED_FIELDS[table])
    return Table(f"{table.title}_amendments", f"{METADATA_SCHEMA}, {fields}")


def _lookup_stored_rows(feed: DataFrame, tables: CaseTables, table: Table) -> DataFrame:
    """Look up the target row for each notification in the feed, as the struct ``stored``."""
    case_ids = materialize(feed.select(CASE_ID_COLUMN).distinct())
    rows = build_join_prefilter(case_ids, CASE_ID_COLUMN)(tables.notifications).join(
        case_ids, CASE_ID_COLUMN, "left_semi"
    )
    if table == PATIENTS:
        patient_keys = materialize(rows.select(CASE_ID_COLUMN, "id_paciente"))
        patients = build_join_prefilter(patient_keys, "id_paciente")(tables.patients)
        rows = join_lookup(
            patient_keys, patients, "id_paciente", "inner", spread_by=CASE_ID_COLUMN
        )
    return materialize(
        rows.select(CASE_ID_COLUMN, struct(*table.columns).alias("stored"))
    )


def _with_rejection_reason(
    feed: DataFrame, tables: CaseTables, table: Table
) -> DataFrame:
    """Add ``reason``: the constraint that the new values violate, or null if they are valid."""
    if table == PATIENTS:
        length_errors = (
            when(length(name) > MAX_LENGTHS[name], f"{name}_too_long")
            for name in ("cs_sexo", "nu_idade_n")
        )
        return feed.withColumn("reason", coalesce(*length_errors))
    diseases = tables.diseases.select("id_cid")
    flagged = flag_unknown_codes(
        feed, ["id_agravo"], diseases, "reason", spread_by="change_id"
    )
    return flagged.withColumn("reason", when(col("reason"), "unknown_disease"))


def _amended_row(table: Table) -> Column:
    values = {name: col(name) for name in AMENDED_FIELDS[table]}
    values["idade_anos"] = decode_age_for_insert(col("nu_idade_n"))
    stored = col("stored")
    return struct(
        *(values.get(name, stored[name]).alias(name) for name in table.columns)
    )


def validate_amendments(
    feed: DataFrame, tables: CaseTables, table: Table
) -> tuple[DataFrame, int]:
    """Return the deduplicated amendments to ``table`` with a ``status``, and the applied count.

    The status is 'idle' if the target row doesn't exist, 'refused' with a ``reason`` if the values
    violate a constraint, and otherwise 'applied' with the new row in ``amended``. ``step`` numbers
    the applied amendments in ``row_key`` and ``change_id`` order.
    """
    checked = _with_rejection_reason(feed.dropDuplicates(["change_id"]), tables, table)
    stored = _lookup_stored_rows(feed, tables, table)
    joined = join_lookup(
        checked, stored, CASE_ID_COLUMN, spread_by="change_id", sizes_from=feed
    )
    is_unmatched = col("stored").isNull()
    reason = col("reason")
    validated = joined.withColumns(
        {
            "status": when(is_unmatched, IDLE)
            .when(reason.isNotNull(), REFUSED)
            .otherwise(APPLIED),
            "reason": when(~is_unmatched, reason),
            "nome_tabela": lit(table.name),
            "row_key": col("stored")[table.key[0]],
            "amended": _amended_row(table),
        }
    )
    return assign_row_numbers(
        validated, ["row_key", "change_id"], "step", where=col("status") == APPLIED
    )


def get_latest_rows(validated: DataFrame) -> DataFrame:
    """Return the latest applied version of each amended row."""
    by_row = validated.filter(col("status") == APPLIED).groupBy("row_key")
    return by_row.agg(max_by("amended", "change_id").alias("last")).select("last.*")


def build_audit_entries(validated: DataFrame, table: Table, first_id: int) -> DataFrame:
    """Build one update audit entry per applied amendment.

    The before image is the result of the row's previous step, or the stored row if there is none.
    A self-join on ``step`` avoids a window, which would put a frequently amended row in one task.
    """
    applied = validated.filter(col("status") == APPLIED)
    previous = applied.select(
        (col("step") + 1).alias("step"), "row_key", col("amended").alias("previous")
    )
    return applied.join(previous, ["step", "row_key"], "left").select(
        (col("step") - 1 + first_id).alias("id_auditoria"),
        *audit.entry(table, coalesce("previous", "stored"), col("amended")),
        "change_id",
        "usuario_db",
        col("changed_at").alias("dt_auditoria"),
    )
