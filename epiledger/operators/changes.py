"""Batch processing of a change feed of updates and deletes to stored cases.

Changes take effect in ``change_id`` order but need no sequential replay. An update overwrites all
updatable fields of its kind, so its validity doesn't depend on earlier updates, and the last valid
one wins. Any change after a case's first delete is a no-op.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, lit, max_by, struct, when

from epiledger.operators import audit
from epiledger.operators.joins import (
    join_lookup,
    flag_unknown_codes,
    build_join_prefilter,
)
from epiledger.operators.numbering import assign_row_numbers
from epiledger.operators.rules import build_clinical_rules, with_findings
from epiledger.schema import CLINICAL, GEOGRAPHY, NOTIFICATIONS, Table
from epiledger.sources.scratch import materialize
from epiledger.sources.store import DELETED
from epiledger.sources.tables import CaseTables, empty_table

CLINICAL_KIND = "clinical"
PLACES_KIND = "places"
DELETE_KIND = "delete"
APPLIED = "applied"
REFUSED = "refused"
IDLE = "idle"
SUPERSEDED = "superseded"

# The target table of each change kind, and the fields that each kind of update overwrites.
TARGET_TABLES = {
    DELETE_KIND: NOTIFICATIONS,
    CLINICAL_KIND: CLINICAL,
    PLACES_KIND: GEOGRAPHY,
}
UPDATABLE_FIELDS = {
    CLINICAL_KIND: (
        "dt_encerramento",
        "dt_obito",
        "classi_fin",
        "criterio",
        "evolucao",
    ),
    PLACES_KIND: ("id_municipio_not", "id_municipio_resi", "id_municipio_inf"),
}

# High-water marks per case: the highest change_id applied for each kind of update.
LAST_APPLIED = Table(
    "last_applied", "id_notificacao bigint, clinical bigint, places bigint"
)

CASE_ID_COLUMN = "id_notificacao"


def _is_change_kind(kind: str) -> Column:
    return col("change_kind") == kind


def _stored_row(kind: str) -> Column:
    return col(TARGET_TABLES[kind].name)


def _updated_row(kind: str) -> Column:
    """Return the stored row with its updatable fields overwritten by the change."""
    table = TARGET_TABLES[kind]
    fields = UPDATABLE_FIELDS[kind]
    return struct(
        *(name if name in fields else f"{table.name}.{name}" for name in table.columns)
    )


def _get_target_rows(
    changes: DataFrame, tables: CaseTables, last_applied: DataFrame
) -> DataFrame:
    """Return one row per case in the feed, with its first delete id and stored rows as structs."""
    first_delete = F.min(when(_is_change_kind(DELETE_KIND), col("change_id")))
    targets = materialize(
        changes.groupBy(CASE_ID_COLUMN).agg(first_delete.alias("first_delete"))
    )
    prefilter = build_join_prefilter(targets, CASE_ID_COLUMN)
    stored = {table: tables.read(table) for table in TARGET_TABLES.values()}
    for table, df in (*stored.items(), (LAST_APPLIED, last_applied)):
        row_struct = struct(*table.columns).alias(table.name)
        targets = targets.join(
            prefilter(df).select(CASE_ID_COLUMN, row_struct), CASE_ID_COLUMN, "left"
        )
    return materialize(targets)


def _with_verdict(joined: DataFrame) -> DataFrame:
    """Add ``verdict``, ``reason`` and ``warning`` to changes joined to ``_get_target_rows``."""
    change_id = col("change_id")
    has_row = coalesce(
        *(
            when(_is_change_kind(kind), _stored_row(kind).isNotNull())
            for kind in TARGET_TABLES
        )
    )
    is_after_delete = _stored_row(DELETE_KIND).isNotNull() & (
        change_id > col("first_delete")
    )
    last_applied_id = coalesce(
        *(
            when(_is_change_kind(kind), col(f"{LAST_APPLIED.name}.{kind}"))
            for kind in UPDATABLE_FIELDS
        )
    )
    reason = when(_is_change_kind(CLINICAL_KIND), col("broken_rules")).when(
        _is_change_kind(PLACES_KIND) & col("unknown_place"), "unknown_municipality"
    )
    verdict = (
        when(~has_row.eqNullSafe(True) | is_after_delete, IDLE)
        .when(col("reason").isNotNull(), REFUSED)
        .when(change_id <= last_applied_id, SUPERSEDED)
        .otherwise(APPLIED)
    )
    return (
        with_findings(
            joined, build_clinical_rules(_updated_row(CLINICAL_KIND).getField)
        )
        .withColumns(
            {
                "reason": reason,
                "warning": when(_is_change_kind(CLINICAL_KIND), col("warnings")),
            }
        )
        .withColumn("verdict", verdict)
        .drop("unknown_place", "first_delete", "broken_rules", "warnings")
    )


def validate_changes(
    changes: DataFrame, tables: CaseTables, last_applied: DataFrame | None = None
) -> tuple[DataFrame, int]:
    """Return the deduplicated changes with a ``verdict``, and the applied count.

    A change is 'idle' if its kind is unknown or its row is missing or already deleted; 'refused',
    with a ``reason``, if it violates a clinical rule or references an unknown municipality; and
    'superseded' if ``last_applied`` shows that it, or a later update of its kind, was already
    applied. The rest are 'applied', possibly with a ``warning``, and numbered by ``step`` in case,
    kind and ``change_id`` order.
    """
    if last_applied is None:
        last_applied = empty_table(changes.sparkSession, LAST_APPLIED)
    flagged = flag_unknown_codes(
        changes.dropDuplicates(["change_id"]),
        UPDATABLE_FIELDS[PLACES_KIND],
        tables.municipalities.select("id_municipio"),
        "unknown_place",
        spread_by="change_id",
    )
    targets = _get_target_rows(changes, tables, last_applied)
    joined = join_lookup(
        flagged, targets, CASE_ID_COLUMN, spread_by="change_id", sizes_from=changes
    )
    sort_keys = [CASE_ID_COLUMN, "change_kind", "change_id"]
    return assign_row_numbers(
        _with_verdict(joined), sort_keys, "step", where=col("verdict") == APPLIED
    )


def _filter_applied(validated: DataFrame) -> DataFrame:
    return validated.filter(col("verdict") == APPLIED)


def build_delete_edits(validated: DataFrame) -> DataFrame:
    """Build tombstones that remove deleted cases from any table keyed by notification."""
    return (
        _filter_applied(validated)
        .filter(_is_change_kind(DELETE_KIND))
        .select(CASE_ID_COLUMN, lit(True).alias(DELETED))
    )


def build_update_edits(validated: DataFrame, kind: str) -> DataFrame:
    """Build the edits to the target table of ``kind``: each case's latest row or a tombstone."""
    edit = _updated_row(kind).withField(DELETED, _is_change_kind(DELETE_KIND))
    return (
        _filter_applied(validated)
        .filter(
            (_is_change_kind(kind) | _is_change_kind(DELETE_KIND))
            & _stored_row(kind).isNotNull()
        )
        .groupBy(CASE_ID_COLUMN)
        .agg(max_by(edit, "change_id").alias("last"))
        .select("last.*")
    )


def get_last_applied_updates(validated: DataFrame) -> DataFrame:
    """Return the new ``LAST_APPLIED`` rows for cases with applied changes."""

    def latest_change_id(kind):
        previous_id = col(f"{LAST_APPLIED.name}.{kind}")
        return F.max(
            when(_is_change_kind(kind), col("change_id")).otherwise(previous_id)
        ).alias(kind)

    return (
        _filter_applied(validated)
        .groupBy(CASE_ID_COLUMN)
        .agg(*map(latest_change_id, UPDATABLE_FIELDS))
    )


def count_verdicts(validated: DataFrame) -> DataFrame:
    """Count the applied and refused changes per case."""
    return validated.groupBy(CASE_ID_COLUMN).agg(
        count_if(col("verdict") == APPLIED).alias("changes_applied"),
        count_if(col("verdict") == REFUSED).alias("changes_refused"),
    )


def audit_entries(validated: DataFrame, first_id: int = 1) -> DataFrame:
    """Build one audit entry per applied change and affected row. Each change reserves three ids.

    An update's before image is the result of the row's previous step, or the stored row if there
    is none. A self-join on ``step`` avoids a window, which would put a frequently updated case in
    one task.
    """
    applied = _filter_applied(validated)
    previous = applied.select(
        (col("step") + 1).alias("step"),
        CASE_ID_COLUMN,
        "change_kind",
        *(
            when(_is_change_kind(kind), _updated_row(kind)).alias(f"old_{kind}")
            for kind in UPDATABLE_FIELDS
        ),
    )
    with_previous = applied.join(
        previous, ["step", CASE_ID_COLUMN, "change_kind"], "left"
    )

    def build_entries(df, id_offset, columns):
        audit_id = (col("step") - 1) * len(TARGET_TABLES) + (first_id + id_offset)
        timestamp = col("changed_at").alias("dt_auditoria")
        return df.select(
            audit_id.alias("id_auditoria"),
            *columns,
            "change_id",
            "usuario_db",
            timestamp,
        )

    entries = []
    for id_offset, (kind, table) in enumerate(TARGET_TABLES.items()):
        deletes = applied.filter(
            _is_change_kind(DELETE_KIND) & _stored_row(kind).isNotNull()
        )
        old = _stored_row(kind)
        if kind in UPDATABLE_FIELDS:
            old = coalesce(f"old_{kind}", old)
            new = _updated_row(kind)
            entries.append(
                build_entries(
                    with_previous.filter(_is_change_kind(kind)),
                    id_offset,
                    audit.entry(table, old, new),
                )
            )
            latest_row = max_by(new, "change_id").alias(f"old_{kind}")
            deletes = deletes.join(
                applied.filter(_is_change_kind(kind))
                .groupBy(CASE_ID_COLUMN)
                .agg(latest_row),
                CASE_ID_COLUMN,
                "left",
            )
        entries.append(build_entries(deletes, id_offset, audit.entry(table, old)))
    return reduce(DataFrame.unionByName, entries)


def select_updatable_fields(tables: CaseTables) -> DataFrame:
    """Return every notification with the current values of its updatable fields."""
    cases = tables.notifications.select(CASE_ID_COLUMN)
    for kind, fields in UPDATABLE_FIELDS.items():
        cases = cases.join(
            tables.read(TARGET_TABLES[kind]).select(CASE_ID_COLUMN, *fields),
            CASE_ID_COLUMN,
            "left",
        )
    return cases
