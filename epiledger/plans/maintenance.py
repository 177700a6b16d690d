"""Audited inserts, updates and deletes on a loaded store."""

import logging
from collections.abc import Mapping
from functools import partial, reduce
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, when, xxhash64

from epiledger.functions.ages import decode_age_for_insert
from epiledger.operators import amendments, audit, changes, duplicates
from epiledger.operators.cases import join_complete_cases
from epiledger.operators.joins import build_join_prefilter
from epiledger.operators.numbering import assign_row_numbers
from epiledger.operators.sieve import BloomFilter
from epiledger.operators.submissions import DUPLICATE, INSERTED, validate_submissions
from epiledger.plans import new_cases
from epiledger.schema import (
    AUDIT,
    AUDITED_TABLES,
    CASE_CHANGES,
    CASE_KEY,
    CLINICAL,
    GEOGRAPHY,
    NOTIFICATIONS,
    SUBMISSIONS,
    TRACEABILITY,
    Table,
)
from epiledger.session import run_concurrently, limit_task_size
from epiledger.sources.store import DELETED, Store

log = logging.getLogger(__name__)

INDIVIDUAL_NOTIFICATION = 2
DUPLICATE_ID = -1

# The outcome of every submission, and the changes that were rejected or raised a warning.
SUBMISSION_VERDICTS = Table(
    "submission_verdicts",
    f"{SUBMISSIONS.ddl}, status string, reason string, id_notificacao bigint, idade_anos int",
)
CHANGE_FINDINGS = Table(
    "change_findings",
    f"{CASE_CHANGES.ddl}, verdict string, reason string, warning string",
)

# The outcome of every patient or notification amendment.
AMENDMENT_VERDICTS = Table(
    "amendment_verdicts",
    f"nome_tabela string, {amendments.METADATA_SCHEMA}, status string, reason string",
    key_size=2,
)

_KEY_FIELDS = ", ".join(f"{name} {SUBMISSIONS.types[name]}" for name in CASE_KEY)

# Index of the keys of all complete cases, bucketed by hash for point lookups.
CASE_KEYS = Table(
    "case_keys",
    f"key_digest bigint, {_KEY_FIELDS}",
    key_size=1 + len(CASE_KEY),
    bucketed=True,
)

# Cases deleted as duplicates, each with the id of the surviving case.
DELETED_DUPLICATES = Table(
    "deleted_duplicates",
    f"id_notificacao bigint, kept_id bigint, completeness int, {_KEY_FIELDS}",
)


def _with_key_digest(cases: DataFrame) -> DataFrame:
    return cases.withColumn("key_digest", xxhash64(*CASE_KEY))


def _filter_unprocessed(feed: DataFrame, verdicts: DataFrame, key: str) -> DataFrame:
    """Return the feed rows that have no recorded verdict."""
    return feed.join(
        build_join_prefilter(feed, key)(verdicts.select(key)), key, "left_anti"
    )


def _is_key_index_current(store: Store) -> bool:
    return store.changed_in(CASE_KEYS) >= max(1, *map(store.changed_in, AUDITED_TABLES))


def index_case_keys(store: Store) -> None:
    """Build the case key index so that frequent small inserts avoid a four-table join.

    Inserts keep the index current. Any other change to the cases makes it stale until the next call.
    """
    if not _is_key_index_current(store):
        keys = join_complete_cases(store).select(*CASE_KEY).distinct()
        store.commit(replace={CASE_KEYS: _with_key_digest(keys)})


def insert_submissions(
    feed: DataFrame, store: Store, state: Mapping[str, Any] | None = None
) -> DataFrame:
    """Insert valid, non-duplicate submissions in a single commit and return the verdicts.

    ``id_notificacao`` is the new case's id, -1 for a duplicate and null for a rejected submission.
    A redelivered submission, in this batch or a later one, is processed only once. ``state`` is
    saved in the same commit.
    """
    index_is_current = _is_key_index_current(store)
    pending = feed.dropDuplicates(["submission_id"])
    if store.changed_in(SUBMISSION_VERDICTS):
        pending = _filter_unprocessed(
            pending, store.read(SUBMISSION_VERDICTS), "submission_id"
        )
    if index_is_current:
        stored_cases = build_join_prefilter(_with_key_digest(feed), "key_digest")(
            store.read(CASE_KEYS)
        )
    else:
        stored_cases = join_complete_cases(store)
    validated, first_id = run_concurrently(
        store.spark,
        [
            lambda: validate_submissions(pending, stored_cases, store),
            lambda: new_cases.next_case_id(store),
        ],
    )
    is_inserted = col("status") == INSERTED
    numbered, insert_count = assign_row_numbers(
        validated, ["submission_id"], "id", where=is_inserted, start=first_id
    )
    case_id = when(col("status") == DUPLICATE, DUPLICATE_ID).otherwise(col("id"))
    age = when(is_inserted, decode_age_for_insert(col("nu_idade_n")))
    verdicts = numbered.withColumns(
        {"id_notificacao": case_id, "idade_anos": age}
    ).drop("id")

    first_audit_id = new_cases.next_audit_id(store)
    cases = verdicts.filter(is_inserted).withColumn(
        "tp_notificacao", lit(INDIVIDUAL_NOTIFICATION)
    )
    rows_by_table = {
        **new_cases.case_rows(cases, first_id, first_audit_id),
        SUBMISSION_VERDICTS: verdicts,
    }
    if index_is_current:
        rows_by_table[CASE_KEYS] = _with_key_digest(cases)
    counters = new_cases.counters_after(first_id, first_audit_id, insert_count)
    store.commit(append=rows_by_table, state={**counters, **(state or {})})
    return verdicts


def apply_changes(
    feed: DataFrame, store: Store, state: Mapping[str, Any] | None = None
) -> DataFrame:
    """Apply updates and cascading deletes in a single commit and return the validated changes.

    Rejections and warnings are written to ``CHANGE_FINDINGS``. The store tracks the last update
    applied to each case, so the result is the same however the feed is batched, ordered or
    replayed. ``state`` is saved in the same commit.
    """
    # Capture the id counter before deleting anything so that ids are never reused.
    (validated, applied_count), next_case_id = run_concurrently(
        store.spark,
        [
            lambda: changes.validate_changes(
                feed, store, store.read(changes.LAST_APPLIED)
            ),
            lambda: new_cases.next_case_id(store),
        ],
    )
    verdict = col("verdict")
    applied_with_warning = (verdict == changes.APPLIED) & col("warning").isNotNull()
    first_audit_id = new_cases.next_audit_id(store)
    deletions = changes.build_delete_edits(validated)
    store.commit(
        append={AUDIT: changes.audit_entries(validated, first_audit_id)},
        merge={
            CLINICAL: changes.build_update_edits(validated, changes.CLINICAL_KIND),
            GEOGRAPHY: changes.build_update_edits(validated, changes.PLACES_KIND),
            NOTIFICATIONS: deletions,
            TRACEABILITY: deletions,
            changes.LAST_APPLIED: changes.get_last_applied_updates(validated),
            CHANGE_FINDINGS: validated.filter(
                (verdict == changes.REFUSED) | applied_with_warning
            ),
        },
        state={
            new_cases.NEXT_CASE_ID: next_case_id,
            new_cases.NEXT_AUDIT_ID: first_audit_id
            + applied_count * len(changes.TARGET_TABLES),
            **(state or {}),
        },
    )
    return validated


def apply_amendments(feeds: Mapping[Table, DataFrame], store: Store) -> DataFrame:
    """Amend patients, notifications or both in a single commit and return the verdicts.

    Each feed follows ``amendments.feed_schema`` and is applied in ``change_id`` order.
    A redelivered amendment, in this batch or a later one, is processed only once.
    """

    def validate_feed(table: Table, feed: DataFrame) -> tuple[DataFrame, int]:
        if store.changed_in(AMENDMENT_VERDICTS):
            prior_verdicts = store.read(AMENDMENT_VERDICTS).filter(
                col("nome_tabela") == table.name
            )
            feed = _filter_unprocessed(feed, prior_verdicts, "change_id")
        return amendments.validate_amendments(feed, store, table)

    results = run_concurrently(
        store.spark, [partial(validate_feed, *item) for item in feeds.items()]
    )
    audit_id = new_cases.next_audit_id(store)
    audit_entries = []
    verdicts = []
    edits = {}
    for table, (validated, applied_count) in zip(feeds, results):
        audit_entries.append(amendments.build_audit_entries(validated, table, audit_id))
        verdicts.append(validated.select(*AMENDMENT_VERDICTS.columns))
        edits[table] = amendments.get_latest_rows(validated)
        audit_id += applied_count
    all_verdicts = reduce(DataFrame.union, verdicts)
    store.commit(
        append={
            AUDIT: reduce(DataFrame.union, audit_entries),
            AMENDMENT_VERDICTS: all_verdicts,
        },
        merge=edits,
        state={new_cases.NEXT_AUDIT_ID: audit_id},
    )
    return all_verdicts


def delete_duplicates(store: Store) -> DataFrame:
    """Deduplicate the stored cases, keeping the most complete case in each duplicate group.

    Deletes cascade and are audited in a single commit; patient rows are retained. Returns every
    case in a duplicate group with its ``completeness`` and ``kept_id``.
    """
    id_column = changes.CASE_ID_COLUMN
    initial_count = store.notifications.count()
    is_deleted = col(id_column) != col("kept_id")
    with limit_task_size(store.spark, initial_count):
        matches = duplicates.match_duplicates_to_survivors(store)
        group_members, delete_count = assign_row_numbers(
            matches, [id_column], "step", where=is_deleted
        )
    if delete_count:
        to_delete = group_members.filter(is_deleted)
        id_hash = xxhash64(id_column)
        bloom_filter = BloomFilter(to_delete.select(id_hash))
        steps = to_delete.select(id_column, "step").hint("merge")
        deleted_rows = {
            table: bloom_filter.keep(store.read(table), id_hash).join(steps, id_column)
            for table in (NOTIFICATIONS, CLINICAL, GEOGRAPHY)
        }
        first_audit_id = new_cases.next_audit_id(store)
        audit_entries = audit.delete_entries(deleted_rows, first_audit_id)
        edits = to_delete.select(id_column, lit(True).alias(DELETED))
        store.commit(
            append={AUDIT: audit_entries, DELETED_DUPLICATES: to_delete},
            merge=dict.fromkeys([*deleted_rows, TRACEABILITY], edits),
            state={
                new_cases.NEXT_CASE_ID: new_cases.next_case_id(store),
                new_cases.NEXT_AUDIT_ID: first_audit_id
                + delete_count * len(deleted_rows),
            },
        )
    log.info(
        "Notifications: %d before, %d deleted, %d after",
        initial_count,
        delete_count,
        initial_count - delete_count,
    )
    return group_members
