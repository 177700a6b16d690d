import json
from datetime import UTC, date, datetime

import pytest

from epiledger import schema
from epiledger.operators import amendments, duplicates, integrity
from epiledger.operators.cases import join_complete_cases
from epiledger.plans import maintenance, verification
from epiledger.sources.store import Store
from tests import one_by_one
from tests.made_up import make_df


def test_batch_insert_matches_sequential_reference(
    awkward, awkward_rows, awkward_store
):
    verdicts_df = maintenance.insert_submissions(
        awkward.read(schema.SUBMISSIONS), awkward_store
    )
    rows = verdicts_df.collect()
    expected = one_by_one.reference_insert_submissions(
        awkward_rows, [awkward_rows[schema.SUBMISSIONS]]
    )
    assert {row.submission_id: (row.status, row.reason) for row in rows} == expected

    inserted_by_id = {
        row.id_notificacao: row for row in rows if row.status == "inserted"
    }
    new_cases = (
        join_complete_cases(awkward_store)
        .exceptAll(join_complete_cases(awkward))
        .collect()
    )
    assert sorted(case.id_notificacao for case in new_cases) == sorted(inserted_by_id)
    for case in new_cases:
        assert case.tp_notificacao == 2
        for column in (*schema.SUBMISSIONS.columns[2:], "idade_anos"):
            assert case[column] == inserted_by_id[case.id_notificacao][column]
    assert awkward_store.read(schema.AUDIT).count() == 4 * len(inserted_by_id)


def test_apply_changes_matches_sequential_reference(
    awkward, awkward_rows, awkward_store
):
    expected_tables, expected_audit, rejected_ids = one_by_one.reference_apply_changes(
        awkward_rows
    )
    for _ in range(2):
        maintenance.apply_changes(awkward.read(schema.CASE_CHANGES), awkward_store)

        for table, expected_rows in expected_tables.items():
            assert {
                row[0]: row.asDict() for row in awkward_store.read(table).collect()
            } == expected_rows
        findings = awkward_store.read(maintenance.CHANGE_FINDINGS).collect()
        assert sorted(row.change_id for row in findings if row.reason) == sorted(
            rejected_ids
        )
        assert any(row.verdict == "applied" and row.warning for row in findings)

        entries = awkward_store.read(schema.AUDIT).collect()
        assert (
            len({entry.id_auditoria for entry in entries})
            == len(entries)
            == len(expected_audit)
        )
        for entry in entries:
            row_images = [
                json.loads(entry.dados_antigos),
                json.loads(entry.dados_novos or "null"),
            ]
            expected = expected_audit[entry.change_id, entry.nome_tabela]
            assert row_images == json.loads(json.dumps(expected, default=str))
    assert awkward_store.patients.count() == awkward.patients.count()


@pytest.mark.parametrize("compacted", [False, True])
def test_deleted_case_can_be_resubmitted_with_new_id(spark, tmp_path, compacted):
    store = Store(spark, str(tmp_path))

    def submit(submission_id):
        maintenance.index_case_keys(store)
        submission_df = make_df(
            spark,
            schema.SUBMISSIONS,
            [{"submission_id": submission_id, "id_agravo": "D1"}],
        )
        return (
            maintenance.insert_submissions(submission_df, store).first().id_notificacao
        )

    store.commit(
        append={schema.DISEASES: make_df(spark, schema.DISEASES, [{"id_cid": "D1"}])}
    )
    assert (submit(1), submit(2)) == (1, maintenance.DUPLICATE_ID)
    deletion = {"change_id": 1, "change_kind": "delete", "id_notificacao": 1}
    maintenance.apply_changes(make_df(spark, schema.CASE_CHANGES, [deletion]), store)
    if compacted:
        store.compact(*store.written_tables())
    assert submit(3) == 2
    assert integrity.check_primary_keys(store).filter("NOT is_sound").collect() == []


def test_incremental_batch_reads_only_matching_bucket(spark, awkward_store, tmp_path):
    def corrupt_other_buckets(table, key):
        """Zero out files outside the key's bucket so any scan, shuffle or rewrite of them fails."""
        (bucket,) = spark.sql(f"SELECT pmod(hash({key}L), 4)").first()
        files = list((tmp_path / "store" / table.name).rglob("*.parquet"))
        other_files = [file for file in files if f"_{bucket:05d}." not in file.name]
        assert 0 < len(other_files) < len(files)
        for file in other_files:
            file.write_bytes(bytes(file.stat().st_size))

    awkward_store.compact(*schema.AUDITED_TABLES, buckets=4)
    maintenance.index_case_keys(awkward_store)
    maintenance.insert_submissions(
        make_df(spark, schema.SUBMISSIONS, []), awkward_store
    )
    existing_key = (
        awkward_store.read(maintenance.CASE_KEYS)
        .filter("id_agravo = 'D1'")
        .first()
        .asDict()
    )
    case_id = join_complete_cases(awkward_store).first().id_notificacao
    corrupt_other_buckets(maintenance.CASE_KEYS, existing_key["key_digest"])
    for table in schema.AUDITED_TABLES:
        corrupt_other_buckets(table, case_id)

    submission_df = make_df(
        spark, schema.SUBMISSIONS, [existing_key | {"submission_id": 1}]
    )
    assert (
        maintenance.insert_submissions(submission_df, awkward_store).first().status
        == "duplicate"
    )
    change = {"change_id": 1, "change_kind": "places", "id_notificacao": case_id}
    verdicts_df = maintenance.apply_changes(
        make_df(spark, schema.CASE_CHANGES, [change]), awkward_store
    )
    assert verdicts_df.first().verdict == "applied"


def test_amendments_apply_in_order_and_are_idempotent(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    cases = [
        {"id_notificacao": case_id, "id_paciente": 5, "nu_ano": 2020}
        for case_id in (1, 2)
    ]
    initial_rows = {
        schema.NOTIFICATIONS: cases,
        schema.PATIENTS: [
            {"id_paciente": 5, "id_cbo": "007", "cs_sexo": "I", "cs_raca": 9}
        ],
    }
    store.commit(
        append={
            table: make_df(spark, table, rows) for table, rows in initial_rows.items()
        }
    )
    amendment_rows = {
        schema.PATIENTS: [
            {"change_id": 3, "id_notificacao": 2, "cs_sexo": "F", "nu_idade_n": "4031"},
            {"change_id": 1, "id_notificacao": 1, "cs_sexo": "M", "cs_raca": 9},
            {"change_id": 4, "id_notificacao": 1, "cs_sexo": "F "},
            {"change_id": 5, "id_notificacao": 9, "cs_sexo": "F "},
        ],
        schema.NOTIFICATIONS: [
            {"change_id": 1, "id_notificacao": 1, "nu_ano": 2021},
            {"change_id": 2, "id_notificacao": 2, "id_agravo": "D9"},
        ],
    }
    feeds = {
        t: make_df(spark, amendments.feed_schema(t), rows * 2)
        for t, rows in amendment_rows.items()
    }
    verdicts_df = maintenance.apply_amendments(feeds, store).orderBy(
        "nome_tabela", "change_id"
    )
    assert [(row.status, row.reason) for row in verdicts_df.collect()] == [
        ("applied", None),
        ("refused", "unknown_disease"),
        ("applied", None),
        ("applied", None),
        ("refused", "cs_sexo_too_long"),
        ("idle", None),
    ]
    assert maintenance.apply_amendments(feeds, store).isEmpty()

    assert store.patients.collect() == [(5, "007", "F", "4031", 31, None, None, None)]
    assert [row.nu_ano for row in sorted(store.notifications.collect())] == [2021, 2020]
    first, second, third = store.read(schema.AUDIT).orderBy("id_auditoria").collect()
    assert [entry.columns_changed for entry in (first, second, third)] == [1, 4, 1]
    assert second.dados_antigos == first.dados_novos and third.id_auditoria == 3


def test_delete_duplicates_is_idempotent_and_reversible(
    awkward, awkward_store, tmp_path
):
    duplicates_df = maintenance.delete_duplicates(awkward_store)
    deleted_count = duplicates_df.filter("id_notificacao != kept_id").count()
    assert (
        deleted_count
        == awkward_store.read(maintenance.DELETED_DUPLICATES).count()
        > 100
    )
    assert (
        integrity.check_primary_keys(awkward_store).filter("NOT is_sound").collect()
        == []
    )
    remaining_df = join_complete_cases(awkward_store)
    assert duplicates.find_duplicate_rows(
        remaining_df, schema.CASE_KEY, "id_notificacao"
    ).isEmpty()
    version = awkward_store.version
    assert maintenance.delete_duplicates(awkward_store).isEmpty()
    assert awkward_store.version == version

    restore_point = datetime(2000, 1, 1, tzinfo=UTC)
    restored = verification.restore(
        awkward_store, restore_point, str(tmp_path / "restored")
    )
    for table in (schema.NOTIFICATIONS, schema.CLINICAL, schema.GEOGRAPHY):
        original, current = (
            set(source.read(table).collect()) for source in (awkward, awkward_store)
        )
        assert current < original and len(original - current) == deleted_count
        assert set(restored[table.title].drop("entries_undone").collect()) == original
    assert awkward_store.patients.count() == awkward.patients.count()


def test_restore_reverts_only_changes_after_restore_point(
    awkward, awkward_store, tmp_path
):
    maintenance.apply_changes(awkward.read(schema.CASE_CHANGES), awkward_store)
    for year, expected in ((2000, awkward), (2026, awkward_store)):
        restore_point = datetime(year, 1, 1, tzinfo=UTC)
        restored = verification.restore(
            awkward_store, restore_point, str(tmp_path / str(year))
        )
        for table in (schema.NOTIFICATIONS, schema.CLINICAL, schema.GEOGRAPHY):
            restored_df = restored[table.title].drop("entries_undone")
            assert sorted(restored_df.collect()) == sorted(
                expected.read(table).collect()
            )
