"""Check that streaming jobs match batch results after a restart replays a committed micro-batch."""

from pathlib import Path
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest

from epiledger import schema
from epiledger.plans import kpi, maintenance
from epiledger.queries import upkeep_sql
from epiledger.sources.store import Store
from epiledger.streaming import cases, records, records_sql
from epiledger.streaming.sink import read_parquet_stream
from tests import one_by_one
from tests.comparison import assert_matches_sql
from tests.made_up import to_arrow_table

NUM_BATCHES = 3


def split_into_batches(rows):
    return [rows[batch_idx::NUM_BATCHES] for batch_idx in range(NUM_BATCHES)]


@pytest.fixture
def run_stream(spark, awkward_rows, awkward_store, tmp_path, monkeypatch):
    """Run a job over three micro-batches, simulating a crash right after it commits the second."""
    original_commit = Store.commit

    def commit_then_fail(store, **kwargs):
        original_commit(store, **kwargs)
        state = kwargs.get("state") or {}
        if any(
            key.startswith("stream:") and batch_id == 1
            for key, batch_id in state.items()
        ):
            raise OSError("power cut")

    def run(job, *tables):
        def write_input_batch(batch_idx):
            for table in tables:
                (tmp_path / table.name).mkdir(exist_ok=True)
                arrow_table = to_arrow_table(
                    table, split_into_batches(awkward_rows[table])[batch_idx]
                )
                pq.write_table(
                    arrow_table, tmp_path / table.name / f"{batch_idx}.parquet"
                )

        def process_available_batches():
            streams = (
                read_parquet_stream(spark, str(tmp_path / t.name), t, 1) for t in tables
            )
            job(*streams, awkward_store).awaitTermination()

        monkeypatch.setattr(Store, "commit", commit_then_fail)
        monkeypatch.setattr("epiledger.sources.store.MAX_PENDING_EDITS", 2)
        write_input_batch(0)
        process_available_batches()
        write_input_batch(1)
        with pytest.raises(Exception, match="power cut"):
            process_available_batches()
        write_input_batch(2)
        process_available_batches()
        return Store(spark, awkward_store.root)

    return run


def test_each_record_is_accepted_or_quarantined_once(run_stream, awkward_folder):
    store = run_stream(records.ingest, schema.RAW_EXPORT)
    accepted_df, quarantined_df = map(
        store.read, (records.ACCEPTED_RECORDS, records.QUARANTINED_RECORDS)
    )
    assert_matches_sql(accepted_df, records_sql.ACCEPTED_RECORDS, awkward_folder)
    assert_matches_sql(quarantined_df, records_sql.QUARANTINED_RECORDS, awkward_folder)


def test_deduplication_keeps_best_record_across_batches(run_stream, awkward_folder):
    best_df = run_stream(records.deduplicate, schema.RAW_EXPORT).read(
        records.BEST_RECORDS
    )
    result_df = best_df.select(*records.BEST_RECORDS.values)
    assert_matches_sql(result_df, records_sql.BEST_RECORDS, awkward_folder)


def test_weekly_counts_deduplicate_by_key(spark, run_stream, awkward_folder):
    store = run_stream(records.count_weekly_cases, schema.RAW_EXPORT)
    weekly_df = store.read(records.WEEKLY_STATE_CASES)
    assert_matches_sql(weekly_df, records_sql.WEEKLY_STATE_CASES, awkward_folder)
    assert any(Path(urlparse(store.root).path).rglob("*.changelog"))
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None


def test_submissions_are_checked_against_earlier_batches(run_stream, awkward_rows):
    store = run_stream(cases.insert_submissions, schema.SUBMISSIONS)
    expected = one_by_one.reference_insert_submissions(
        awkward_rows, split_into_batches(awkward_rows[schema.SUBMISSIONS])
    )
    verdicts = store.read(maintenance.SUBMISSION_VERDICTS).collect()
    assert len(verdicts) == len(expected)
    assert {row.submission_id: (row.status, row.reason) for row in verdicts} == expected
    inserted_count = sum(row.status == "inserted" for row in verdicts)
    for table in schema.AUDITED_TABLES:
        assert store.read(table).count() == len(awkward_rows[table]) + inserted_count


def test_out_of_order_changes_match_sequential_reference(run_stream, awkward_rows):
    store = run_stream(cases.apply_changes, schema.CASE_CHANGES)
    expected_tables, _, _ = one_by_one.reference_apply_changes(awkward_rows)
    for table, expected_rows in expected_tables.items():
        assert {
            row[0]: row.asDict() for row in store.read(table).collect()
        } == expected_rows


def test_kpi_snapshot_updates_from_both_streams(run_stream, awkward_folder):
    store = run_stream(cases.track_kpis, schema.NOTIFICATIONS, schema.CLINICAL)
    assert_matches_sql(
        store.read(kpi.KPI_SNAPSHOT), upkeep_sql.KPI_METRICS, awkward_folder
    )


def test_concurrent_streams_can_share_store(
    spark, awkward_rows, awkward_folder, awkward_store, tmp_path
):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    for batch_idx, rows in enumerate(
        split_into_batches(awkward_rows[schema.RAW_EXPORT])
    ):
        pq.write_table(
            to_arrow_table(schema.RAW_EXPORT, rows), input_dir / f"{batch_idx}.parquet"
        )
    streaming_queries = [
        job(
            read_parquet_stream(spark, str(input_dir), schema.RAW_EXPORT, 1),
            awkward_store,
        )
        for job in (records.deduplicate, records.count_weekly_cases)
    ]
    for query in streaming_queries:
        query.awaitTermination()

    store = Store(spark, awkward_store.root)
    best_df = store.read(records.BEST_RECORDS).select(*records.BEST_RECORDS.values)
    assert_matches_sql(best_df, records_sql.BEST_RECORDS, awkward_folder)
    weekly_df = store.read(records.WEEKLY_STATE_CASES)
    assert_matches_sql(weekly_df, records_sql.WEEKLY_STATE_CASES, awkward_folder)
