from pathlib import Path
from unittest.mock import Mock
from urllib.parse import urlparse

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.functions import lit, raise_error

from epiledger import schema
from epiledger.operators import integrity
from epiledger.plans import kpi, stores, views
from epiledger.schema import Table
from epiledger.sources import scratch, seeds
from epiledger.sources import store as store_module
from epiledger.sources.outputs import write_table
from epiledger.sources.store import DELETED, CommitConflict, Store
from epiledger.sources.tables import FrameTables
from tests.made_up import make_df

LEFT = Table("left", "id bigint, note string")
RIGHT = Table("right", "id bigint, note string")


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, str(tmp_path / "a store"))


def make_notes_df(spark, note, *bounds):
    return spark.range(*bounds).withColumn("note", lit(note))


def test_failed_commit_leaves_all_tables_unchanged(spark, store):
    store.commit(append={LEFT: make_notes_df(spark, "first", 2)}, state={"step": 1})
    failing_df = spark.range(2).withColumn("note", raise_error("disk full"))
    with pytest.raises(Exception, match="disk full"):
        store.commit(
            append={LEFT: make_notes_df(spark, "second", 2, 4), RIGHT: failing_df},
            state={"step": 2},
        )
    reopened = Store(spark, store.root)
    assert (reopened.read(LEFT).count(), reopened.read(RIGHT).count()) == (2, 0)
    assert reopened.state == {"step": 1}


def test_merge_is_last_write_wins_before_and_after_compaction(
    spark, store, monkeypatch
):
    monkeypatch.setattr(store_module, "MAX_PENDING_EDITS", 3)
    store.commit(append={LEFT: make_notes_df(spark, "stored", 4)})
    store.commit(merge={LEFT: make_notes_df(spark, "edited", 1, 6)})
    store.commit(merge={LEFT: spark.range(2, 4).withColumn(DELETED, lit(True))})
    store.commit(merge={LEFT: make_notes_df(spark, None, 3, 5)})
    expected = {0: "stored", 1: "edited", 3: None, 4: None, 5: "edited"}
    assert sorted(store.read(LEFT).collect()) == list(expected.items())

    def list_data_dirs():
        return sorted(
            {Path(file).parent.name for file in store.read(LEFT).inputFiles()}
        )

    base_dir = list_data_dirs()[0]
    expected[0] = "last"
    store.commit(merge={LEFT: make_notes_df(spark, "last", 1)})
    assert sorted(store.read(LEFT).collect()) == list(expected.items())
    assert len(list_data_dirs()) == 2 and base_dir in list_data_dirs()
    assert sorted(Store(spark, store.root).read(LEFT).collect()) == list(
        expected.items()
    )

    store.compact(LEFT)
    assert sorted(store.read(LEFT).collect()) == list(expected.items())
    assert len(list_data_dirs()) == 1


def test_small_merges_do_not_rewrite_earlier_large_merge(spark, store, monkeypatch):
    monkeypatch.setattr(store_module, "MAX_PENDING_EDITS", 3)
    store.commit(merge={LEFT: make_notes_df(spark, "large", 200_000)})
    large_merge_files = set(store.read(LEFT).inputFiles())
    for key in range(7):
        store.commit(merge={LEFT: make_notes_df(spark, "small", key, key + 1)})
    files = set(store.read(LEFT).inputFiles())
    assert large_merge_files < files and len({Path(file).parent for file in files}) <= 3
    counts_df = store.read(LEFT).groupBy("note").count()
    assert dict(counts_df.collect()) == {"large": 199_993, "small": 7}


def test_commit_log_entries_are_incremental(spark, store, tmp_path):
    for key in range(1, 7):
        store.commit(
            append={LEFT: make_notes_df(spark, "x", key, key + 1)},
            state={f"step {key}": key},
        )
    commit_files = (tmp_path / "a store" / "_commits").glob("*.json")
    assert len({file.stat().st_size for file in commit_files}) == 1
    reopened = Store(spark, store.root, version=2)
    assert (reopened.read(LEFT).count(), len(reopened.state)) == (2, 2)
    reopened.catch_up()
    assert (reopened.read(LEFT).count(), len(reopened.state)) == (6, 6)


def test_reads_are_snapshot_isolated_and_stale_commit_conflicts(spark, store):
    store.commit(append={LEFT: make_notes_df(spark, "first", 1)})
    stale_store = Store(spark, store.root)
    store.commit(replace={LEFT: make_notes_df(spark, "second", 1)})
    assert stale_store.read(LEFT).first().note == "first"
    with pytest.raises(CommitConflict):
        stale_store.commit(append={LEFT: make_notes_df(spark, "lost", 5, 6)})
    assert Store(spark, store.root).read(LEFT).collect() == [(0, "second")]


def test_store_opens_at_latest_version(spark, store):
    for version in range(1, 12):
        store.commit(state={"version": version})
        assert Store(spark, store.root).state == {"version": version}


def test_reset_clears_tables_and_seeding_is_idempotent(spark, awkward_store):
    lookups = seeds.default_lookups(spark)
    store = stores.reset_store(spark, awkward_store.root, lookups)
    stores.seed(
        store, {schema.STATES: lookups[schema.STATES].withColumn("nm_uf", lit("other"))}
    )

    counts = dict(integrity.count_table_rows(store).collect())
    assert len(counts) == 12
    assert {name: row_count for name, row_count in counts.items() if row_count} == {
        "tb_uf": 27,
        "tb_agravo": 6,
        "tb_pais": 6,
    }
    assert store.states.filter("nm_uf = 'other'").isEmpty()
    assert spark.table(views.STATE_YEAR_VIEW).isEmpty()
    assert kpi.read_kpi_cards(store).collect() == [(0, 0, 0, None, 0.0)]
    assert not Store(spark, store.root, version=1).notifications.isEmpty()


def test_kpi_cards_read_only_the_single_row_snapshot(awkward_store):
    kpi.refresh_snapshot(awkward_store)
    kpi.refresh_snapshot(awkward_store)
    cards_df = kpi.read_kpi_cards(awkward_store)
    assert cards_df.count() == 1
    assert all(kpi.KPI_SNAPSHOT.name in file for file in cards_df.inputFiles())


def test_null_and_duplicate_primary_keys_are_reported(spark):
    rows = [{"id_paciente": key} for key in (1, 1, 1, 2, None, None)]
    tables = FrameTables({schema.PATIENTS: make_df(spark, schema.PATIENTS, rows)})
    violations_df = integrity.check_primary_keys(tables).filter("NOT is_sound")
    assert violations_df.collect() == [("patients", 6, 2, 1, False)]


def test_write_table_does_not_overwrite_existing_path(spark, tmp_path):
    (tmp_path / "precious.txt").write_text("keep")
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        write_table(spark.range(1), str(tmp_path))
    assert (tmp_path / "precious.txt").exists()


def test_scratch_scope_removes_only_its_own_tables(spark):
    def get_first_input_file(df):
        return Path(urlparse(df.inputFiles()[0]).path)

    unscoped_file = get_first_input_file(scratch.materialize(spark.range(1)))
    with scratch.scratch_scope(spark):
        scoped_file = get_first_input_file(scratch.materialize(spark.range(1)))
        assert scoped_file.exists()
    assert unscoped_file.exists() and not scoped_file.exists()


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    mock_spark = Mock()
    mock_spark.conf.get.return_value = (
        mock_spark.sparkContext.getCheckpointDir.return_value
    ) = None
    mock_spark.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.new_scratch_path(mock_spark, "table")
