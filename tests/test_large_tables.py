"""Tests for optimizations that limit memory and disk use on large tables. All data is synthetic."""

import re

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import col, xxhash64

from epiledger.functions.packing import pack, unpack
from epiledger.operators import duplicates
from epiledger.operators.sieve import BloomFilter
from epiledger.plans import exports, verification
from epiledger.schema import AUDIT, PATIENTS, RAW_EXPORT
from epiledger.session import use_default_conf
from epiledger.sources.store import Store
from epiledger.sources.tables import conform_to_schema
from epiledger.streaming import records
from epiledger.streaming.sink import read_parquet_stream

SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
PARQUET_CODEC_KEY = "spark.sql.parquet.compression.codec"


@pytest.fixture
def explained(capsys):
    def get_plan(df, mode="simple"):
        df.explain(mode)
        return capsys.readouterr().out

    return get_plan


@pytest.fixture
def watch(monkeypatch):
    """Spy on a function, recording ``capture(first_arg)`` for each call."""

    def install_spy(target, name, capture):
        captured, original = [], getattr(target, name)

        def spy(first_arg, *args, **kwargs):
            captured.append(capture(first_arg))
            return original(first_arg, *args, **kwargs)

        monkeypatch.setattr(target, name, spy)
        return captured

    return install_spy


@pytest.mark.parametrize("words, most_passing", [(1 << 20, 1_400), (4, 20_000)])
def test_bloom_filter_has_no_false_negatives_even_when_saturated(
    spark, monkeypatch, words, most_passing
):
    monkeypatch.setattr("epiledger.operators.sieve.MAX_WORDS", words)
    id_hash = xxhash64("id")
    matches = (
        BloomFilter(spark.range(1_000).select(id_hash))
        .keep(spark.range(20_000), id_hash)
        .collect()
    )
    assert sorted(row.id for row in matches)[:1_000] == list(range(1_000))
    assert len(matches) <= most_passing


@pytest.fixture
def two_repeats(spark):
    df = spark.range(2_002).selectExpr("id AS row_idx", "id % 2000 AS id_municip")
    return conform_to_schema(df, RAW_EXPORT)


def test_duplicates_report_joins_only_candidate_duplicates(
    two_repeats, watch, tmp_path
):
    input_counts = watch(duplicates, "removed_records", lambda df: df.count())
    removed_df = exports.report_removed_duplicates(
        two_repeats, str(tmp_path / "report")
    )
    assert sorted(removed_df.select("row_idx", "kept_row_idx").collect()) == [
        (2000, 0),
        (2001, 1),
    ]
    assert 4 <= sum(input_counts) < 100


def test_pack_unpack_round_trip_preserves_bytes(spark):
    values = [
        None,
        b"",
        b"a",
        b"\x1e",
        b"\x1f",
        b"\x1e\x1e",
        b"\xc3",
        b"\xa9",
        b"\xc3\xa9",
        b"\n",
    ]
    pairs = [(first, second) for first in values for second in values]
    df = spark.createDataFrame(pairs, "a binary, b binary")
    packed_df = df.withColumn(
        "packed", pack(col("a").cast("string"), col("b").cast("string"))
    )
    rows = packed_df.select("a", "b", unpack("packed").cast("array<binary>")).collect()
    assert all([first, second] == unpacked for first, second, unpacked in rows)
    assert packed_df.select("packed").distinct().count() == len(pairs)


def test_key_checks_scale_shuffle_partitions_with_row_count(
    spark, awkward, watch, monkeypatch, tmp_path
):
    monkeypatch.setattr("epiledger.session.ROWS_PER_TASK", 20)
    conf_keys = (
        SHUFFLE_PARTITIONS_KEY,
        "spark.sql.adaptive.advisoryPartitionSizeInBytes",
    )
    original_conf = [spark.conf.get(key, None) for key in conf_keys]
    captured_conf = watch(
        verification, "write_report", lambda _: list(map(spark.conf.get, conf_keys))
    )
    verification.check_keys(awkward, str(tmp_path / "keys"))
    ((num_partitions, partition_bytes),) = captured_conf
    assert (
        int(num_partitions)
        >= awkward.notifications.count() / 20
        > int(original_conf[0])
    )
    assert int(partition_bytes) == 8 << 20
    assert [spark.conf.get(key, None) for key in conf_keys] == original_conf


def test_streaming_state_stores_each_record_as_packed_string(
    spark, two_repeats, tmp_path
):
    input_dir = str(tmp_path / "inbox")
    store = Store(spark, str(tmp_path / "store"))
    two_repeats.write.parquet(input_dir)
    records.deduplicate(
        read_parquet_stream(spark, input_dir, RAW_EXPORT), store
    ).awaitTermination()
    state_df = spark.read.format("statestore").load(
        f"{store.root}/_checkpoints/0/deduplicate"
    )
    assert state_df.schema.simpleString().count(":string") == 2
    assert Store(spark, store.root).read(records.BEST_RECORDS).count() == 2_000


def test_partitioned_write_uses_concurrent_file_writers(
    spark, two_repeats, watch, tmp_path
):
    conf_key = "spark.sql.maxConcurrentOutputFileWriters"
    writer_limits = watch(
        DataFrameWriter, "partitionBy", lambda _: int(spark.conf.get(conf_key))
    )
    assert (
        exports.validate_export(two_repeats, str(tmp_path / "split"))[
            "accepted"
        ].count()
        == 2_002
    )
    assert min(writer_limits) > 2
    assert spark.conf.get(conf_key, None) is None


def test_duplicate_matching_prunes_columns_before_shuffle(awkward, watch, explained):
    plans = watch(duplicates, "materialize", lambda df: explained(df, "formatted"))
    duplicates.match_duplicates_to_survivors(awkward)
    exchange_inputs = "".join(re.findall(r"Exchange\nInput.*", "".join(plans)))
    assert "dt_sin_pri" in exchange_inputs
    assert not re.search(
        "dt_encerramento|id_cnes_not|cs_raca|id_pais_resi", exchange_inputs
    )


@pytest.mark.parametrize(
    "chosen, used", [({}, "ZSTD"), ({PARQUET_CODEC_KEY: "gzip"}, "GZIP")]
)
def test_store_uses_zstd_unless_codec_is_configured(spark, tmp_path, chosen, used):
    df = spark.range(5).toDF("id_paciente")
    with use_default_conf(spark, chosen):
        Store(spark, str(tmp_path)).commit(append={AUDIT: df, PATIENTS: df})
    files = [pq.read_metadata(file) for file in tmp_path.rglob("*.parquet")]
    assert {
        file.row_group(0).column(0).compression for file in files if file.num_rows
    } == {used}


def test_deduplication_sorts_only_candidate_duplicates(two_repeats, watch, tmp_path):
    input_counts = watch(duplicates, "best_records", lambda df: df.count())
    deduplicated_df = exports.deduplicate(two_repeats, str(tmp_path / "kept"))
    assert sorted(
        deduplicated_df.select("row_idx", "id_municip", "group_size").collect()
    ) == [(i, str(i), 2 if i < 2 else 1) for i in range(2_000)]
    assert 4 <= sum(input_counts) < 100
