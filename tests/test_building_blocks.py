"""Tests for joins, row numbering and statistics on skewed and degenerate input."""

import numpy as np
import pytest
from pyspark.sql.functions import col, expr, spark_partition_id, xxhash64

from epiledger.operators import cases, distributions, duplicates, joins
from epiledger.operators.numbering import assign_row_numbers
from epiledger.schema import CLINICAL, NOTIFICATIONS, PATIENTS, RAW_EXPORT
from epiledger.sources.scratch import materialize
from epiledger.sources.tables import FrameTables, conform_to_schema
from tests.made_up import make_df

FORCE_SHUFFLE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@pytest.mark.parametrize("frequent", ["0", "NULL"])
def test_lookup_join_spreads_skewed_key_across_partitions(spark, settings, frequent):
    df = spark.range(120_000).selectExpr("id", f"if(id % 3 = 0, {frequent}, id) AS key")
    lookup_df = spark.range(100_000).selectExpr("id AS key", "id * 2 AS value")
    with settings(FORCE_SHUFFLE_CONF):
        assert not joins.is_small(lookup_df)
        joined_df = joins.join_lookup(df, lookup_df, "key", spread_by="id")
        partition_sizes = (
            joined_df.groupBy(spark_partition_id()).count().select("count").collect()
        )
        assert joined_df.exceptAll(df.join(lookup_df, "key", "left")).isEmpty()
    assert np.sum(partition_sizes) == 120_000
    assert np.max(partition_sizes) < 120_000 / 4


def test_patient_join_spreads_skewed_key_across_partitions(spark, settings):
    ids_df = spark.range(120_000).selectExpr(
        "id AS id_notificacao", "id AS id_paciente"
    )
    skewed_df = ids_df.withColumn(
        "id_paciente", expr("if(id_paciente % 3 = 0, 0, id_paciente)")
    )
    dfs = {NOTIFICATIONS: skewed_df, CLINICAL: ids_df, PATIENTS: ids_df}
    tables = FrameTables(
        {table: conform_to_schema(df, table) for table, df in dfs.items()}
    )
    with settings(FORCE_SHUFFLE_CONF):
        counts_df = (
            cases.join_cases_with_patients(tables).groupBy(spark_partition_id()).count()
        )
        partition_sizes = counts_df.select("count").collect()
    assert np.sum(partition_sizes) == 120_000
    assert np.max(partition_sizes) < 120_000 / 4


def test_broadcast_requires_known_size_below_threshold(spark, settings):
    with settings(FORCE_SHUFFLE_CONF):
        assert not joins.is_small(spark.range(1))
    with settings({"spark.sql.autoBroadcastJoinThreshold": "2m"}):
        assert joins.is_small(spark.range(200_000)) and not joins.is_small(
            spark.range(300_000)
        )
    assert joins.is_small(materialize(spark.range(1000)))
    assert not joins.is_small(spark.range(10**9))
    assert not joins.is_small(spark.range(10**9).groupBy(col("id") % 2).count())


def test_skewed_duplicate_group_lists_all_ids_in_order(spark, settings, monkeypatch):
    monkeypatch.setattr(duplicates, "IDS_PER_RANGE", 1_000)
    df = spark.range(60_000).selectExpr(
        "xxhash64(id) member", "if(id % 3 = 0, NULL, id) part"
    )
    with settings(FORCE_SHUFFLE_CONF):
        groups = duplicates.find_duplicate_groups(
            df, ["part"], "member", "members"
        ).collect()
    expected_ids = sorted(row.member for row in df.filter("part IS NULL").collect())
    assert groups == [(None, 20_000, expected_ids)]


def test_row_numbers_are_contiguous_across_partitions(spark, settings):
    df = spark.range(5000).select(xxhash64("id").alias("key"))
    with settings(FORCE_SHUFFLE_CONF):
        numbered_df, count = assign_row_numbers(
            df, ["key"], "n", where=col("key") % 3 != 0, start=10
        )
    result = sorted(numbered_df.collect())
    assert [n for key, n in result if key % 3] == list(range(10, 10 + count))
    assert {n for key, n in result if key % 3 == 0} == {None}


def test_describe_matches_numpy_across_value_ranges(spark):
    rng = np.random.default_rng(3)
    values = [*rng.integers(-(2**31), 2**31, 500).tolist(), *[7] * 250]
    rows = [("wide", value) for value in [*values, None]] + [
        ("single", 5),
        ("none", None),
    ]
    df = spark.createDataFrame(rows, "name string, v int")
    counts_df = distributions.count_frequencies(df, col("v"), "name")
    actual = {
        name: stats
        for name, *stats in distributions.describe(counts_df, "name").collect()
    }
    quantiles = np.quantile(values, [0, 0.25, 0.5, 0.75, 1])
    assert actual == {
        "wide": pytest.approx(
            [750, np.mean(values), np.std(values, ddof=1), *quantiles]
        ),
        "single": [1, 5.0, None, 5, 5.0, 5.0, 5.0, 5],
    }


def test_single_value_falls_in_middle_bin_and_has_no_density(spark):
    counts_df = spark.sql("SELECT 7 AS value, 3L AS n")
    bins = distributions.compute_histogram(counts_df, 50).collect()
    assert (bins[0].bin_low, bins[-1].bin_high) == (6.5, 7.5)
    assert {row.bin_no: row.frequency for row in bins if row.frequency} == {25: 3}
    assert distributions.estimate_kernel_density(counts_df, 200).isEmpty()


@pytest.mark.parametrize(
    "loser, winner",
    [
        ({"nduplic_n": "1.5", "tp_not": "2", "cs_raca": "1"}, {}),
        (
            {"tp_not": "NA", "dt_digita": "2020-01-01"},
            {"tp_not": " ", "dt_digita": "2021-01-01"},
        ),
        ({"dt_obito": "2019-12-31"}, {"dt_obito": "unreadable"}),
        ({"dt_digita": "01/02/2021"}, {"dt_digita": "20210131"}),
        ({"dt_digita": "unreadable"}, {"dt_digita": "2261-12-31"}),
    ],
    ids=["flag", "completeness", "cleared death date", "typed earlier", "typed at all"],
)
def test_deduplication_keeps_later_record_when_it_ranks_higher(spark, loser, winner):
    base = {"dt_sin_pri": "2020-01-01"}
    rows = [
        base | record | {"row_idx": i}
        for i, record in enumerate([loser, winner, winner])
    ]
    best_df = duplicates.best_records(make_df(spark, RAW_EXPORT, rows))
    assert best_df.select("row_idx", "group_size").collect() == [(1, 3)]


def test_duplicate_estimate_is_accurate_and_partition_invariant_beyond_sketch_size(
    spark,
):
    def estimate(num_partitions):
        df = spark.range(0, 900_000, 1, num_partitions).selectExpr(
            "id % 700000 AS id_municip"
        )
        return duplicates.estimate_duplicate_rate(
            conform_to_schema(df, RAW_EXPORT)
        ).first()

    assert estimate(8) == estimate(3)
    assert estimate(8).distinct_estimate == pytest.approx(700_000, rel=0.01)
