"""Check physical plans for performance regressions that only become noticeable at scale."""

import re

import pytest
from pyspark.sql.functions import col

from epiledger.operators import cases, duplicates, records, series, states
from epiledger.schema import CLINICAL, GEOGRAPHY, NOTIFICATIONS

JVM_COMPILE_LIMIT = 8000


@pytest.fixture
def explained(capsys):
    def capture_plan(df, mode="simple"):
        df.explain(mode)
        return capsys.readouterr().out

    return capture_plan


def test_weekly_series_prunes_columns_and_pushes_down_date_filter(awkward, explained):
    plan = explained(series.count_national_weekly_cases(awkward), "formatted")
    assert "GreaterThanOrEqual(dt_sin_pri,2018-01-01)" in plan
    assert set(re.findall("ReadSchema: struct<(.*)>", plan)) == {
        "id_notificacao:bigint",
        "id_notificacao:bigint,dt_sin_pri:date,classi_fin:int",
    }


def test_year_filter_is_pushed_down(awkward, explained):
    assert "EqualTo(nu_ano,2021)" in explained(
        states.summarize_state_year(awkward, "AA", 2021), "formatted"
    )


def test_deduplication_partially_aggregates_before_single_shuffle(awkward, explained):
    _, map_side_plan = explained(duplicates.best_records(awkward.raw_export)).split(
        "Exchange"
    )
    assert "partial_min" in map_side_plan


@pytest.mark.parametrize("clean", [records.with_parsed_fields])
def test_cleaning_codegen_stays_within_jit_method_size_limit(
    awkward, settings, explained, clean
):
    with settings({"spark.sql.adaptive.enabled": "false"}):
        code = explained(clean(awkward.raw_export), "codegen")
    assert "Python" not in code
    assert (
        max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", code))) < JVM_COMPILE_LIMIT
    )


def test_bucketed_cases_join_without_shuffle(
    awkward, awkward_store, settings, explained
):
    awkward_store.compact(NOTIFICATIONS, CLINICAL, GEOGRAPHY, buckets=4)
    with settings({"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        joined_df = cases.join_cases_with_geography(awkward_store)
        assert "Exchange" not in explained(joined_df)
        assert sorted(joined_df.collect()) == sorted(
            cases.join_cases_with_geography(awkward).collect()
        )

    new_rows_df = awkward.clinical.withColumn("id_notificacao", -col("id_notificacao"))
    awkward_store.commit(append={CLINICAL: new_rows_df})
    assert awkward_store.clinical.count() == 2 * awkward.clinical.count()
