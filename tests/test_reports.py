"""Test the report jobs' secondary outputs and their handling of an empty store."""

import pytest

from epiledger import schema
from epiledger.operators import integrity, states
from epiledger.plans import dashboard, reports, views
from epiledger.queries import (
    cleaning,
    cleaning_sql,
    exploration,
    exploration_sql,
    profiles,
    seasons,
    surveillance,
    surveillance_sql,
    upkeep,
    upkeep_sql,
)
from epiledger.sources.tables import FrameTables
from tests.comparison import assert_matches_sql


def test_exploration_report_tables_match_standalone_queries(awkward, tmp_path):
    report = reports.explore_export(awkward.raw_export, awkward.states, str(tmp_path))
    statements = {
        "column_profile": exploration_sql.RAW_COLUMN_PROFILE,
        "numeric_summary": exploration_sql.RAW_NUMERIC_SUMMARY,
        "duplicate_flags": exploration_sql.SOURCE_DUPLICATE_FLAG_COUNTS,
        "epidemic_curve": exploration_sql.EPIDEMIC_CURVE_BY_STATE,
        "classification_by_state": exploration_sql.CLASSIFICATION_BY_STATE,
        "pregnancy_status": exploration_sql.PREGNANCY_STATUS_COUNTS,
        "latency_histogram": exploration_sql.LATENCY_HISTOGRAM,
        "latency_density": exploration_sql.LATENCY_DENSITY,
        "ages_by_state": exploration_sql.AGE_BOXPLOT_BY_STATE,
        "missing_race": exploration_sql.MISSING_RACE_BY_STATE,
    }
    for name, statement in statements.items():
        assert_matches_sql(report[name], statement, awkward.folder)


def test_dashboard_panels_and_views_match_sql(spark, awkward, tmp_path):
    panels = dashboard.build_dashboard(awkward, str(tmp_path))
    assert_matches_sql(
        panels["top_states"], surveillance_sql.TOP_STATES_PER_YEAR, awkward.folder
    )
    assert_matches_sql(
        panels["age_pyramid"], surveillance_sql.MIRRORED_AGE_PYRAMID, awkward.folder
    )
    assert_matches_sql(
        spark.sql(
            f"SELECT * FROM {views.WEEKLY_SERIES_VIEW} WHERE nu_ano = :year",
            {"year": 2021},
        ),
        f"SELECT * FROM ({surveillance_sql.WEEKLY_CASES_REPORTED}) WHERE nu_ano = 2021",
        awkward.folder,
    )


def test_sql_functions_match_operators(spark, awkward):
    views.register_functions(awkward)
    decoded_df = awkward.raw_export.selectExpr(
        "row_idx", "fn_decodifica_idade_anos(nu_idade_n) age"
    )
    ages_sql = f"SELECT row_idx, insert_age AS age FROM ({cleaning_sql.DECODE_AGES})"
    assert_matches_sql(decoded_df, ages_sql, awkward.folder)
    duplicate_groups_df = spark.sql("SELECT * FROM fn_detecta_duplicatas()")
    assert_matches_sql(
        duplicate_groups_df, upkeep_sql.STORED_DUPLICATE_GROUPS, awkward.folder
    )
    for state in ("AA", "absent"):
        summary_df = spark.sql(
            f"SELECT * FROM fn_resumo_epidemiologico('{state}', 2021)"
        )
        assert (
            summary_df.collect()
            == states.summarize_state_year(awkward, state, 2021).collect()
        )


def test_sample_finds_complete_cases_when_lowest_ids_are_incomplete(awkward):
    table_dfs = {table: awkward.read(table) for table in schema.AUDITED_TABLES}
    table_dfs[schema.CLINICAL] = awkward.clinical.filter("id_notificacao > 2000")
    assert_matches_sql(
        integrity.get_sample_cases(FrameTables(table_dfs)),
        f"""SELECT {", ".join(integrity.SAMPLE_COLUMNS)} FROM ({upkeep_sql.DENORMALIZED_CASES})
        WHERE id_notificacao > 2000 ORDER BY id_notificacao LIMIT 5""",
        awkward.folder,
    )


def test_state_filter_does_not_change_ranking(awkward, tmp_path):
    report = reports.write_state_trends_report(
        awkward, str(tmp_path), only=["BB", "absent"]
    )
    assert {row.sg_uf for row in report["state_by_year"].collect()} == {"BB"}
    assert_matches_sql(
        report["ranking"], surveillance_sql.STATE_TREND_REPORT, awkward.folder
    )


def test_state_year_summary_always_returns_one_row(awkward):
    assert states.summarize_state_year(awkward, "absent", 2021).collect() == [
        (0, 0, 0, 0, None)
    ]
    assert_matches_sql(
        states.summarize_state_year(awkward, "AA", 2021),
        f"""SELECT * EXCLUDE (sg_uf, nu_ano) FROM ({surveillance_sql.EPIDEMIOLOGICAL_SUMMARY})
        WHERE sg_uf = 'AA' AND nu_ano = 2021""",
        awkward.folder,
    )


def test_case_table_year_partition_can_be_read_directly(spark, awkward, tmp_path):
    cases_df = reports.write_case_table(awkward, str(tmp_path / "cases"))
    partition_df = spark.read.parquet(str(tmp_path / "cases" / "nu_ano=2021"))
    assert 0 < partition_df.count() == cases_df.filter("nu_ano = 2021").count()


def test_dashboard_logs_empty_store_and_returns_study_years(
    spark, empty_folder, caplog
):
    overview_df = surveillance.surveillance_dashboard(spark, empty_folder).orderBy(
        "year_order"
    )
    assert overview_df.collect() == [
        (2027 - order, order, 0, 0, 0, 0, 0, None, 0, 0) for order in range(1, 10)
    ]
    assert "store is empty" in caplog.text


@pytest.mark.parametrize(
    "query, expected",
    [
        (cleaning.clinical_repair_counts, [(0,) * 6]),
        (exploration.exploratory_report, [(0, 0, 0, None, 0, 0, None, None, None)]),
        (upkeep.post_load_check, [(*(0,) * 11, True)]),
        (upkeep.kpi_snapshot_refresh, [(0, 0, 0, None, 0.0)]),
        (cleaning.csv_export_read, []),
        (upkeep.validated_insert, []),
        (upkeep.apply_case_changes, []),
        (upkeep.stored_duplicate_cleanup, []),
        (upkeep.store_quality_report, []),
        (seasons.reported_week_analysis, []),
        (seasons.seasonality_report, []),
        (seasons.national_forecast, []),
        (seasons.forecast_backtest, []),
        (profiles.clusters_for_chosen_k, []),
        (profiles.municipality_clustering, []),
        (profiles.silhouette_scores, []),
    ],
)
def test_query_handles_empty_tables(spark, empty_folder, query, expected):
    assert query(spark, empty_folder).collect() == expected
