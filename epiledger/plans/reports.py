"""Descriptive reports. Each aggregates the cases once and derives all its tables from the result."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, count, count_if

from epiledger.functions.labels import in_trimester, is_female
from epiledger.operators import duplicates, exploration, profiling, series, states
from epiledger.operators.cases import build_wide_cases
from epiledger.operators.grids import combine_single_rows
from epiledger.operators.records import parse_fields
from epiledger.operators.series import SeriesPeriod
from epiledger.session import run_concurrently
from epiledger.sources.outputs import Report, write_report, write_table
from epiledger.sources.scratch import materialize, scratch_scope
from epiledger.sources.tables import CaseTables

log = logging.getLogger(__name__)

_EXPLORATION_FIELDS = (
    "dt_sin_pri",
    "sg_uf_not",
    "nduplic_n",
    "classi_fin",
    "cs_sexo",
    "cs_gestant",
    "cs_raca",
    "idade_anos",
    "latency_days",
)


def _build_exploration_summary(
    deduplicated: DataFrame, records: DataFrame
) -> DataFrame:
    record_counts = records.agg(
        count("*").alias("rows_analysed"),
        count_if(is_female() & in_trimester()).alias("pregnant_women"),
    )
    mean_missing_pct = avg("missing_pct").alias("mean_missing_race_pct")
    missing_race = exploration.missing_race(records).agg(mean_missing_pct)
    return combine_single_rows(
        [
            duplicates.summarize_deduplication(deduplicated),
            record_counts,
            exploration.summarize_latency(records),
            missing_race,
        ]
    )


def explore_export(raw: DataFrame, state_lookup: DataFrame, folder: str) -> Report:
    """Write all exploratory tables for a raw export, plus a single-row ``headline`` summary."""
    with scratch_scope(raw.sparkSession):
        fields = parse_fields(*_EXPLORATION_FIELDS)
        deduplicated, value_counts = run_concurrently(
            raw.sparkSession,
            [
                lambda: materialize(
                    duplicates.best_records(raw, *fields).drop("group_key")
                ),
                lambda: materialize(profiling.count_raw_values(raw)),
            ],
        )
        records = deduplicated.filter(
            exploration.is_in_analysis_period(col("dt_sin_pri"))
        )
        report_tables = {
            "headline": _build_exploration_summary(deduplicated, records),
            "numeric_summary": profiling.numeric_summary(
                profiling.count_numeric_values(value_counts)
            ),
            "epidemic_curve": exploration.epidemic_curve(records, state_lookup),
            "column_profile": profiling.column_profile(value_counts),
            "duplicate_flags": exploration.count_duplicate_flags(records),
            "classification_by_state": exploration.classification_by_state(records),
            "pregnancy_status": exploration.pregnancy_status(records),
            "latency_histogram": exploration.latency_histogram(records),
            "latency_density": exploration.latency_density(records),
            "ages_by_state": exploration.compute_age_boxplot(records),
            "missing_race": exploration.missing_race(records),
        }
        return write_report(report_tables, folder)


def write_seasonality_report(
    tables: CaseTables, folder: str, period: SeriesPeriod = SeriesPeriod()
) -> Report:
    """Write the national weekly series, its seasonal tables and its decomposition."""
    weekly = write_table(period.national_series(tables), f"{folder}/weekly_series")
    report_tables = {
        "totals": series.totals(weekly),
        "monthly_distribution": series.compute_monthly_boxplot(weekly),
        "week_by_year": series.pivot_weeks_by_year(weekly, period.years),
        "decomposition": series.decompose(series.fill_missing_weeks(weekly)),
    }
    report = write_report(report_tables, folder)
    if report["decomposition"].filter(col("trend").isNotNull()).isEmpty():
        log.warning(
            "The series spans under two years, which is too short to decompose."
        )
    return {"weekly_series": weekly, **report}


def write_state_trends_report(
    tables: CaseTables, folder: str, only: Sequence[str] = ()
) -> Report:
    """Write the state ranking and the yearly tables; ``only`` filters the state-by-year table."""
    with scratch_scope(tables.spark):
        counts = materialize(states.count_by_state_year(tables))
        report_tables = {
            "ranking": states.rank_states(counts),
            "state_by_year": states.filter_states(counts, only),
            "heatmap": states.build_heatmap(counts),
            "top_state_trends": states.get_top_state_trends(counts),
        }
        report = write_report(report_tables, folder)
    log.info("%d states have cases", report["ranking"].count())
    return report


def write_case_table(tables: CaseTables, path: str) -> DataFrame:
    """Write one denormalized row per case, partitioned by year to allow partition pruning."""
    return write_table(build_wide_cases(tables), path, ["nu_ano"])
