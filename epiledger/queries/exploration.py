"""Exploratory analysis queries for a raw export, before it is loaded."""

from pyspark.sql import DataFrame, SparkSession

from epiledger.operators import exploration, profiling
from epiledger.plans import reports
from epiledger.sources.scratch import new_scratch_path
from epiledger.sources.tables import TableFolder


def _read_analysis_records(spark: SparkSession, folder: str, *fields: str) -> DataFrame:
    return exploration.select_analysis_records(
        TableFolder(spark, folder).raw_export, *fields
    )


def _read_numeric_counts(spark: SparkSession, folder: str) -> DataFrame:
    raw = TableFolder(spark, folder).raw_export
    return profiling.count_numeric_values(
        profiling.count_raw_values(raw, profiling.NUMERIC_FIELDS)
    )


def exploratory_report(spark: SparkSession, folder: str) -> DataFrame:
    """Write all exploratory tables and return the summary metrics."""
    tables = TableFolder(spark, folder)
    output_path = new_scratch_path(spark, "exploration")
    return reports.explore_export(tables.raw_export, tables.states, output_path)[
        "headline"
    ]


def raw_column_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Return the completeness and inferred type of each column."""
    raw = TableFolder(spark, folder).raw_export
    return profiling.column_profile(profiling.count_raw_values(raw))


def raw_numeric_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Compute exact descriptive statistics for each numeric column."""
    return profiling.numeric_summary(_read_numeric_counts(spark, folder))


def approx_numeric_quartiles(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the minimum, maximum and approximate quartiles of each numeric column."""
    return profiling.compute_numeric_quartiles(_read_numeric_counts(spark, folder))


def source_duplicate_flag_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count deduplicated records by the source system's duplicate flag."""
    return exploration.count_duplicate_flags(
        _read_analysis_records(spark, folder, "nduplic_n")
    )


def epidemic_curve_by_state(spark: SparkSession, folder: str) -> DataFrame:
    """Compute smoothed monthly epidemic curves for the top five reporting states and the rest."""
    records = _read_analysis_records(spark, folder, "sg_uf_not", "dt_sin_pri")
    return exploration.epidemic_curve(records, TableFolder(spark, folder).states)


def classification_by_state(spark: SparkSession, folder: str) -> DataFrame:
    """Count notifications by reporting state and final classification."""
    return exploration.classification_by_state(
        _read_analysis_records(spark, folder, "sg_uf_not", "classi_fin")
    )


def pregnancy_status_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count notifications of female patients by pregnancy status."""
    return exploration.pregnancy_status(
        _read_analysis_records(spark, folder, "cs_sexo", "cs_gestant")
    )


def missing_race_by_state(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the rate of missing race values for each reporting state."""
    return exploration.missing_race(
        _read_analysis_records(spark, folder, "sg_uf_not", "cs_raca")
    )


def age_boxplot_by_state(spark: SparkSession, folder: str) -> DataFrame:
    """Compute age quartiles, whiskers and outliers for each reporting state."""
    return exploration.compute_age_boxplot(
        _read_analysis_records(spark, folder, "sg_uf_not", "idade_anos")
    )


def latency_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Compute a 50-bin histogram of the delay from symptom onset to notification."""
    return exploration.latency_histogram(
        _read_analysis_records(spark, folder, "latency_days")
    )


def latency_density(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the smoothed density of the delay from symptom onset to notification."""
    return exploration.latency_density(
        _read_analysis_records(spark, folder, "latency_days")
    )
