"""National and state-level surveillance metrics for the stored cases."""

from pyspark.sql import DataFrame, SparkSession

from epiledger.operators import cases, indicators, states
from epiledger.plans import dashboard, reports
from epiledger.sources.scratch import new_scratch_path
from epiledger.sources.tables import TableFolder


def surveillance_dashboard(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the views, write every dashboard panel and return the yearly overview."""
    output_path = new_scratch_path(spark, "dashboard")
    return dashboard.build_dashboard(TableFolder(spark, folder), output_path)[
        "overview"
    ]


def weekly_cases_reported(spark: SparkSession, folder: str) -> DataFrame:
    """Count notified and confirmed cases by reported year and symptom onset week."""
    return indicators.count_by_reported_week(
        cases.join_clinical_cases(TableFolder(spark, folder))
    )


def age_pyramid(spark: SparkSession, folder: str) -> DataFrame:
    """Count confirmed cases by sex and age band."""
    return indicators.age_pyramid(
        cases.join_cases_with_patients(TableFolder(spark, folder))
    )


def mirrored_age_pyramid(spark: SparkSession, folder: str) -> DataFrame:
    """Return the age pyramid with negated male counts, so men plot left and women right."""
    return indicators.mirror_pyramid(age_pyramid(spark, folder))


def pregnancy_surveillance(spark: SparkSession, folder: str) -> DataFrame:
    """Count notified and confirmed cases in pregnant women by year and trimester."""
    return indicators.count_pregnancies(
        cases.join_cases_with_patients(TableFolder(spark, folder))
    )


def approx_latency_quartiles(spark: SparkSession, folder: str) -> DataFrame:
    """Compute approximate reporting latency quartiles for each reporting municipality."""
    return indicators.compute_latency_quartiles(
        cases.join_cases_with_geography(TableFolder(spark, folder))
    )


def cases_by_state_year(spark: SparkSession, folder: str) -> DataFrame:
    """Count notified and confirmed cases by state of residence and year."""
    return states.count_by_state_year(TableFolder(spark, folder))


def epidemiological_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Return case counts, deaths and the case fatality rate for every state and year."""
    return states.summarize_all_state_years(TableFolder(spark, folder))


def top_states_per_year(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top ten states by notification count for each year."""
    return states.get_top_states_per_year(cases_by_state_year(spark, folder))


def top_state_trends(spark: SparkSession, folder: str) -> DataFrame:
    """Return yearly confirmed case counts for the top five states by total confirmed cases."""
    return states.get_top_state_trends(cases_by_state_year(spark, folder))


def state_year_heatmap(spark: SparkSession, folder: str) -> DataFrame:
    """Return confirmed case counts for every combination of state and year."""
    return states.build_heatmap(cases_by_state_year(spark, folder))


def state_trend_report(spark: SparkSession, folder: str) -> DataFrame:
    """Write the yearly state tables and return the ranking by confirmed cases."""
    return reports.write_state_trends_report(
        TableFolder(spark, folder), new_scratch_path(spark, "states")
    )["ranking"]
