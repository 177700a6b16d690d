"""Case counts by state of residence and year, and the rankings and grids derived from them."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, dense_rank, desc, row_number

from epiledger.functions.labels import DISCARDED, died_of_disease, is_confirmed
from epiledger.functions.rates import rounded_percentage
from epiledger.operators.cases import (
    RESIDENCE_COLUMN,
    join_clinical_cases,
    count_by_state,
    join_cases_with_geography,
    get_residence_lookup,
)
from epiledger.operators.grids import fill_grid, cross_join_chart_rows, rank_by
from epiledger.operators.joins import broadcast_if_small
from epiledger.sources.tables import CaseTables

TOP_STATES = 5


def count_by_state_year(tables: CaseTables) -> DataFrame:
    """Count notified and confirmed cases by state of residence and reported year."""
    return count_cases_by_state_year(join_cases_with_geography(tables), tables)


def count_cases_by_state_year(cases: DataFrame, tables: CaseTables) -> DataFrame:
    """Compute ``count_by_state_year`` for any cases with residence, year and classification."""
    return count_by_state(
        cases,
        tables,
        ["nu_ano"],
        total_notificacoes=count("*"),
        casos_confirmados=count_if(is_confirmed()),
    )


def _count_outcomes(cases: DataFrame, tables: CaseTables) -> DataFrame:
    return count_by_state(
        cases,
        tables,
        ["nu_ano"],
        total_notificacoes=count("*"),
        casos_confirmados=count_if(is_confirmed()),
        casos_descartados=count_if(col("classi_fin") == DISCARDED),
        obitos=count_if(died_of_disease()),
        confirmed_deaths=count_if(is_confirmed() & died_of_disease()),
    )


def _with_case_fatality_rate(counts: DataFrame) -> DataFrame:
    rate = rounded_percentage(col("confirmed_deaths"), col("casos_confirmados"))
    return (
        counts.fillna(0)
        .withColumn("taxa_letalidade_pct", rate)
        .drop("confirmed_deaths")
    )


def summarize_all_state_years(tables: CaseTables) -> DataFrame:
    """Return cases, deaths and case fatality rate per state and reported year, zero-filling gaps."""
    years = tables.notifications.select("nu_ano").dropna().distinct()
    grid = cross_join_chart_rows(years, tables.states.select("sg_uf"))
    counts = _count_outcomes(join_cases_with_geography(tables), tables)
    return _with_case_fatality_rate(grid.join(counts, ["sg_uf", "nu_ano"], "left"))


def summarize_state_year(tables: CaseTables, state: str, year: int) -> DataFrame:
    """Compute the ``summarize_all_state_years`` metrics for one state and year.

    Always returns exactly one row, even for an unknown state or year.
    """
    selected_state = tables.states.filter(col("sg_uf") == state)
    municipalities = broadcast_if_small(
        get_residence_lookup(tables).join(selected_state, "id_uf", "left_semi")
    )
    residents = tables.geography.join(municipalities, RESIDENCE_COLUMN, "left_semi")
    cases = (
        join_clinical_cases(tables)
        .filter(col("nu_ano") == year)
        .join(residents, "id_notificacao")
    )
    counts = _count_outcomes(cases, tables)
    metric_columns = counts.drop("sg_uf", "nu_ano").columns
    return _with_case_fatality_rate(
        counts.agg(*(F.sum(name).alias(name) for name in metric_columns))
    )


def filter_states(counts: DataFrame, states: Sequence[str]) -> DataFrame:
    """Filter to the given states, or return all rows if ``states`` is empty."""
    return counts.filter(col("sg_uf").isin(*states)) if states else counts


def get_top_states_per_year(counts: DataFrame, top: int = 10) -> DataFrame:
    """Return each year's top states by notification count from ``count_by_state_year`` output."""
    rank_window = Window.partitionBy("nu_ano").orderBy(
        desc("total_notificacoes"), "sg_uf"
    )
    return (
        counts.filter(col("nu_ano").isNotNull())
        .withColumn("state_rank", row_number().over(rank_window))
        .filter(col("state_rank") <= top)
        .select(
            "nu_ano", "state_rank", "sg_uf", "total_notificacoes", "casos_confirmados"
        )
    )


def rank_states(counts: DataFrame) -> DataFrame:
    """Rank states by confirmed cases across all years from ``count_by_state_year`` output."""
    totals = counts.groupBy("sg_uf").agg(
        F.sum("total_notificacoes").alias("total_notificacoes"),
        F.sum("casos_confirmados").alias("casos_confirmados"),
        F.min("nu_ano").alias("first_year"),
        F.max("nu_ano").alias("last_year"),
    )
    return totals.withColumn(
        "state_rank", rank_by("casos_confirmados", "sg_uf")
    ).select(
        "sg_uf",
        "total_notificacoes",
        "casos_confirmados",
        "state_rank",
        (col("state_rank") <= TOP_STATES).alias("is_top5"),
        "first_year",
        "last_year",
    )


def with_state_rank(counts: DataFrame) -> DataFrame:
    """Add ``state_total`` (confirmed cases) and ``state_rank`` to counts by state and period."""
    total = F.sum("casos_confirmados").over(Window.partitionBy("sg_uf"))
    rank = dense_rank().over(Window.orderBy(desc("state_total"), "sg_uf"))
    return counts.withColumn("state_total", total).withColumn("state_rank", rank)


def get_top_state_trends(counts: DataFrame, top: int = TOP_STATES) -> DataFrame:
    """Return yearly confirmed cases for the states with the most confirmed cases overall."""
    return (
        with_state_rank(counts)
        .filter(col("state_rank") <= top)
        .select("sg_uf", "nu_ano", "state_rank", "casos_confirmados")
    )


def build_heatmap(counts: DataFrame) -> DataFrame:
    """Build a dense state-by-year grid of confirmed cases, with states ranked by their total."""
    counts_with_year = counts.filter(col("nu_ano").isNotNull())
    grid = fill_grid(counts_with_year, ["sg_uf"], "nu_ano", "casos_confirmados")
    return with_state_rank(grid).withColumnRenamed("state_rank", "state_order")
