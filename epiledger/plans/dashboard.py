"""Build the surveillance dashboard tables for all years in one run."""

import logging

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, lit, row_number, struct

from epiledger.functions.weeks import STUDY_YEARS
from epiledger.operators import indicators, states
from epiledger.operators.cases import (
    RESIDENCE_COLUMN,
    join_clinical_cases,
    with_patients,
)
from epiledger.operators.grids import create_categories_df
from epiledger.plans import kpi, views
from epiledger.sources.outputs import Report, write_report
from epiledger.sources.scratch import materialize, scratch_scope
from epiledger.sources.tables import CaseTables

log = logging.getLogger(__name__)

_PANEL_COLUMNS = (
    "nu_ano",
    "sem_pri",
    "classi_fin",
    RESIDENCE_COLUMN,
    "has_patient",
    "cs_sexo",
    "cs_gestant",
    "idade_anos",
)


def _build_overview(years: DataFrame, panels: Report) -> DataFrame:
    """Aggregate the written panels by year so the overview stays consistent with them."""
    top_state = F.min(struct((-col("total_notificacoes")).alias("fewer"), "sg_uf"))[
        "sg_uf"
    ]
    metrics_by_panel = {
        "weekly_series": (
            count("*").alias("weeks"),
            F.sum("total_casos").alias("weekly_cases"),
            F.sum("casos_confirmados").alias("weekly_confirmed"),
        ),
        "state_by_year": (
            count("*").alias("states_with_cases"),
            top_state.alias("top_state"),
        ),
        "trimesters": (
            F.sum("total_gestantes_notificadas").alias("pregnant_at_risk"),
            F.sum("gestantes_confirmadas").alias("pregnant_confirmed"),
        ),
    }
    year_order = row_number().over(Window.orderBy(desc("nu_ano")))
    overview = years.select(
        "nu_ano", year_order.alias("year_order"), "total_notificacoes"
    )
    for panel, metrics in metrics_by_panel.items():
        overview = overview.join(
            panels[panel].groupBy("nu_ano").agg(*metrics), "nu_ano", "left"
        )
    return overview.fillna(0)


def _write_panels(tables: CaseTables, output_dir: str) -> Report:
    """Join the four case tables once, materialize only the needed columns and write the panels."""
    cases_with_geography = join_clinical_cases(tables).join(
        tables.geography, "id_notificacao", "left"
    )
    cases = materialize(
        with_patients(cases_with_geography, tables, "left").select(*_PANEL_COLUMNS)
    )
    patients = cases.filter("has_patient")
    at_risk = indicators.filter_at_risk_pregnancies(
        indicators.count_pregnancies(patients)
    )
    panels = {
        "state_by_year": states.count_cases_by_state_year(cases, tables),
        "age_pyramid": indicators.mirror_pyramid(indicators.age_pyramid(patients)),
        "trimesters": at_risk.dropna(subset="nu_ano"),
        "weekly_series": indicators.count_by_reported_week(cases).dropna(
            subset=["nu_ano", "sem_pri"]
        ),
        "kpi_cards": kpi.get_current_kpis(tables).fillna(0),
        "years": indicators.count_notifications_by_year(tables.notifications),
    }
    return write_report(panels, output_dir)


def build_dashboard(tables: CaseTables, output_dir: str) -> Report:
    """Register the analytic views, then write all panels and a yearly ``overview``.

    If the store has no reported years, the overview falls back to the study years with zero counts.
    """
    views.register_views(tables)
    with scratch_scope(tables.spark):
        panels = _write_panels(tables, output_dir)

    years = panels["years"]
    if years.isEmpty():
        years = create_categories_df(tables.spark, "nu_ano", STUDY_YEARS).withColumn(
            "total_notificacoes", lit(0).cast("bigint")
        )
        if tables.notifications.isEmpty():
            log.warning(
                "The store is empty; the dashboard will fill after the first load."
            )
    derived_tables = {
        "overview": _build_overview(years, panels),
        "top_states": states.get_top_states_per_year(panels["state_by_year"]),
    }
    return write_report(derived_tables, output_dir) | panels
