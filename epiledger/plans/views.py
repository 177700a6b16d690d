"""Register the tables, analytic views and SQL functions for use with ``spark.sql``."""

from pyspark.sql import DataFrame

from epiledger.operators import duplicates, indicators, states
from epiledger.operators.cases import (
    join_clinical_cases,
    join_cases_with_patients,
    join_complete_cases,
)
from epiledger.plans.kpi import KPI_SNAPSHOT, get_current_kpis
from epiledger.schema import CASE_KEY
from epiledger.sources.store import Store
from epiledger.sources.tables import CaseTables

WEEKLY_SERIES_VIEW = "vw_serie_temporal_semanal"
STATE_YEAR_VIEW = "vw_casos_uf_ano"
AGE_PYRAMID_VIEW = "vw_piramide_etaria"
PREGNANCIES_VIEW = "vw_vigilancia_gestantes"
PREGNANCIES_AT_RISK_VIEW = "vw_vigilancia_gestantes_risco"

# SQL equivalents of ``ages.decode_age_for_insert``, ``states.summarize_state_year`` and
# duplicate detection on stored cases.
_SQL_FUNCTIONS = (
    """fn_decodifica_idade_anos(code STRING) RETURNS INT
    RETURN CASE WHEN length(code) >= 4 AND left(code, 4) RLIKE r'^[1-4] *[+-]?[0-9]+ *\\z'
        THEN if(left(code, 1) = '4', try_cast(substr(code, 2, 3) AS INT), 0) END""",
    """fn_resumo_epidemiologico(uf STRING, ano INT) RETURNS TABLE
    RETURN SELECT zeroifnull(max(total_notificacoes)) AS total_notificacoes,
        zeroifnull(max(casos_confirmados)) AS casos_confirmados,
        zeroifnull(max(casos_descartados)) AS casos_descartados,
        zeroifnull(max(obitos)) AS obitos, max(taxa_letalidade_pct) AS taxa_letalidade_pct
    FROM state_year_summaries WHERE sg_uf = uf AND nu_ano = ano""",
    "fn_detecta_duplicatas() RETURNS TABLE RETURN SELECT * FROM duplicate_groups",
)


def register_views(tables: CaseTables) -> dict[str, DataFrame]:
    """Register the five analytic views and the KPI view as temp views and return them by name.

    The views are pinned to the store version of ``tables`` and support parameterized queries:
    ``spark.sql("SELECT * FROM vw_casos_uf_ano WHERE nu_ano = :year", {"year": 2024})``.
    """
    pregnancies = indicators.count_pregnancies(join_cases_with_patients(tables))
    views = {
        WEEKLY_SERIES_VIEW: indicators.count_by_reported_week(
            join_clinical_cases(tables)
        ),
        STATE_YEAR_VIEW: states.count_by_state_year(tables),
        AGE_PYRAMID_VIEW: indicators.age_pyramid(join_cases_with_patients(tables)),
        PREGNANCIES_VIEW: pregnancies,
        PREGNANCIES_AT_RISK_VIEW: indicators.filter_at_risk_pregnancies(pregnancies),
        KPI_SNAPSHOT.name: get_current_kpis(tables),
    }
    for name, view in views.items():
        view.createOrReplaceTempView(name)
    return views


def register_tables(tables: CaseTables) -> None:
    """Register each table as a temp view under its name in the store, such as ``tb_notificacao``."""
    auxiliary_tables = tables.written_tables() if isinstance(tables, Store) else []
    for name, table in {
        table.name: table for table in (*auxiliary_tables, *tables.layout)
    }.items():
        tables.read(table).createOrReplaceTempView(name)


def register_functions(tables: CaseTables) -> None:
    """Register SQL functions for age decoding, state-year summaries and duplicate detection."""
    states.summarize_all_state_years(tables).createOrReplaceTempView(
        "state_year_summaries"
    )
    duplicates.find_duplicate_groups(
        join_complete_cases(tables),
        CASE_KEY,
        "id_notificacao",
        "ids_notificacao",
        keep=lambda df: df,
    ).createOrReplaceTempView("duplicate_groups")
    for definition in _SQL_FUNCTIONS:
        tables.spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {definition}")


def run_sql(tables: CaseTables, statement: str, **parameters) -> DataFrame:
    """Run Spark SQL over the tables, views and functions, binding ``:name`` to ``parameters``."""
    register_tables(tables)
    register_views(tables)
    register_functions(tables)
    return tables.spark.sql(statement, args=parameters)
