"""Materialized KPI snapshot that lets dashboards avoid scanning the case tables."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import zeroifnull

from epiledger.operators.indicators import headline_figures
from epiledger.schema import Table
from epiledger.sources.store import Store
from epiledger.sources.tables import CaseTables

KPI_SNAPSHOT = Table(
    "mvw_kpi_cards",
    """total_notificacoes bigint, total_confirmados bigint, total_obitos bigint,
    taxa_letalidade_pct double""",
    key_size=0,
)


def refresh_snapshot(store: Store) -> None:
    """Recompute the KPIs and overwrite the snapshot."""
    store.commit(
        replace={KPI_SNAPSHOT: headline_figures(store.notifications, store.clinical)}
    )


def read_kpi_cards(store: Store) -> DataFrame:
    """Read the KPIs as of the last refresh; ``taxa_letalidade_card`` is 0 when the rate is null."""
    snapshot = store.read(KPI_SNAPSHOT)
    return snapshot.withColumn(
        "taxa_letalidade_card", zeroifnull("taxa_letalidade_pct")
    )


def get_current_kpis(tables: CaseTables) -> DataFrame:
    """Return the KPI snapshot if it exists, otherwise compute the KPIs from the case tables."""
    if isinstance(tables, Store) and tables.changed_in(KPI_SNAPSHOT):
        return tables.read(KPI_SNAPSHOT)
    return headline_figures(tables.notifications, tables.clinical)
