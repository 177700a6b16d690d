"""Jobs that create, reset and seed a store."""

from collections.abc import Sequence

from pyspark.sql import SparkSession

from epiledger.operators.dimensions import absent_from
from epiledger.operators.indicators import headline_figures
from epiledger.plans.kpi import KPI_SNAPSHOT
from epiledger.plans.views import register_views
from epiledger.schema import (
    ANALYSIS_TABLES,
    CLINICAL,
    NOTIFICATIONS,
    STORE_TABLES,
    Table,
)
from epiledger.sources.store import Frames, Store
from epiledger.sources.tables import TableFolder, empty_table


def reset_store(
    spark: SparkSession, location: str, lookups: Frames, num_buckets: int | None = None
) -> Store:
    """Reset the store at ``location`` to twelve empty tables and seed the lookup tables.

    Existing data remains on disk as older versions; nothing is deleted. ``num_buckets`` sets the
    parallelism of joins between the case tables.
    """
    store = Store(spark, location)
    initial_tables = {table: empty_table(spark, table) for table in STORE_TABLES}
    initial_tables[KPI_SNAPSHOT] = headline_figures(
        initial_tables[NOTIFICATIONS], initial_tables[CLINICAL]
    )
    store.reset(initial_tables, num_buckets)
    seed(store, lookups)
    register_views(store)
    return store


def seed(store: Store, lookups: Frames) -> None:
    """Idempotently insert the lookup rows whose keys are not yet in the store."""
    missing_rows = {
        table: absent_from(df, store.read(table), table)
        for table, df in lookups.items()
    }
    store.commit(append=missing_rows)


def copy_into_store(
    source: TableFolder, location: str, tables: Sequence[Table] = ANALYSIS_TABLES
) -> Store:
    """Create a store at ``location`` as a shallow clone of the given tables in a Parquet folder.

    No data is copied: the store references the source files, which must remain in place.
    Later changes are written only to the store.
    """
    store = Store(source.spark, location)
    store.reset_to({table: source.path(table) for table in tables})
    return store
