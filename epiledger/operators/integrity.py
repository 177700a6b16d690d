"""Integrity checks for the constraints that a relational database would enforce."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, when, zeroifnull

from epiledger.operators.audit import INSERT
from epiledger.operators.cases import join_complete_cases
from epiledger.operators.grids import combine_single_rows
from epiledger.schema import (
    AUDIT,
    CASE_KEY,
    FOREIGN_KEYS,
    PATIENTS,
    TRACEABILITY,
    ForeignKey,
    Table,
)
from epiledger.sources.tables import CaseTables

SAMPLE_COLUMNS = (
    "id_notificacao",
    "id_paciente",
    "idade_anos",
    "dt_notificacao",
    "classi_fin",
    "id_municipio_not",
)


def _find_orphans_for_foreign_key(fk: ForeignKey, tables: CaseTables) -> DataFrame:
    """Find one foreign key's orphaned values, aggregating before the join to avoid skew."""
    fk_col = col(fk.column)
    value_counts = (
        tables.read(fk.table).filter(fk_col.isNotNull()).groupBy(fk_col).count()
    )
    target_keys = tables.read(fk.target).select(col(fk.target.key[0]).alias(fk.column))
    return value_counts.join(target_keys, fk.column, "left_anti").select(
        lit(fk.table.title).alias("table_name"),
        lit(fk.column).alias("column_name"),
        fk_col.cast("string").alias("missing_value"),
        col("count").alias("row_count"),
    )


def find_orphan_keys(tables: CaseTables) -> DataFrame:
    """Return each foreign key value missing from its referenced table, with its row count."""
    foreign_keys = (
        fk for fk in FOREIGN_KEYS if {fk.table, fk.target} <= set(tables.layout)
    )
    return reduce(
        DataFrame.unionByName,
        (_find_orphans_for_foreign_key(fk, tables) for fk in foreign_keys),
    )


def _check_primary_key(table: Table, tables: CaseTables) -> DataFrame:
    key = col(table.key[0])
    row_count = col("count")
    return (
        tables.read(table)
        .groupBy(key)
        .count()
        .agg(
            lit(table.title).alias("table_name"),
            zeroifnull(F.sum(row_count)).alias("row_count"),
            zeroifnull(F.sum(when(key.isNull(), row_count))).alias("null_keys"),
            count_if(key.isNotNull() & (row_count > 1)).alias("repeated_keys"),
        )
    )


def check_primary_keys(tables: CaseTables) -> DataFrame:
    """Count the rows, null primary keys and duplicated primary key values in each table."""
    checks = (_check_primary_key(table, tables) for table in tables.layout)
    is_valid = col("null_keys") + col("repeated_keys") == 0
    return reduce(DataFrame.unionByName, checks).withColumn("is_sound", is_valid)


def count_table_rows(tables: CaseTables) -> DataFrame:
    """Return the row count of each table."""
    counts = (
        tables.read(table).agg(lit(table.name), F.count("*")) for table in tables.layout
    )
    return reduce(DataFrame.union, counts).toDF("table_name", "row_count")


def get_max_row_count(tables: CaseTables) -> int:
    """Return the row count of the largest table."""
    return max(row.row_count for row in count_table_rows(tables).collect())


def build_health_summary(tables: CaseTables) -> DataFrame:
    """Summarize table sizes, joined cases, non-null ages and duplicate groups in one row."""
    dfs_by_metric = {
        f"{table.title}_rows": tables.read(table) for table in tables.layout
    }
    case_key_counts = join_complete_cases(tables).groupBy(*CASE_KEY).count()
    metrics = [
        *(df.agg(F.count("*").alias(name)) for name, df in dfs_by_metric.items()),
        tables.patients.agg(F.count("idade_anos").alias("patients_with_age")),
        case_key_counts.agg(
            zeroifnull(F.sum("count")).alias("joined_cases"),
            count_if(col("count") > 1).alias("duplicate_groups"),
        ),
    ]
    return combine_single_rows(metrics).select(
        *dfs_by_metric,
        "joined_cases",
        "patients_with_age",
        "duplicate_groups",
        (col("duplicate_groups") == 0).alias("is_clean"),
    )


def get_sample_cases(tables: CaseTables, count: int = 5) -> DataFrame:
    """Return the complete cases with the lowest IDs, as a sanity check that the tables join."""
    return (
        join_complete_cases(tables)
        .select(*SAMPLE_COLUMNS)
        .orderBy("id_notificacao")
        .limit(count)
    )


def _count_rows_per_key(key: str, **dfs: DataFrame) -> DataFrame:
    tagged_dfs = (df.select(key, lit(name).alias("part")) for name, df in dfs.items())
    counts = (count_if(col("part") == name).alias(name) for name in dfs)
    return reduce(DataFrame.union, tagged_dfs).groupBy(key).agg(*counts)


def reconcile_row_counts(store: CaseTables) -> DataFrame:
    """Count a store's notifications and their related rows in every other table, by year.

    After a correct load all counts match, except that each case has four insert audit rows.
    """
    case_key = "id_notificacao"
    patient_key = "id_paciente"
    inserts_df = store.read(AUDIT).filter(col("tipo_operacao") == INSERT)
    is_patient_entry = col("nome_tabela") == PATIENTS.name
    traceability_df = store.read(TRACEABILITY)
    patient_counts = _count_rows_per_key(
        patient_key,
        patient_rows=store.patients,
        patient_entries=inserts_df.filter(is_patient_entry).withColumnRenamed(
            "row_key", patient_key
        ),
    )
    case_counts = _count_rows_per_key(
        case_key,
        clinical_rows=store.clinical,
        geography_rows=store.geography,
        traceability_rows=traceability_df,
        source_rows=traceability_df.groupBy("load_name", "row_idx").agg(
            F.min(case_key).alias(case_key)
        ),
        audit_rows=inserts_df.filter(~is_patient_entry).withColumnRenamed(
            "row_key", case_key
        ),
    )
    count_columns = (*patient_counts.columns[1:], *case_counts.columns[1:])
    return (
        store.notifications.join(case_counts, case_key, "left")
        .join(patient_counts, patient_key, "left")
        .groupBy("nu_ano")
        .agg(
            F.count("*").alias("notification_rows"),
            *(zeroifnull(F.sum(name)).alias(name) for name in count_columns),
        )
        .withColumn("audit_rows", col("audit_rows") + col("patient_entries"))
        .drop("patient_entries")
    )
