"""Validation, maintenance and audit queries for stored cases."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when, zeroifnull

from epiledger.operators import changes, duplicates, integrity, rules
from epiledger.operators.cases import join_complete_cases
from epiledger.plans import kpi, maintenance, reports, stores, verification
from epiledger.schema import AUDIT, CASE_CHANGES, CASE_KEY, SUBMISSIONS
from epiledger.session import limit_task_size
from epiledger.sources.scratch import materialize, new_scratch_path
from epiledger.sources.store import Store
from epiledger.sources.tables import TableFolder


def _create_working_copy(source: TableFolder) -> Store:
    return stores.copy_into_store(source, new_scratch_path(source.spark, "store"))


def post_load_check(spark: SparkSession, folder: str) -> DataFrame:
    """Count table rows, joinable cases, non-null ages and remaining duplicate groups in one row."""
    return verification.check_load(
        TableFolder(spark, folder), new_scratch_path(spark, "check")
    )["summary"]


def foreign_key_orphans(spark: SparkSession, folder: str) -> DataFrame:
    """Validate all keys and return the orphaned foreign key values."""
    return verification.check_keys(
        TableFolder(spark, folder), new_scratch_path(spark, "keys")
    )["orphans"]


def primary_key_check(spark: SparkSession, folder: str) -> DataFrame:
    """Check whether each table's primary key is non-null and unique."""
    tables = TableFolder(spark, folder)
    with limit_task_size(spark, integrity.get_max_row_count(tables)):
        return materialize(integrity.check_primary_keys(tables))


def stored_clinical_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Return code domain and consistency rule violations in the stored clinical rows."""
    validated_df = rules.with_findings(
        TableFolder(spark, folder).clinical, rules.build_clinical_rules()
    )
    return rules.explode_findings(validated_df, "id_notificacao")


def stored_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each duplicated composite key with the IDs of the stored cases that share it."""
    cases_df = join_complete_cases(TableFolder(spark, folder))
    return duplicates.find_duplicate_groups(
        cases_df, CASE_KEY, "id_notificacao", "ids_notificacao"
    )


def stored_duplicate_members(spark: SparkSession, folder: str) -> DataFrame:
    """Return duplicate groups as one row per case, to support groups too large for a single row."""
    cases_df = join_complete_cases(TableFolder(spark, folder))
    return duplicates.find_duplicate_rows(cases_df, CASE_KEY, "id_notificacao")


def stored_duplicate_cleanup(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate a copy of the stored cases and return the outcome for each case."""
    source = TableFolder(spark, folder)
    case_id = col("id_notificacao")
    store = _create_working_copy(source)
    duplicates_df = maintenance.delete_duplicates(store)
    audit_counts_df = (
        store.read(AUDIT).groupBy(col("row_key").alias("id_notificacao")).count()
    )
    outcome = when(col("kept_id").isNull(), "untouched").when(
        col("kept_id") == case_id, "kept"
    )
    return (
        source.notifications.select(case_id)
        .join(duplicates_df, "id_notificacao", "left")
        .join(audit_counts_df, "id_notificacao", "left")
        .select(
            case_id,
            outcome.otherwise("deleted").alias("outcome"),
            "kept_id",
            "completeness",
            zeroifnull("count").alias("audit_rows"),
        )
    )


def store_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Write the notifications excluded from analysis and return their defect counts by year."""
    tables = TableFolder(spark, folder)
    return verification.report_quality(tables, new_scratch_path(spark, "quality"))[
        "by_year"
    ]


def joined_case_table(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return a denormalized table with one row per case."""
    return reports.write_case_table(
        TableFolder(spark, folder), new_scratch_path(spark, "cases")
    )


def kpi_snapshot_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Refresh the KPI snapshot in a copy of the store and return its KPI cards."""
    store = _create_working_copy(TableFolder(spark, folder))
    kpi.refresh_snapshot(store)
    return kpi.read_kpi_cards(store)


def insert_audit_log(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return an insert audit entry for every row of the four audited tables."""
    audit_df = verification.write_insert_audit(
        TableFolder(spark, folder), new_scratch_path(spark, "audit")
    )
    return audit_df.select(
        "nome_tabela",
        "row_key",
        "id_auditoria",
        "id_registro",
        "tipo_operacao",
        "dados_antigos",
        "dados_novos",
    )


def validated_insert(spark: SparkSession, folder: str) -> DataFrame:
    """Insert valid submissions into a copy of the store and return each submission's status."""
    source = TableFolder(spark, folder)
    results_df = maintenance.insert_submissions(
        source.read(SUBMISSIONS), _create_working_copy(source)
    )
    return results_df.select(
        "submission_id", "status", "reason", "id_notificacao", "idade_anos"
    )


def apply_case_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Apply the case changes to a copy of the store and return the remaining cases."""
    source = TableFolder(spark, folder)
    store = _create_working_copy(source)
    change_counts_df = changes.count_verdicts(
        maintenance.apply_changes(source.read(CASE_CHANGES), store)
    )
    cases_df = changes.select_updatable_fields(store).join(
        change_counts_df, "id_notificacao", "left"
    )
    return cases_df.fillna(0, ["changes_applied", "changes_refused"])


def change_audit_log(spark: SparkSession, folder: str) -> DataFrame:
    """Apply the case changes to a copy of the store and return its audit log."""
    source = TableFolder(spark, folder)
    store = _create_working_copy(source)
    maintenance.apply_changes(source.read(CASE_CHANGES), store)
    return store.read(AUDIT).select(
        "change_id",
        "nome_tabela",
        "id_registro",
        "tipo_operacao",
        "dados_antigos",
        "dados_novos",
        "columns_changed",
        "usuario_db",
        "dt_auditoria",
    )
