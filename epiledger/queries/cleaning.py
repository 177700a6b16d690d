"""Queries that read, clean, repair and deduplicate a raw export."""

from pyspark.sql import DataFrame, SparkSession

from epiledger.operators import duplicates, records, repair, rules
from epiledger.operators.records import parse_field
from epiledger.plans import exports
from epiledger.schema import EXPORT_LINES, FORM_KEY
from epiledger.sources.scratch import new_scratch_path
from epiledger.sources.tables import TableFolder


def csv_export_read(spark: SparkSession, folder: str) -> DataFrame:
    """Return each CSV data line with its parse status and, if valid, its row index and fields."""
    lines = TableFolder(spark, folder).read(EXPORT_LINES)
    outputs = exports.convert_csv(lines, new_scratch_path(spark, "csv"))
    return (
        outputs["records"].union(outputs["quarantine"]).drop("line_text", "line_count")
    )


def typed_notifications(spark: SparkSession, folder: str) -> DataFrame:
    """Return the export with every field parsed as a string, integer or date."""
    return records.with_parsed_fields(TableFolder(spark, folder).raw_export)


def decode_ages(spark: SparkSession, folder: str) -> DataFrame:
    """Decode each record's age in years with both the load and insert rules, and flag mismatches."""
    return records.compare_ages(TableFolder(spark, folder).raw_export)


def label_notifications(spark: SparkSession, folder: str) -> DataFrame:
    """Return each record's display labels, reporting state, onset month and reporting delay."""
    tables = TableFolder(spark, folder)
    return records.label_records(tables.raw_export, tables.states)


def repair_clinical_contradictions(spark: SparkSession, folder: str) -> DataFrame:
    """Return each record's repaired outcome and death date, with a flag for each contradiction."""
    return repair.repair_records(TableFolder(spark, folder).raw_export).select(
        "row_idx",
        parse_field("evolucao"),
        parse_field("dt_obito"),
        *repair.REPAIRS,
        repair.strict_outcome().alias("evolucao_strict"),
    )


def clinical_repair_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count the records affected by each repair rule."""
    return repair.count_repairs(
        repair.repair_records(TableFolder(spark, folder).raw_export)
    )


def load_rule_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Split the export into accepted and quarantined records, and return every rule violation."""
    outputs = exports.validate_export(
        TableFolder(spark, folder).raw_export, new_scratch_path(spark, "validated")
    )
    return rules.explode_findings(
        outputs["accepted"].union(outputs["quarantine"]), "row_idx"
    )


def deduplicate_notifications(spark: SparkSession, folder: str) -> DataFrame:
    """Write the deduplicated export and return each survivor's ranking criteria and group size."""
    deduplicated = exports.deduplicate(
        TableFolder(spark, folder).raw_export, new_scratch_path(spark, "kept")
    )
    return deduplicated.select("row_idx", "flagged", "completeness", "group_size")


def removed_duplicates_report(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return the removed duplicates, each with the row index of its surviving record."""
    raw = TableFolder(spark, folder).raw_export
    return exports.report_removed_duplicates(raw, new_scratch_path(spark, "removed"))


def duplicate_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Return the exact count and percentage of records removed by deduplication."""
    raw = TableFolder(spark, folder).raw_export
    return duplicates.summarize_deduplication(duplicates.best_records(raw))


def approx_duplicate_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the duplicate rate per year without shuffling the records."""
    return duplicates.estimate_duplicate_rate(TableFolder(spark, folder).raw_export)


def duplicates_missed_by_load(spark: SparkSession, folder: str) -> DataFrame:
    """Find records that survive deduplication but share the same key after normalization."""
    deduplicated = duplicates.best_records(TableFolder(spark, folder).raw_export)
    normalized_keys = deduplicated.select("row_idx", *duplicates.typed_key_columns())
    return duplicates.find_duplicate_groups(
        normalized_keys, FORM_KEY, "row_idx", "row_idxs"
    )
