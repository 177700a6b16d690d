"""Detect duplicate notifications by composite key and select the surviving record."""

from collections.abc import Callable, Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    flatten,
    floor,
    get,
    least,
    lit,
    sort_array,
    struct,
    theta_sketch_agg,
    theta_sketch_estimate,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from epiledger.functions.cleaning import as_number, null_if_missing
from epiledger.functions.evaluation import isolate_codegen
from epiledger.functions.packing import pack, unpack
from epiledger.functions.rates import percentage
from epiledger.operators.cases import join_cases_with_geography
from epiledger.operators.joins import join_lookup, join_salted
from epiledger.operators.records import (
    PARSERS_BY_TYPE,
    present,
    parse_field,
    fields_from_array,
    unpack_fields,
)
from epiledger.operators.repair import is_death_before_onset
from epiledger.operators.sieve import BloomFilter
from epiledger.schema import (
    AUDITED_TABLES,
    CASE_KEY,
    FORM,
    FORM_KEY,
    PATIENTS,
    SUBMISSIONS,
    Table,
)
from epiledger.sources.scratch import materialize
from epiledger.sources.tables import CaseTables, FrameTables

NULL_PLACEHOLDER = "∅"
IDS_PER_RANGE = 100_000

RowFilter = Callable[[DataFrame], DataFrame]

# A theta sketch of 2^18 entries is exact up to that many keys; beyond, its standard error is 0.2%.
_SKETCH_ENTRIES_LOG2 = 18


def group_key() -> Column:
    """Return a struct of the six raw key strings, with missing values normalized to null."""
    return struct(*map(present, FORM_KEY)).alias("group_key")


def typed_key_columns() -> list[Column]:
    """Parse the six fields of ``group_key`` into their schema types."""
    key = col("group_key")
    return [
        PARSERS_BY_TYPE[FORM.types[name]](key[name]).alias(name) for name in FORM_KEY
    ]


def as_case_key() -> Column:
    """Convert ``group_key`` to the storage schema for comparison with stored case keys."""
    key_fields = zip(typed_key_columns(), CASE_KEY)
    return struct(
        *(field.cast(SUBMISSIONS.types[name]).alias(name) for field, name in key_fields)
    )


@cache
def _dedup_sort_order() -> tuple[Column, ...]:
    """Return the ascending sort columns that rank duplicates from best to worst.

    Priority: not flagged by the source, fewest missing fields, earliest data entry date, then
    lowest row index in the export.
    """
    null_flags = [when(present(name).isNull(), 1).otherwise(0) for name in FORM.columns]
    missing_count = sum(
        isolate_codegen(sum(null_flags[i : i + 10]))
        for i in range(0, len(null_flags), 10)
    )
    is_flagged = coalesce(as_number(col("nduplic_n")) > 1, lit(False))
    entry_date = coalesce(parse_field("dt_digita"), lit("9999-12-31").cast("date"))
    return (
        isolate_codegen(is_flagged).alias("flagged"),
        (missing_count + isolate_codegen(is_death_before_onset()).cast("int")).alias(
            "gaps"
        ),
        isolate_codegen(entry_date).alias("typed_on"),
        col("row_idx"),
    )


def best_records(raw_df: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Return the surviving record and ``group_size`` for each ``group_key``.

    The record consists of ``row_idx``, ``flagged``, ``completeness`` and ``extra_cols``.
    Selecting it with ``min`` allows partial aggregation to one row per group and task before the
    shuffle, so skewed keys add no cost. Also supports streaming DataFrames.
    """
    key = pack(*map(present, FORM_KEY)).alias("key")
    records_df = raw_df.select(
        key, struct(*_dedup_sort_order(), *extra_cols).alias("record")
    )
    key_fields = (get("key", index).alias(name) for index, name in enumerate(FORM_KEY))
    # Grouping by the hash first lets the sort-based aggregate compare integers instead of strings.
    return _with_completeness(
        records_df.groupBy(F.hash("key"), "key")
        .agg(F.min("record").alias("record"), count("*").alias("group_size"))
        .withColumn("key", unpack("key"))
        .select(struct(*key_fields).alias("group_key"), "group_size", "record.*")
    )


def _with_completeness(best_df: DataFrame) -> DataFrame:
    completeness = len(FORM.columns) - col("gaps")
    return best_df.withColumn("completeness", completeness).drop("gaps", "typed_on")


def get_best_full_records(raw_df: DataFrame) -> DataFrame:
    """Return ``best_records`` with all 37 fields, packed as one string for the sort and shuffle."""
    return unpack_fields(
        best_records(raw_df, pack(*FORM.columns).alias("packed")), "packed"
    )


def _flag_duplicate_candidates(raw_df: DataFrame) -> DataFrame:
    """Add ``may_repeat``, which is false only for unique keys. Only key hashes are shuffled."""
    key_hash = xxhash64(group_key())
    duplicate_hashes_df = (
        raw_df.groupBy(key_hash).count().filter(col("count") > 1).drop("count")
    )
    return BloomFilter(duplicate_hashes_df).mark(raw_df, key_hash, "may_repeat")


def find_duplicate_candidates(raw_df: DataFrame) -> DataFrame:
    """Return all records with a duplicate key, plus a few false positives."""
    return _flag_duplicate_candidates(raw_df).filter("may_repeat").drop("may_repeat")


def deduplicate_records(raw_df: DataFrame) -> DataFrame:
    """Return ``get_best_full_records`` without the key; known unique records skip the sort."""
    flagged_df = _flag_duplicate_candidates(raw_df)
    unique_df = flagged_df.filter("NOT may_repeat").select(
        lit(1).cast("bigint").alias("group_size"), *_dedup_sort_order(), *FORM.columns
    )
    survivors_df = get_best_full_records(flagged_df.filter("may_repeat")).drop(
        "group_key"
    )
    return _with_completeness(unique_df).unionByName(survivors_df)


def removed_records(repaired_df: DataFrame, best_df: DataFrame) -> DataFrame:
    """Return the dropped duplicates with their group key and the survivor's row index."""
    survivors_df = best_df.filter(col("group_size") > 1).select(
        "group_key", col("row_idx").alias("kept_row_idx")
    )
    records_df = repaired_df.select(
        "row_idx", group_key(), pack(*FORM.columns).alias("fields")
    )
    key_strings = (
        coalesce(col("group_key")[name], lit(NULL_PLACEHOLDER)) for name in FORM_KEY
    )
    return (
        join_salted(
            records_df,
            materialize(survivors_df),
            "group_key",
            "inner",
            spread_by="row_idx",
        )
        .filter(col("row_idx") != col("kept_row_idx"))
        .withColumn("fields", transform(unpack("fields"), null_if_missing))
        .select(
            concat_ws("|", *key_strings).alias("chave_grupo"),
            "row_idx",
            "kept_row_idx",
            *fields_from_array("fields"),
        )
    )


def summarize_deduplication(best_df: DataFrame) -> DataFrame:
    """Return one row with before and after counts and the number and percentage of duplicates."""
    rows_before = zeroifnull(F.sum("group_size"))
    rows_after = count("*")
    return best_df.agg(
        rows_before.alias("rows_before"),
        (rows_before - rows_after).alias("duplicates_removed"),
        rows_after.alias("rows_after"),
        percentage(rows_before - rows_after, rows_before).alias("duplicate_pct"),
    )


def _join_duplicate_keys(
    rows: DataFrame, key: Sequence[str], id_col: str, keep: RowFilter
) -> DataFrame:
    """Count rows per key and join the few duplicate keys back to their rows, salting hot keys."""
    keyed_df = keep(rows.withColumn("key", struct(*key)).drop(*key))
    duplicate_keys_df = (
        keyed_df.groupBy("key")
        .agg(
            count("*").alias("qtd_registros"),
            F.min(id_col).alias("first_id"),
            F.max(id_col).alias("last_id"),
        )
        .filter(col("qtd_registros") > 1)
    )
    return join_lookup(
        keyed_df, keep(duplicate_keys_df), "key", "inner", spread_by=id_col
    )


def find_duplicate_groups(
    rows: DataFrame,
    key: Sequence[str],
    id_col: str,
    members: str,
    keep: RowFilter = materialize,
) -> DataFrame:
    """Return each duplicate key with its count ``qtd_registros`` and sorted id array ``members``.

    Large groups are collected and sorted by id range, then concatenated only in the output row.
    Use ``find_duplicate_rows`` if a group may be too large for one row. ``keep`` materializes
    intermediate results that are read twice; pass an identity function when defining a view.
    """
    first_id = col("first_id").cast("double")
    num_ranges = ceil(col("qtd_registros") / IDS_PER_RANGE)
    id_range = floor(
        (col(id_col) - first_id) / (col("last_id") - first_id + 1) * num_ranges
    )
    sorted_ranges = sort_array(collect_list(struct("id_range", "ids")))
    return (
        _join_duplicate_keys(rows.select(*key, id_col), key, id_col, keep)
        .groupBy("first_id", "key", "qtd_registros", id_range.alias("id_range"))
        .agg(sort_array(collect_list(id_col)).alias("ids"))
        .groupBy("first_id", "key", "qtd_registros")
        .agg(flatten(sorted_ranges["ids"]).alias(members))
        .select("key.*", "qtd_registros", members)
    )


def find_duplicate_rows(
    rows: DataFrame, key: Sequence[str], id_col: str, *extra_cols: str
) -> DataFrame:
    """Return every row with a duplicate key, along with its group's size and ``first_id``.

    No task has to hold an entire group. ``extra_cols`` are passed through unchanged.
    """
    duplicates_df = _join_duplicate_keys(
        rows.select(*key, id_col, *extra_cols), key, id_col, materialize
    )
    return duplicates_df.select(
        id_col, "first_id", "qtd_registros", "key.*", *extra_cols
    )


def match_duplicates_to_survivors(tables: CaseTables) -> DataFrame:
    """Return each stored case with a duplicate key, with its ``completeness`` and ``kept_id``.

    The survivor is the case with the most non-null fields, with ties broken by lowest id. Fields
    are counted per table before the joins, so only ids, keys and counts are shuffled.
    """
    id_cols = ("id_notificacao", "id_paciente")

    def count_non_null_fields(table: Table) -> DataFrame:
        fields = (col(name) for name in table.columns if name not in id_cols)
        non_null_count = sum(field.isNotNull().cast("int") for field in fields).alias(
            table.name
        )
        key_cols = (name for name in table.columns if name in (*id_cols, *CASE_KEY))
        return tables.read(table).select(*key_cols, non_null_count)

    # Force sort-merge joins: the planner underestimates narrow projections of large tables and
    # would broadcast them.
    projected_tables = FrameTables(
        {table: count_non_null_fields(table).hint("merge") for table in AUDITED_TABLES}
    )
    cases_df = join_salted(
        join_cases_with_geography(projected_tables),
        count_non_null_fields(PATIENTS),
        "id_paciente",
        "inner",
        spread_by="id_notificacao",
        sizes_from=tables.notifications,
    ).withColumn("completeness", sum(col(table.name) for table in AUDITED_TABLES))
    duplicates_df = materialize(
        find_duplicate_rows(cases_df, CASE_KEY, "id_notificacao", "completeness")
    )
    best_record = F.min(struct((-col("completeness")).alias("gaps"), "id_notificacao"))
    survivors_df = duplicates_df.groupBy("first_id").agg(
        best_record["id_notificacao"].alias("kept_id")
    )
    return join_lookup(
        duplicates_df, materialize(survivors_df), "first_id", spread_by="id_notificacao"
    )


def estimate_duplicate_rate(raw_df: DataFrame) -> DataFrame:
    """Return the row count and estimated distinct keys and duplicate rate per reported year.

    Only sketches are shuffled, and the estimate is independent of merge order.
    """
    # Hashing skips nulls, so replace them to preserve the position of missing values in the key.
    key_fields = (coalesce(present(name), lit("")) for name in FORM_KEY)
    sketch = theta_sketch_agg("digest", _SKETCH_ENTRIES_LOG2)
    total = col("total_rows")
    estimate = col("distinct_estimate")
    return (
        raw_df.select(parse_field("nu_ano"), xxhash64(*key_fields).alias("digest"))
        .groupBy("nu_ano")
        .agg(
            count("*").alias("total_rows"),
            least(theta_sketch_estimate(sketch), count("*")).alias("distinct_estimate"),
        )
        .withColumn("duplicate_pct_estimate", percentage(total - estimate, total))
    )
