"""Data profiling for raw exports: column completeness and numeric distributions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from epiledger.functions.ages import decode_age_for_load
from epiledger.functions.cleaning import (
    as_date,
    as_integer,
    as_number,
    is_present,
    strip,
)
from epiledger.operators.distributions import describe, compute_five_number_summary
from epiledger.operators.grids import create_categories_df
from epiledger.operators.records import fields_of_type
from epiledger.schema import FORM
from epiledger.sources.scratch import materialize

AGE_CODE, AGE = "nu_idade_n", "idade_anos"
NUMERIC_FIELDS = (*fields_of_type("int"), AGE_CODE)


def count_raw_values(
    raw_df: DataFrame, fields: tuple[str, ...] = tuple(FORM.columns)
) -> DataFrame:
    """Count the occurrences (``n``) of each raw value (``text``) per ``column_name``.

    Form fields are low-cardinality codes and dates, so the result is much smaller than the export
    and downstream steps parse each distinct value once instead of once per record.
    """
    return (
        raw_df.unpivot([], list(fields), "column_name", "text")
        .groupBy("column_name", "text")
        .agg(count("*").alias("n"))
    )


def column_profile(value_counts: DataFrame) -> DataFrame:
    """Count each column's populated, missing, blank, numeric and date values and infer its type."""
    text = col("text")
    conditions = {
        "filled_count": is_present(text),
        "missing_count": ~is_present(text),
        "blank_count": is_present(text) & (strip(text) == ""),
        "number_count": as_number(text).isNotNull(),
        "date_count": as_date(text).isNotNull(),
    }
    counts = value_counts.groupBy("column_name").agg(
        *(
            F.sum(when(condition, col("n"))).alias(name)
            for name, condition in conditions.items()
        )
    )
    non_blank_count = col("filled_count") - col("blank_count")
    inferred_type = (
        when(non_blank_count == 0, "empty")
        .when(non_blank_count == col("date_count"), "date")
        .when(non_blank_count == col("number_count"), "number")
        .otherwise("text")
    )
    return (
        create_categories_df(value_counts.sparkSession, "column_name", FORM.columns)
        .join(counts, "column_name", "left")
        .fillna(0)
        .withColumn("inferred_type", inferred_type)
    )


def count_numeric_values(value_counts: DataFrame) -> DataFrame:
    """Materialize a frequency table for the integer columns and the age in years."""
    column, text = col("column_name"), col("text")
    is_age = column == AGE_CODE
    grouped = value_counts.filter(column.isin(*NUMERIC_FIELDS)).groupBy(
        when(is_age, AGE).otherwise(column).alias("column_name"),
        when(is_age, decode_age_for_load(text))
        .otherwise(as_integer(text))
        .alias("value"),
    )
    return materialize(grouped.agg(F.sum("n").alias("n")))


def _fill_missing_numeric_columns(stats_df: DataFrame) -> DataFrame:
    columns_df = create_categories_df(
        stats_df.sparkSession, "column_name", [*fields_of_type("int"), AGE]
    )
    return columns_df.join(stats_df, "column_name", "left").fillna(0, ["value_count"])


def numeric_summary(numeric_counts: DataFrame) -> DataFrame:
    """Compute count, mean, stddev, min, max and interpolated quartiles per column.

    Expects the output of ``count_numeric_values``.
    """
    return _fill_missing_numeric_columns(describe(numeric_counts, "column_name"))


def compute_numeric_quartiles(numeric_counts: DataFrame) -> DataFrame:
    """Compute count, min, max and rank-based quartiles from ``count_numeric_values`` output.

    Building a frequency table is several times faster than feeding every value to a quantile
    sketch, so even a quick profile can use exact quantiles.
    """
    return _fill_missing_numeric_columns(
        compute_five_number_summary(numeric_counts, "column_name", small_domain=False)
    )
