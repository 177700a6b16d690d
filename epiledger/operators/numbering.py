"""Globally ordered, consecutive row numbers without a single-partition sort."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    from_json,
    get,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    when,
)

from epiledger.sources.scratch import materialize


def assign_row_numbers(
    df: DataFrame,
    order_by: Sequence[str],
    output_col: str,
    *,
    where: Column,
    start: int = 1
) -> tuple[DataFrame, int]:
    """Number the rows matching ``where`` consecutively from ``start``; other rows get null.

    The rows are range-partitioned, sorted and materialized with their position in each partition.
    The row number is that position plus an offset derived from the preceding partitions' row
    counts. Materializing keeps the numbering stable across task retries.

    Returns all rows with ``output_col`` added, and the count of numbered rows.
    """
    sorted_df = materialize(
        df.withColumn("_counted", coalesce(where, lit(False)))
        .orderBy("_counted", *order_by)
        .withColumns(
            {"_range": spark_partition_id(), "_place": monotonically_increasing_id()}
        )
    )
    partition_stats = (
        sorted_df.filter("_counted")
        .groupBy("_range")
        .agg(F.min("_place"), count("*"))
        .collect()
    )

    offsets = [0] * (
        max((partition_id for partition_id, _, _ in partition_stats), default=0) + 1
    )
    total = 0
    for partition_id, min_position, row_count in sorted(partition_stats):
        offsets[partition_id] = start + total - min_position
        total += row_count
    offset = get(from_json(lit(str(offsets)), "array<bigint>"), "_range")
    numbered_df = sorted_df.withColumn(
        output_col, when(col("_counted"), col("_place") + offset)
    )
    return numbered_df.drop("_counted", "_range", "_place"), total
