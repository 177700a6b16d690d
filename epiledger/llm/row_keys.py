"""Row keys that distribute rows evenly across groups, even when many rows are duplicates.

Hashing id and text spreads duplicate texts, but not rows duplicated by a faulty export or duplicates
with null ids. A random or positional salt would spread those, but would route them differently
when a failed task is retried. Instead, the duplicates of a skewed row are counted, split into
numbered salt buckets and regenerated, so the keys are deterministic.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    ceil,
    col,
    count,
    explode,
    least,
    octet_length,
    sequence,
    struct,
    xxhash64,
)

from epiledger.llm.expressions import indexes
from epiledger.operators.joins import broadcast_if_small
from epiledger.sources.scratch import materialize

SALT_BUCKET_BYTES = 2 << 20

# Estimated row size excluding the text, so that empty texts also count towards group size.
_ROW_OVERHEAD_BYTES = 64


class KeyedRows(NamedTuple):
    """Rows with a ``row_key`` column, and their estimated total size in bytes."""

    rows: DataFrame
    size_bytes: int


def with_row_keys(df: DataFrame, lot_bytes: int = SALT_BUCKET_BYTES) -> KeyedRows:
    """Add a ``row_key`` column to rows with a ``doc_id`` and a non-null ``text``.

    Duplicate rows that share a key total at most ``lot_bytes`` plus one row. All rows are preserved,
    including duplicates. Estimating their size takes one scan and shuffles only hashes.
    """
    keyed_df = df.withColumn("row_key", xxhash64("doc_id", "text"))
    key_stats_df = keyed_df.groupBy("row_key").agg(
        F.sum(_estimate_row_bytes()).alias("size"), count("*").alias("rows")
    )
    is_skewed = (col("rows") > 1) & (col("size") > lot_bytes)
    total_bytes, has_skew = key_stats_df.agg(F.sum("size"), bool_or(is_skewed)).first()
    if has_skew:
        skewed_keys_df = broadcast_if_small(
            materialize(key_stats_df.filter(is_skewed).select("row_key"))
        )
        salted_df = _salt_row_keys(
            keyed_df.join(skewed_keys_df, "row_key", "left_semi"), lot_bytes
        )
        keyed_df = (
            keyed_df.join(skewed_keys_df, "row_key", "left_anti")
            .unionByName(salted_df)
            .select(keyed_df.columns)
        )
    return KeyedRows(keyed_df, total_bytes or 0)


def _estimate_row_bytes() -> Column:
    return octet_length("text") + _ROW_OVERHEAD_BYTES


def _salt_row_keys(df: DataFrame, lot_bytes: int) -> DataFrame:
    """Split duplicate rows into salt buckets and give each bucket its own ``row_key``."""
    num_copies = col("copies")
    num_buckets = col("lots")
    salt = col("lot")
    counts_df = df.groupBy(struct(*df.columns).alias("row")).agg(
        count("*").alias("copies"),
        least(count("*"), ceil(F.sum(_estimate_row_bytes()) / lot_bytes))
        .cast("int")
        .alias("lots"),
    )
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salted_key = xxhash64("row.row_key", salt)
    return (
        counts_df.withColumn("lot", explode(indexes(num_buckets)))
        .repartition(num_partitions, salted_key)
        .withColumn("copy", explode(sequence(salt, num_copies - 1, num_buckets)))
        .withColumn("row", col("row").withField("row_key", salted_key))
        .select("row.*")
    )
