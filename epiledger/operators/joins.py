"""Broadcast and salted joins for skewed join keys."""

import re
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)
from pyspark.sql.types import IntegralType

from epiledger.session import parse_size_bytes

# Lookup tables up to this size are broadcast unless the session disables broadcast joins.
SMALL_LOOKUP_BYTES = 1 << 20

# A key with more rows than this is salted across several tasks. The list of skewed keys is
# broadcast, so its length is capped; a key beyond the cap holds under 1/MAX_SALTED_KEYS of the rows
# and is joined unsalted.
ROWS_PER_SALT = 2_000
MAX_SALTED_KEYS = 100_000

# Maximum number of IDs in an IN filter, which lets the scan prune buckets and row groups.
MAX_IN_LIST_IDS = 10_000

# Key frequencies are estimated from a 1-in-N sample. They affect partitioning, not the join result.
_SKEW_SAMPLE_ONE_IN = 32


def is_small(df: DataFrame) -> bool:
    """Return whether the optimizer's size estimate allows broadcasting ``df`` in this session.

    The size is known for file sources, so materialize a derived DataFrame that is likely small.
    """
    spark = df.sparkSession
    threshold = parse_size_bytes(spark.conf.get("spark.sql.autoBroadcastJoinThreshold"))
    if threshold < 0:
        return False
    # Query a copy, since dropping the statement's temporary view also uncaches its DataFrame.
    ((plan,),) = spark.sql(
        "EXPLAIN COST SELECT * FROM {copy}", copy=df.filter("true")
    ).collect()
    size_match = re.search(r"Statistics\(sizeInBytes=([^,)]+)", plan)
    return size_match is not None and parse_size_bytes(size_match[1]) <= max(
        threshold, SMALL_LOOKUP_BYTES
    )


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if ``df`` is small enough; otherwise leave it for a shuffle join."""
    return broadcast(df) if is_small(df) else df


def join_lookup(
    rows: DataFrame,
    lookup_df: DataFrame,
    key: str,
    how: str = "left",
    *,
    spread_by: str,
    sizes_from: DataFrame | None = None,
) -> DataFrame:
    """Left or inner join ``rows`` to ``lookup_df``, which must have one row per ``key``.

    Broadcasts a small lookup table and falls back to ``join_salted`` for a large one.
    """
    if is_small(lookup_df):
        return rows.join(broadcast(lookup_df), key, how)
    return join_salted(
        rows, lookup_df, key, how, spread_by=spread_by, sizes_from=sizes_from
    )


def join_salted(
    rows: DataFrame,
    lookup_df: DataFrame,
    key: str,
    how: str = "left",
    *,
    spread_by: str,
    sizes_from: DataFrame | None = None,
) -> DataFrame:
    """Shuffle join ``rows`` to ``lookup_df``, salting skewed keys in proportion to their frequency.

    Only the lookup rows of skewed keys are replicated. ``spread_by`` is a column that varies within
    a key; the salt is its hash, so partitioning is deterministic across task retries.
    ``sizes_from`` is an optional DataFrame for estimating key frequencies that has both columns and
    is cheaper to scan than ``rows``.
    """
    key_hash = xxhash64(key).alias("_digest")
    stats_source_df = rows if sizes_from is None else sizes_from
    skewed_keys = broadcast(_find_skewed_keys(stats_source_df, key, spread_by))
    num_salts = coalesce("_salts", lit(1))

    def with_salt(df, salt):
        joined_df = df.select("*", key_hash).join(skewed_keys, "_digest", "left")
        return joined_df.withColumn("_salt", salt).drop("_salts")

    salted_df = with_salt(rows, pmod(xxhash64(spread_by), num_salts))
    replicated_lookup_df = with_salt(
        lookup_df, explode(sequence(lit(0), num_salts - 1))
    )
    # Put the hash first so the join sorts on integers instead of strings or structs.
    join_keys = (
        [key]
        if isinstance(rows.schema[key].dataType, IntegralType)
        else ["_digest", key]
    )
    return salted_df.join(replicated_lookup_df, [*join_keys, "_salt"], how).drop(
        "_digest", "_salt"
    )


def _find_skewed_keys(rows: DataFrame, key: str, spread_by: str) -> DataFrame:
    """Return the hash (``_digest``) and salt count (``_salts``) of each skewed key."""
    max_salts = 16 * int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    estimated_salts = ceil(count("*") * _SKEW_SAMPLE_ONE_IN / ROWS_PER_SALT)
    return (
        rows.filter(xxhash64(spread_by) % _SKEW_SAMPLE_ONE_IN == 0)
        .groupBy(xxhash64(key).alias("_digest"))
        .agg(least(estimated_salts, lit(max_salts)).alias("_salts"))
        .filter(col("_salts") > 1)
        .orderBy(desc("_salts"), "_digest")
        .limit(MAX_SALTED_KEYS)
    )


def flag_unknown_codes(
    rows: DataFrame,
    columns: Sequence[str],
    codes_df: DataFrame,
    name: str,
    *,
    spread_by: str,
) -> DataFrame:
    """Add the flag ``name``, true where any of ``columns`` has a value missing from ``codes_df``.

    ``codes_df`` must have a single column of distinct values. Nulls are never flagged.
    """
    flagged_df = rows.withColumn(name, lit(False))
    for column in columns:
        lookup_df = codes_df.toDF(column).withColumn("_listed", lit(True))
        is_unknown = col(column).isNotNull() & col("_listed").isNull()
        flagged_df = join_lookup(
            flagged_df, lookup_df, column, spread_by=spread_by, sizes_from=rows
        )
        flagged_df = flagged_df.withColumn(name, col(name) | is_unknown).drop("_listed")
    return flagged_df


def build_join_prefilter(
    filter_df: DataFrame, key: str
) -> Callable[[DataFrame], DataFrame]:
    """Return a transform that drops rows with no match in ``filter_df`` ahead of a join with it.

    When ``filter_df`` is small this avoids shuffling the whole table, and with few IDs it also
    skips most of the scan. Otherwise the transform is a no-op.
    """
    keys_df = filter_df.select(key)
    if not is_small(filter_df):
        return lambda df: df
    if (
        isinstance(keys_df.schema[key].dataType, IntegralType)
        and keys_df.count() <= MAX_IN_LIST_IDS
    ):
        in_list = ", ".join(
            f"{value}L" for value in {value for (value,) in keys_df.dropna().collect()}
        )
        return lambda df: df.filter(f"{key} IN ({in_list})" if in_list else "false")
    return lambda df: df.join(broadcast(keys_df), key, "left_semi")
