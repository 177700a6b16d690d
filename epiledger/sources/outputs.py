"""Output writers. Writing to a path that already contains data fails instead of overwriting it."""

from collections.abc import Mapping, Sequence
from functools import partial
from threading import Lock

from pyspark.sql import Column, DataFrame, DataFrameWriter
from pyspark.sql.functions import col, when

from epiledger.session import run_concurrently, use_default_conf

Report = dict[str, DataFrame]

# With the default single file writer, a task sorts all rows by partition column before writing.
# The lock keeps this setting from being unset while another write planned with it is starting.
_CONCURRENT_WRITERS_CONF = {"spark.sql.maxConcurrentOutputFileWriters": "16"}
_partitioned_write_lock = Lock()


def parquet_writer(df: DataFrame) -> DataFrameWriter:
    """Return a Parquet writer that uses Zstandard unless the session has a codec configured."""
    writer = df.write.format("parquet")
    if df.sparkSession.conf.get("spark.sql.parquet.compression.codec", None):
        return writer
    return writer.option("compression", "zstd").option(
        "parquet.compression.codec.zstd.level", 1
    )


def write_table(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write ``df`` as Parquet and return a DataFrame that reads the written files."""
    if partition_by:
        with _partitioned_write_lock, use_default_conf(
            df.sparkSession, _CONCURRENT_WRITERS_CONF
        ):
            parquet_writer(df).partitionBy(*partition_by).save(path)
    else:
        parquet_writer(df).save(path)
    written_df = df.sparkSession.read.schema(df.schema).parquet(path)
    return written_df.select(*df.columns) if partition_by else written_df


def write_report(tables: Mapping[str, DataFrame], output_dir: str) -> Report:
    """Write each table to ``output_dir/<name>`` and return DataFrames over the written files."""
    spark = next(iter(tables.values())).sparkSession
    writes = [
        partial(write_table, df, f"{output_dir}/{name}") for name, df in tables.items()
    ]
    return dict(zip(tables, run_concurrently(spark, writes)))


def write_split(
    df: DataFrame, cond: Column, path: str, pass_label: str, fail_label: str
) -> Report:
    """Write rows to two ``destination`` partitions by ``cond`` in one pass and return both."""
    routed_df = df.withColumn(
        "destination", when(cond, pass_label).otherwise(fail_label)
    )
    written_df = write_table(routed_df, path, ["destination"])
    return {
        label: written_df.filter(col("destination") == label).drop("destination")
        for label in (pass_label, fail_label)
    }


def write_csv(df: DataFrame, path: str) -> None:
    """Write CSV with a header, preserving surrounding whitespace and doubling embedded quotes."""
    df.write.csv(
        path,
        header=True,
        escape='"',
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )
