"""Read and write Parquet tables bucketed and sorted by their first column for shuffle-free joins.

Spark only reads bucketing metadata from its catalog, so each call temporarily registers an external
table. Dropping an external table does not delete its files.
"""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from epiledger.schema import Table
from epiledger.sources.outputs import parquet_writer


@contextmanager
def _temp_table_name(spark: SparkSession) -> Iterator[str]:
    name = f"epiledger_{uuid4().hex}"
    try:
        yield name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")


def _quote_sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def write_bucketed(df: DataFrame, table: Table, path: str, num_buckets: int) -> None:
    """Write one sorted file per bucket, within each partition if the table is partitioned."""
    bucket_key = table.columns[0]
    writer = parquet_writer(df.repartition(num_buckets, bucket_key)).option(
        "path", path
    )
    if table.partitioned_by:
        writer = writer.partitionBy(table.partitioned_by)
    with _temp_table_name(df.sparkSession) as name:
        writer.bucketBy(num_buckets, bucket_key).sortBy(bucket_key).saveAsTable(name)


def read_bucketed(
    spark: SparkSession,
    table: Table,
    base_path: str,
    folders: Sequence[str],
    num_buckets: int,
) -> DataFrame:
    """Read ``write_bucketed`` outputs as one table, exposing the bucketing to the planner.

    ``folders`` are subdirectories of ``base_path`` with partition-style names (``name=value``).
    """
    path = base_path + "/{" + ",".join(folders) + "}"
    with _temp_table_name(spark) as name:
        spark.sql(
            f"CREATE TABLE {name} ({table.ddl}) USING parquet "
            f"OPTIONS (path {_quote_sql_string(path)}, basePath {_quote_sql_string(base_path)}) "
            f"CLUSTERED BY ({table.columns[0]}) INTO {num_buckets} BUCKETS"
        )
        return spark.table(name).select(*table.columns)
