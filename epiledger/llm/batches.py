"""Limit the size of the Arrow batches sent to Python workers."""

from pyspark.sql import SparkSession

BATCH_BYTES = 2 << 20

_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap Arrow batches at ``BATCH_BYTES``, unless the session already configures a limit.

    Spark's default suits short rows. A batch of documents can reach 64 MB, and each task holds
    several copies off-heap. The setting must persist after this call because plans run lazily.
    """
    if spark.conf.get(_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF, BATCH_BYTES)
