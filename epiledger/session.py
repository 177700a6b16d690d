"""Spark session setup, task sizing and concurrent execution of independent actions."""

import math
import re
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")

MAX_CONCURRENT_ACTIONS = 8

ROWS_PER_TASK = 500_000
_TASK_SIZE_CONF = {
    "spark.sql.files.maxPartitionBytes": 16 << 20,
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": 8 << 20,
}
_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"


def build_session(app_name: str = "epiledger") -> SparkSession:
    """Return a session for the CLI. Master, memory and partitions come from the cluster config."""
    return (
        SparkSession.builder.appName(app_name)
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )


@contextmanager
def use_default_conf(
    spark: SparkSession, defaults: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply defaults for config keys that the session has not explicitly set."""
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def parse_size_bytes(size: str) -> float:
    """Parse a size string from a Spark config ('256k') or query plan ('1.5 MiB') into bytes."""
    number, unit = re.match(
        r"(-?[\d.]+(?:E\+\d+)?) ?([KMGTPE]?)", size.strip().upper()
    ).groups()
    return float(number) * 1024 ** "BKMGTPE".index(unit or "B")


def compute_task_count(spark: SparkSession, row_count: int) -> int:
    """Return the smallest multiple of the core count that keeps tasks within ``ROWS_PER_TASK``."""
    cores = spark.sparkContext.defaultParallelism
    return cores * max(math.ceil(row_count / ROWS_PER_TASK / cores), 1)


@contextmanager
def limit_task_size(spark: SparkSession, row_count: int = 0) -> Iterator[None]:
    """Temporarily limit partition sizes so tasks fit in memory for jobs over ``row_count`` rows.

    Spark sizes tasks by compressed bytes, but ids and codes expand roughly 20x in a sort or hash
    table. Settings that already produce smaller tasks are left unchanged.
    """
    get = spark.conf.get
    overrides = {
        key: n for key, n in _TASK_SIZE_CONF.items() if parse_size_bytes(get(key)) > n
    }
    if row_count > ROWS_PER_TASK * int(get(_SHUFFLE_PARTITIONS_KEY)):
        overrides[_SHUFFLE_PARTITIONS_KEY] = compute_task_count(spark, row_count)
    original_conf = {key: get(key, None) for key in overrides}
    for key, value in overrides.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent Spark actions concurrently and return their results in order.

    A write's straggler tasks leave most of the cluster idle, so jobs with several outputs overlap
    their writes. All actions finish before the first failure is raised, and each inherits the
    caller's job group.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
    return [future.result() for future in futures]
