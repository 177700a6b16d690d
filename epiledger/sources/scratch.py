"""Intermediate tables in the shared folder that ``spark.checkpoint.dir`` names.

A written table outlives the executors that made it, prunes columns on every later read and tells
the planner its true size, so it is how every job here cuts lineage.
"""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from threading import Lock
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from epiledger.sources.files import ManagedFolder
from epiledger.sources.outputs import write_table

_application_folders: dict[str, ManagedFolder] = {}
_application_lock = Lock()
_scope: ContextVar[ManagedFolder | None] = ContextVar("scratch_scope", default=None)


def _get_scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    return tempfile.gettempdir()


def _get_application_folder(spark: SparkSession) -> ManagedFolder:
    app_id = spark.sparkContext.applicationId
    with _application_lock:
        if app_id not in _application_folders:
            folder = ManagedFolder(spark, _get_scratch_root(spark), "epiledger")
            folder.remove_at_exit()
            _application_folders[app_id] = folder
        return _application_folders[app_id]


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique shared path that is cleaned up when the scratch scope or application ends."""
    folder = _scope.get() or _get_application_folder(spark)
    return f"{folder.path}/{prefix}-{uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into a scratch table and return a DataFrame that reads from it."""
    return write_table(df, new_scratch_path(df.sparkSession, "table"))


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the block's scratch tables on exit. Intended for long-running applications."""
    folder = ManagedFolder(spark, _get_application_folder(spark).path, "scope")
    token = _scope.set(folder)
    try:
        yield
    finally:
        _scope.reset(token)
        folder.remove()
