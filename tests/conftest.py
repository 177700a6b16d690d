import os
from contextlib import contextmanager

import pytest
from pyspark.sql import SparkSession

from epiledger.plans.stores import copy_into_store
from epiledger.sources.tables import TableFolder
from tests import made_up


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.ui.retainedExecutions", "10")
        .config("spark.sql.codegen.cache.maxEntries", "1000")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def settings(spark):
    """Return a context manager that temporarily overrides the Spark session configuration."""

    @contextmanager
    def override_conf(overrides):
        original_conf = {name: spark.conf.get(name) for name in overrides}
        for name, value in overrides.items():
            spark.conf.set(name, value)
        try:
            yield
        finally:
            for name, value in original_conf.items():
                spark.conf.set(name, value)

    return override_conf


@pytest.fixture(scope="session")
def sample_folder():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_rows():
    return made_up.generate_edge_case_tables()


@pytest.fixture(scope="session")
def awkward_folder(tmp_path_factory, awkward_rows):
    return made_up.write_folder(tmp_path_factory.mktemp("awkward"), awkward_rows)


@pytest.fixture(scope="session")
def empty_folder(tmp_path_factory, awkward_rows):
    return made_up.write_folder(
        tmp_path_factory.mktemp("empty"), dict.fromkeys(awkward_rows, [])
    )


@pytest.fixture
def awkward(spark, awkward_folder):
    return TableFolder(spark, awkward_folder)


@pytest.fixture
def awkward_store(awkward, tmp_path):
    return copy_into_store(awkward, str(tmp_path / "store"))
