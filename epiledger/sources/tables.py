"""A common interface for reading the normalised tables from any source."""

from abc import ABC, abstractmethod
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from epiledger import schema
from epiledger.schema import Table


class CaseTables(ABC):
    """The case and lookup tables used as input to analyses."""

    spark: SparkSession
    layout: tuple[Table, ...]

    @abstractmethod
    def read(self, table: Table) -> DataFrame:
        """Read a table with its declared schema."""

    @property
    def notifications(self) -> DataFrame:
        return self.read(schema.NOTIFICATIONS)

    @property
    def patients(self) -> DataFrame:
        return self.read(schema.PATIENTS)

    @property
    def clinical(self) -> DataFrame:
        return self.read(schema.CLINICAL)

    @property
    def geography(self) -> DataFrame:
        return self.read(schema.GEOGRAPHY)

    @property
    def states(self) -> DataFrame:
        return self.read(schema.STATES)

    @property
    def municipalities(self) -> DataFrame:
        return self.read(schema.MUNICIPALITIES)

    @property
    def diseases(self) -> DataFrame:
        return self.read(schema.DISEASES)


class TableFolder(CaseTables):
    """A read-only folder with one Parquet file or directory per table, e.g. ``patients.parquet``."""

    layout = schema.ANALYSIS_TABLES

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def path(self, table: Table) -> str:
        return f"{self.folder}/{table.title or table.name}.parquet"

    def read(self, table: Table) -> DataFrame:
        return self.spark.read.schema(table.ddl).parquet(self.path(table))

    @property
    def raw_export(self) -> DataFrame:
        return self.read(schema.RAW_EXPORT)


class FrameTables(CaseTables):
    """Tables backed by DataFrames, e.g. from a catalog. Missing tables are read as empty."""

    layout = schema.ANALYSIS_TABLES

    def __init__(self, frames: Mapping[Table, DataFrame]):
        self.spark = next(iter(frames.values())).sparkSession
        self._frames = frames

    def read(self, table: Table) -> DataFrame:
        return (
            self._frames[table]
            if table in self._frames
            else empty_table(self.spark, table)
        )


def conform_to_schema(df: DataFrame, table: Table) -> DataFrame:
    """Select and cast the table's columns in schema order, filling missing columns with null."""
    input_columns = set(df.columns)
    return df.selectExpr(
        *(
            f"CAST({name if name in input_columns else 'NULL'} AS {data_type}) AS {name}"
            for name, data_type in table.types.items()
        )
    )


def read_input(
    spark: SparkSession, path: str, table: Table, required: Iterable[str]
) -> DataFrame:
    """Read external Parquet data into the table's schema. Key and ``required`` columns must exist."""
    df = spark.read.parquet(path)
    df = df.toDF(*(name.lower() for name in df.columns))
    if missing_columns := sorted({*table.key, *required} - set(df.columns)):
        raise ValueError(f"{path} lacks the columns {missing_columns}.")
    return conform_to_schema(df, table)


def empty_table(spark: SparkSession, table: Table) -> DataFrame:
    """Return an empty DataFrame with the table's schema."""
    return conform_to_schema(spark.range(1).filter(lit(False)).drop("id"), table)
