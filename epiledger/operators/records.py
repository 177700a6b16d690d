"""Typed and labelled views of the raw, all-string export."""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, datediff, expr, trunc

from epiledger.functions import labels
from epiledger.functions.ages import decode_age_for_insert, decode_age_for_load
from epiledger.functions.cleaning import as_date, as_integer, as_text, null_if_missing
from epiledger.functions.evaluation import isolate_codegen
from epiledger.functions.packing import unpack
from epiledger.operators.joins import join_lookup
from epiledger.schema import FORM

PARSERS_BY_TYPE = {"string": as_text, "int": as_integer, "date": as_date}


@cache
def parse_field(name: str) -> Column:
    """Parse a raw field to its schema type, or derive ``idade_anos`` or ``latency_days``."""
    if name == "idade_anos":
        return decode_age_for_load(col("nu_idade_n")).alias(name)
    if name == "latency_days":
        return datediff(parse_field("dt_notific"), parse_field("dt_sin_pri")).alias(
            name
        )
    return PARSERS_BY_TYPE[FORM.types[name]](col(name)).alias(name)


def fields_of_type(data_type: str) -> list[str]:
    """Return the names of the form fields of the given type: 'string', 'int' or 'date'."""
    return [name for name, field_type in FORM.types.items() if field_type == data_type]


@cache
def present(name: str) -> Column:
    """Return a raw field unparsed, with missing values converted to null."""
    return null_if_missing(col(name)).alias(name)


def parse_fields(*names: str) -> list[Column]:
    """Apply ``parse_field`` to each name, isolating codegen for use in wide projections."""
    return [isolate_codegen(parse_field(name)).alias(name) for name in names]


def fields_from_array(array_col: str) -> list[Column]:
    """Extract the 37 form fields from an array column that holds them in schema order."""
    return [
        expr(f"get({array_col}, {index}) AS {name}")
        for index, name in enumerate(FORM.columns)
    ]


def unpack_fields(df: DataFrame, packed_col: str) -> DataFrame:
    """Replace ``packed_col`` with the 37 form fields it contains."""
    unpacked_df = df.withColumn(packed_col, unpack(packed_col))
    return unpacked_df.select("*", *fields_from_array(packed_col)).drop(packed_col)


def with_parsed_fields(raw_df: DataFrame, *derived_fields: str) -> DataFrame:
    """Parse all 37 form fields and add ``derived_fields``, leaving other columns unchanged."""
    names = [*FORM.columns, *derived_fields]
    return raw_df.withColumns(dict(zip(names, parse_fields(*names))))


def compare_ages(raw_df: DataFrame) -> DataFrame:
    """Compare each record's age as decoded for a bulk load and for a single-row insert."""
    age_code = col("nu_idade_n")
    return raw_df.select(
        "row_idx",
        decode_age_for_load(age_code).alias("load_age"),
        decode_age_for_insert(age_code).alias("insert_age"),
    ).withColumn("ages_differ", ~col("load_age").eqNullSafe(col("insert_age")))


def with_state_abbreviation(
    df: DataFrame, states_df: DataFrame, spread_by: str
) -> DataFrame:
    """Add ``uf_sigla`` for the integer ``sg_uf_not``, falling back to the code if unmatched."""
    lookup_df = states_df.select(
        col("id_uf").alias("state_code"), col("sg_uf").alias("uf_sigla")
    )
    keyed_df = df.withColumn("state_code", col("sg_uf_not").cast("bigint"))
    return (
        join_lookup(keyed_df, lookup_df, "state_code", spread_by=spread_by)
        .withColumn("uf_sigla", coalesce("uf_sigla", col("state_code").cast("string")))
        .drop("state_code")
    )


def label_records(raw_df: DataFrame, states_df: DataFrame) -> DataFrame:
    """Map each record's codes to readable labels and add its onset month and reporting delay."""
    label_mappings = {
        "raca": ("cs_raca", labels.RACES),
        "sexo": ("cs_sexo", labels.SEXES),
        "gestacao": ("cs_gestant", labels.PREGNANCY),
        "desfecho": ("evolucao", labels.OUTCOMES),
        "classificacao": ("classi_fin", labels.CLASSIFICATIONS),
    }
    required_fields = [
        *(field for field, _ in label_mappings.values()),
        "sg_uf_not",
        "dt_sin_pri",
        "latency_days",
    ]
    parsed_df = raw_df.select("row_idx", *parse_fields(*required_fields))
    return with_state_abbreviation(parsed_df, states_df, "row_idx").select(
        "row_idx",
        *(
            labels.lookup_label(col(field), mapping).alias(name)
            for name, (field, mapping) in label_mappings.items()
        ),
        "uf_sigla",
        trunc("dt_sin_pri", "month").alias("onset_month"),
        "latency_days",
    )
