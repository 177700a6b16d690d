"""Batch validation and duplicate detection for individually submitted notifications."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count_if,
    greatest,
    length,
    lit,
    when,
)

from epiledger.functions.labels import DEATHS
from epiledger.operators.cases import case_key
from epiledger.operators.joins import (
    join_lookup,
    flag_unknown_codes,
    build_join_prefilter,
)
from epiledger.operators.rules import DOMAINS
from epiledger.schema import MAX_LENGTHS
from epiledger.sources.scratch import materialize
from epiledger.sources.tables import CaseTables

INSERTED = "inserted"
DUPLICATE = "duplicate"
REJECTED = "rejected"

# Submissions have no death date, which the clinical rules require for fatal outcomes.
SUBMITTABLE_OUTCOMES = tuple(code for code in DOMAINS["evolucao"] if code not in DEATHS)

_MUNICIPALITY_COLUMNS = ("id_municipio_resi", "id_municipio_not")


def with_rejection_reason(submissions: DataFrame, tables: CaseTables) -> DataFrame:
    """Add ``reason``: the first failed check, or null if none fail. Null values pass all checks."""
    flagged = submissions
    for name, columns, valid_codes in (
        ("disease", ["id_agravo"], tables.diseases.select("id_cid")),
        (
            "municipality",
            _MUNICIPALITY_COLUMNS,
            tables.municipalities.select("id_municipio"),
        ),
    ):
        flagged = flag_unknown_codes(
            flagged, columns, valid_codes, name, spread_by="submission_id"
        )
    length_violations = (
        length(name) > MAX_LENGTHS[name] for name in ("cs_sexo", "nu_idade_n")
    )
    checks = {
        "classi_fin": ~col("classi_fin").isin(*DOMAINS["classi_fin"]),
        "too_long": greatest(*length_violations),
        "disease": col("disease"),
        "evolucao": ~col("evolucao").isin(*SUBMITTABLE_OUTCOMES),
        "municipality": col("municipality"),
    }
    reason = coalesce(*(when(failed, name) for name, failed in checks.items()))
    return flagged.select(*submissions.columns, reason.alias("reason"))


def validate_submissions(
    submissions: DataFrame, stored_cases: DataFrame, tables: CaseTables
) -> DataFrame:
    """Assign each distinct submission the ``status`` it would get if inserted sequentially.

    For each case key not in ``stored_cases``, the first valid submission is inserted, earlier
    ones are rejected and all later ones are duplicates.
    A submission with a null disease code never matches another record.
    """
    incoming = materialize(with_rejection_reason(submissions, tables)).select(
        "*", case_key()
    )
    stored_keys = build_join_prefilter(incoming, "case_key")(
        stored_cases.select(case_key())
    )

    submission_id = col("submission_id")
    is_valid = col("reason").isNull()
    incoming_keys = incoming.filter(col("id_agravo").isNotNull()).select(
        "case_key",
        when(is_valid, submission_id).alias("valid_id"),
        lit(False).alias("is_stored"),
    )
    key_stats = (
        incoming_keys.unionByName(
            stored_keys.withColumn("is_stored", lit(True)), allowMissingColumns=True
        )
        .groupBy("case_key")
        .agg(
            count_if(~col("is_stored")).alias("offers"),
            F.min("valid_id").alias("first_valid"),
            bool_or("is_stored").alias("is_stored"),
        )
    )
    duplicate_keys = key_stats.filter(
        col("offers") + col("is_stored").cast("int") > 1
    ).drop("offers")
    status = (
        when(col("is_stored") | (submission_id > col("first_valid")), DUPLICATE)
        .when(is_valid, INSERTED)
        .otherwise(REJECTED)
    )
    joined = join_lookup(
        incoming, materialize(duplicate_keys), "case_key", spread_by="submission_id"
    )
    return joined.select(
        *submissions.columns,
        status.alias("status"),
        when(status == REJECTED, col("reason")).alias("reason"),
    )
