"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` contains the tables ``documents``,
``labels`` and ``benchmark``. All stages but the last preserve the columns of ``docs``, including
any extra ones. Null text is treated as empty, text length is unlimited, and empty input produces
an empty result.
"""

from pyspark.sql import DataFrame, SparkSession

from epiledger.llm import (
    decontamination,
    jaccard_join,
    quality_classifier,
    queries,
    secret_scan,
)
from epiledger.sources.outputs import write_table
from epiledger.sources.scratch import scratch_scope, new_scratch_path


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a classifier on the labelled documents in ``sf_dir`` and drop rows scoring below 0.7.

    Each row is scored on its own text, regardless of id. Without training labels, all rows are kept.
    """
    training_docs = queries.read_table(spark, sf_dir)
    model = quality_classifier.fit(
        training_docs, queries.training_labels(spark, sf_dir)
    )
    return quality_classifier.filter_by_score(docs, model) if model.examples else docs


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row, the one with the lowest id, from each group of exact and near duplicates.

    Rows with a null id are always kept.
    """
    return jaccard_join.drop_near_duplicates(docs)


def drop_contaminated_docs(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop every row whose text contains a passage from a benchmark item, regardless of id."""
    return decontamination.drop_contaminated(
        docs, queries.read_table(spark, sf_dir, "benchmark")
    )


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets in each row's text and update ``n_chars`` if present. Null text stays null."""
    return secret_scan.redact(
        docs, length_column="n_chars" if "n_chars" in docs.columns else None
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split each row's token ids into chunks and pack them into 2,048-token sequences.

    Each row is treated as a separate document, regardless of id. ``packing.assemble_sequences``
    turns the result into padded sequences.
    """
    return queries.piece_layout(docs, keep_ids=True)


STAGES = [
    ("quality_classifier", filter_by_quality),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated_docs),
    ("secret_redaction", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``; each reads the previous one's saved output."""
    docs = queries.read_table(spark, sf_dir)
    for name, stage in STAGES:
        path = new_scratch_path(spark, name)
        with scratch_scope(spark):
            docs = write_table(stage(spark, docs, sf_dir), path)
    return docs
