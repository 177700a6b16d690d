"""Named queries ``(spark, sf_dir)`` that run the corpus operators with production settings.

The directory holds the Parquet tables ``documents``, ``labels``, ``benchmark`` and ``pages``. Large
outputs such as texts and token IDs are reported as hashes.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    crc32,
    lit,
    regexp_extract_all,
    sha2,
    size,
    transform,
)

from epiledger.llm import (
    decontamination,
    jaccard_join,
    language_model,
    licenses,
    packing,
    quality_classifier,
    quality_rules,
    secret_scan,
    substring_dedup,
    url_filter,
)
from epiledger.llm.expressions import WORD_PATTERN, fold

TOKENIZER_FILE = "byte_bpe_50k.json"
END_ID = 1

# Each rule is (host, path prefix, verdict).
URL_RULES = (
    ("org", "/", url_filter.ALLOW),
    ("example.org", "/es/", url_filter.BLOCK),
    ("example.org", "/en/1", url_filter.BLOCK),
    ("com", "/fr/", url_filter.ALLOW),
    ("com", "/de/", url_filter.BLOCK),
)


def read_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _is_holdout() -> Column:
    return fold("doc_id", 4) == 2


def training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quality labels for training, holding out a quarter for evaluation."""
    labels = read_table(spark, data_dir, "labels").filter(~_is_holdout())
    return labels.select("doc_id", col("quality").alias("label"))


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's probability of being labelled good, with a holdout flag."""
    docs = read_table(spark, sf_dir)
    model = quality_classifier.fit(docs, training_labels(spark, sf_dir))
    scored = quality_classifier.score_documents(docs, model)
    return scored.select(
        "doc_id", _is_holdout().alias("held_out"), "score", "predicted"
    )


def piece_layout(
    docs: DataFrame, keep_ids: bool = False, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each piece's position in the packed sequences and a checksum of its token IDs.

    ``tokenizer_dir`` defaults to the ``TOKENIZER_DIR`` environment variable.
    """
    tokenizer_file = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    checksum = crc32("ids").alias("ids_crc32")
    pieces = packing.tokenise_and_split(docs, tokenizer_file, END_ID).select(
        "doc_id", "start", "length", checksum, "doc_tokens", "ids", "row_key"
    )
    projected = pieces if keep_ids else pieces.drop("ids")
    assigned = packing.assign_to_sequences(
        projected, packing.group_count(docs), spread_by="row_key"
    )
    return assigned.drop("row_key")


def packed_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pack all documents into sequences of 2,048 tokens and return one row per piece."""
    return piece_layout(read_table(spark, sf_dir))


def benchmark_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Flag documents that contain a passage from a benchmark item, and identify the item."""
    benchmark = read_table(spark, sf_dir, "benchmark")
    return decontamination.flag_contaminated(read_table(spark, sf_dir), benchmark)


def language_model_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's log probability under a trigram model trained on 90% of the corpus."""
    scored = language_model.score_texts(
        read_table(spark, sf_dir), fold("doc_id", 10) != 0
    )
    renamed = scored.withColumnRenamed("training", "held_out")
    return renamed.withColumn("held_out", ~col("held_out"))


def document_licenses(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's best licence match, and all matches as ``license:start:end``."""
    scanned = licenses.scan_licenses(read_table(spark, sf_dir))
    return scanned.select(
        "doc_id",
        "license",
        "dice",
        size("matches").cast("long").alias("n_matches"),
        _format_spans(col("matches"), "license").alias("matches"),
    )


def quality_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's basic counts and the weighted verdict of the quality rules."""
    classified, _ = quality_rules.classify_quality(read_table(spark, sf_dir))
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return classified.select("doc_id", *count_cols, "base_failed", "kept", "p_good")


def secret_findings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's secrets as ``kind:start:end``, with pattern match counts and hash."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    pattern_kinds = secret_scan.PATTERN_KINDS
    return secret_scan.scan_secrets(read_table(spark, sf_dir)).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in pattern_kinds
        ),
        sha2(_format_spans(filter_spans(*pattern_kinds), "kind"), 256).alias(
            "base_sha256"
        ),
        _format_spans(col("spans"), "kind").alias("spans"),
    )


def near_duplicate_classes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's cluster and link count (Jaccard >= 0.8 on five-word shingles)."""
    clusters = jaccard_join.SimilarityJoin(read_table(spark, sf_dir)).classes()
    return clusters.select("doc_id", "class_id", "n_links")


def url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return whether each page's URL is allowed or blocked, and the matching rule."""
    rules = url_filter.create_rule_table(spark, URL_RULES)
    return url_filter.classify_urls(read_table(spark, sf_dir, "pages"), rules)


def repeated_passage_removal(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count each document's words in duplicated 35-word spans and hash the remaining words."""
    cleaned = substring_dedup.remove_repeats(read_table(spark, sf_dir))
    remaining_text = concat_ws(" ", regexp_extract_all("text", lit(WORD_PATTERN), 0))
    return cleaned.select(
        "doc_id", "n_words", "n_removed", sha2(remaining_text, 256).alias("kept_sha256")
    )


def _format_spans(spans: Column, label_field: str) -> Column:
    def format_span(span: Column) -> Column:
        return concat_ws(":", span[label_field], span["start"], span["end"])

    return concat_ws(",", transform(spans, format_span))
