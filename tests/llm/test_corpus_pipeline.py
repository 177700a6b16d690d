import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import length

import corpus_pipeline
from epiledger.sources.scratch import materialize
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    collect_multiset,
    make_corpus_df,
    generate_corrupted_text,
    generate_prose,
)

BENCHMARK_TEXT = generate_prose(5000, 30)
CLEAN_ROWS = [(n, generate_prose(n)) for n in range(200)]
CORRUPTED_ROWS = [(n, generate_corrupted_text(n)) for n in range(200, 320)]
# The password is a dummy test value.
INJECTED_ROWS = [
    (400, generate_prose(1)),
    (401, generate_prose(2) + " Bade."),
    (402, f"{generate_prose(402)} {BENCHMARK_TEXT}"),
    (403, f"{generate_prose(403)} password=made4tests"),
]


def write_folder(folder, rows, labelled=True):
    ids, texts = map(list, zip(*rows))
    quality_labels = pa.array(
        [int(row not in CORRUPTED_ROWS) if labelled else None for row in rows],
        pa.int32(),
    )
    pq.write_table(
        pa.table({"doc_id": ids, "text": texts}), folder / "documents.parquet"
    )
    pq.write_table(
        pa.table({"doc_id": ids, "quality": quality_labels}), folder / "labels.parquet"
    )
    pq.write_table(
        pa.table({"item_id": [0], "text": [BENCHMARK_TEXT]}),
        folder / "benchmark.parquet",
    )
    return str(folder)


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    return write_folder(
        tmp_path_factory.mktemp("corpus"), CLEAN_ROWS + CORRUPTED_ROWS + INJECTED_ROWS
    )


def test_packs_clean_documents_and_drops_corrupted_duplicate_and_contaminated(
    spark, folder
):
    packed_df = corpus_pipeline.run(spark, folder)
    assert {row.doc_id for row in packed_df.collect()} == {*range(200), 403}


def test_each_stage_makes_expected_changes_and_preserves_schema(spark, folder):
    docs_df = make_corpus_df(
        spark, CLEAN_ROWS + CORRUPTED_ROWS + INJECTED_ROWS
    ).withColumn("n_chars", length("text").cast("long"))
    dropped_ids = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        input_df, docs_df = docs_df, materialize(stage(spark, docs_df, folder))
        assert docs_df.dtypes == input_df.dtypes
        dropped_ids.append(
            {
                doc_id
                for (doc_id,) in collect_multiset(input_df, "doc_id")
                - collect_multiset(docs_df, "doc_id")
            }
        )
    assert dropped_ids == [set(dict(CORRUPTED_ROWS)), {400, 401}, {402}, set()]
    ((_, text, *_, n_chars),) = collect_multiset(docs_df) - collect_multiset(input_df)
    assert text.endswith("password=<REDACTED>") and n_chars == len(text)


@pytest.mark.parametrize("stage", dict(corpus_pipeline.STAGES).values())
def test_each_stage_handles_edge_cases_and_empty_input(spark, folder, stage):
    assert (9006,) in collect_multiset(
        stage(spark, make_corpus_df(spark, EDGE_CASE_ROWS), folder), "doc_id"
    )
    assert stage(spark, make_corpus_df(spark, []), folder).collect() == []


def test_invalid_utf8_is_decoded_as_replacement_characters(spark, folder):
    docs_df = spark.sql(
        "VALUES (1L, string(X'61FF62')), (2L, 'a\ufffdb') AS docs(doc_id, text)"
    )
    redacted_df = corpus_pipeline.redact_secrets(spark, docs_df, folder)
    packed_df = corpus_pipeline.pack_sequences(spark, redacted_df, folder)
    assert list(collect_multiset(packed_df, "ids_crc32").values()) == [2]


def test_quality_filter_keeps_all_documents_when_labels_are_missing(spark, tmp_path):
    unlabelled_folder = write_folder(tmp_path, CORRUPTED_ROWS, labelled=False)
    filtered_df = corpus_pipeline.filter_by_quality(
        spark, make_corpus_df(spark, CORRUPTED_ROWS), unlabelled_folder
    )
    assert filtered_df.count() == len(CORRUPTED_ROWS)
