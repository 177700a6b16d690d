import numpy as np
import pyarrow as pa
import pytest

from epiledger.llm import queries
from epiledger.llm.quality_classifier import (
    SubwordConfig,
    TrainingConfig,
    fit,
    filter_by_score,
    score_documents,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    collect_multiset,
    make_corpus_df,
    generate_corrupted_text,
    generate_prose,
)

LABELLED_ROWS = [
    (n, generate_corrupted_text(n) if n % 3 == 0 else generate_prose(n))
    for n in range(600)
]


def make_labels_df(spark, pairs):
    ids, labels = zip(*pairs) if pairs else ((), ())
    return spark.createDataFrame(
        pa.table(
            {"doc_id": pa.array(ids, pa.int64()), "label": pa.array(labels, pa.int32())}
        )
    )


@pytest.fixture(scope="module")
def truth(spark):
    edge_case_labels = [(1, 1), (2, None), (None, 0), (4, 7), (77_777, 0)]
    return make_labels_df(
        spark, [(n, int(n % 3 > 0)) for n, _ in LABELLED_ROWS] + edge_case_labels
    )


@pytest.fixture(scope="module")
def model(spark, truth):
    return fit(make_corpus_df(spark, LABELLED_ROWS + LABELLED_ROWS[:5]), truth)


def test_predicts_held_out_sample_labels(spark, sample_folder):
    scored_df = queries.quality_scores(spark, sample_folder)
    assert [dtype for _, dtype in scored_df.dtypes] == [
        "bigint",
        "boolean",
        "double",
        "int",
    ]
    rows = scored_df.join(
        queries.read_table(spark, sample_folder, "labels"), "doc_id"
    ).toPandas()
    rows = rows[rows.held_out]
    assert (rows.predicted == rows.quality).mean() > 0.97
    assert rows.predicted[rows.quality == 0].mean() < 0.2
    train_labels = queries.training_labels(spark, sample_folder).toPandas()
    assert set(rows.doc_id).isdisjoint(train_labels.doc_id)


def test_filter_keeps_only_clean_unseen_documents_and_preserves_columns(spark, model):
    clean_rows = [(n, generate_prose(n)) for n in range(1000, 1040)]
    docs = make_corpus_df(
        spark, clean_rows + [(n, generate_corrupted_text(n)) for n in range(1040, 1080)]
    )
    assert model.examples == len(LABELLED_ROWS)
    assert collect_multiset(filter_by_score(docs, model)) == collect_multiset(
        docs.where("doc_id < 1040")
    )


def test_score_is_softmax_of_mean_embedding(spark, model):
    scored_rows = score_documents(
        make_corpus_df(spark, EDGE_CASE_ROWS).coalesce(1), model
    ).collect()
    bags = model.subwords.bags(pa.chunked_array([[text for _, text in EDGE_CASE_ROWS]]))
    assert [row.doc_id for row in scored_rows] == [
        doc_id for doc_id, _ in EDGE_CASE_ROWS
    ]
    for row, (buckets, weights) in zip(scored_rows, bags, strict=True):
        exp_logits = np.exp(
            model.output @ (weights @ model.embeddings[buckets]) + model.bias
        )
        assert row.score == pytest.approx(exp_logits[1] / exp_logits.sum(), abs=1e-4)
        assert row.predicted == (row.score >= 0.7)


def test_long_text_is_scored_without_truncation(spark, model):
    docs = make_corpus_df(
        spark,
        [
            (1, generate_prose(1, 2_000)),
            (2, generate_prose(1, 2_000) + " " + generate_corrupted_text(4, 20_000)),
        ],
    )
    assert collect_multiset(score_documents(docs, model), "doc_id", "predicted") == {
        (1, 1): 1,
        (2, 0): 1,
    }


def test_character_ngrams_do_not_cross_word_boundaries():
    feature_groups = SubwordConfig().features(
        pa.array(["añb  c", "", "añb"], pa.large_string())
    )
    assert [np.diff(offsets).tolist() for _, offsets in feature_groups] == [
        [2, 0, 1],
        [1, 0, 0],
        [6, 0, 4],
        [4, 0, 3],
        [2, 0, 2],
    ]


def test_training_sample_is_bounded_and_independent_of_partitioning(spark, truth):
    docs = make_corpus_df(spark, LABELLED_ROWS)
    first = fit(docs, truth, training=TrainingConfig(max_rows=50))
    second = fit(docs.repartition(7), truth, training=TrainingConfig(max_rows=50))
    assert first.examples == 50 and np.array_equal(first.embeddings, second.embeddings)
    assert 0 < fit(docs, truth, training=TrainingConfig(max_bytes=5_000)).examples < 10


def test_duplicate_ids_yield_one_example_without_join_explosion(spark):
    range_df = spark.range(1_000_000)
    docs = range_df.selectExpr("id * 0 AS doc_id", "'bade figo' AS text")
    assert (
        fit(docs, range_df.selectExpr("id * 0 AS doc_id", "1 AS label")).examples == 1
    )


def test_classes_are_equally_likely_without_labels(spark, model):
    untrained_model = fit(make_corpus_df(spark, []), make_labels_df(spark, []))
    assert collect_multiset(
        score_documents(make_corpus_df(spark, LABELLED_ROWS[:3]), untrained_model),
        "score",
    ) == {(0.5,): 3}
    assert score_documents(make_corpus_df(spark, []), model).collect() == []
