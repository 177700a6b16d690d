import random
import re
from collections import Counter

import pytest

from epiledger.llm import queries
from epiledger.llm.quality_rules import BAD, fit_label_model, classify_quality
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    collect_multiset,
    make_corpus_df,
    generate_corrupted_text,
    generate_prose,
    split_words,
)

BASE_COLUMNS = (
    "doc_id n_words word_chars n_symbols n_dup_lines n_repeat_words base_failed".split()
)


def reference_counts(doc_id, text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    n_repeat_words = len(
        {
            i + n
            for i, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for n in range(8)
        }
    )
    return (
        doc_id,
        len(words),
        sum(map(len, words)),
        len(re.findall("[#*$%&|<>]", text or "")),
        len(lines) - len(set(lines)),
        n_repeat_words,
        len(words) < 20 or 100 * n_repeat_words > 30 * len(words),
    )


def test_counts_match_reference_for_edge_case_and_repetitive_texts(spark):
    rng = random.Random(1)
    fragments = ["a ", "a\n", "b ", "\n", " \n", "b\r\n", "<é>\t"]
    rows = [
        (n, "".join(rng.choices(fragments, [9, 3, 4, 1, 1, 1, 1], k=n)))
        for n in range(90)
    ]
    rows += [
        *EDGE_CASE_ROWS,
        (100, generate_prose(1, 10_000) + " " + generate_prose(1, 10_000)),
    ]
    classified_df, _ = classify_quality(make_corpus_df(spark, rows))
    assert collect_multiset(classified_df, *BASE_COLUMNS) == Counter(
        reference_counts(*row) for row in rows
    )
    assert classified_df.where(
        "base_failed AND kept OR NOT p_good BETWEEN 0 AND 1"
    ).isEmpty()


def test_single_failing_rule_is_outvoted_and_corrupted_text_is_rejected(spark):
    clean_rows = [(n, generate_prose(n)) for n in range(200)]
    unpunctuated_rows = [(200, generate_prose(200).replace(".\n", "\n").rstrip("."))]
    docs = make_corpus_df(
        spark,
        clean_rows
        + unpunctuated_rows
        + [(n, generate_corrupted_text(n)) for n in range(300, 340)],
    )
    rows_by_id = {row.doc_id: row for row in classify_quality(docs)[0].collect()}
    assert BAD in rows_by_id[200].votes
    assert {doc_id for doc_id, row in rows_by_id.items() if row.kept} == set(range(201))


def test_keeps_all_documents_in_clean_corpus(spark):
    classified_df, _ = classify_quality(
        make_corpus_df(spark, [(n, generate_prose(n, 20 + n)) for n in range(100)])
    )
    assert collect_multiset(classified_df, "kept") == {(True,): 100}
    assert classify_quality(make_corpus_df(spark, []))[0].collect() == []


def test_accuracies_are_learned_without_labels():
    rng = random.Random(2)
    accuracies = (0.95, 0.85, 0.7, 0.55, 0.9)

    def simulate_votes(true_label):
        votes = (
            true_label if rng.random() < accuracy else -true_label
            for accuracy in accuracies
        )
        return tuple(vote * (rng.random() < 0.8) for vote in votes)

    pattern_counts = Counter(
        simulate_votes(1 if rng.random() < 0.7 else -1) for _ in range(30_000)
    )
    model = fit_label_model(pattern_counts, len(accuracies))
    assert model.good_share == pytest.approx(0.7, abs=0.02)
    assert model.right_on_good == pytest.approx(accuracies, abs=0.02)
    assert model.right_on_bad == pytest.approx(accuracies, abs=0.02)


def test_sample_matches_reference_counts_and_labels(spark, sample_folder, sample_rows):
    classified_df = queries.quality_verdicts(spark, sample_folder)
    assert collect_multiset(classified_df, *BASE_COLUMNS) == Counter(
        reference_counts(*row) for row in sample_rows
    )
    labels_df = queries.read_table(spark, sample_folder, "labels")
    rows = classified_df.where("NOT base_failed").join(labels_df, "doc_id").toPandas()
    assert (
        rows.kept[rows.quality == 1].all()
        and rows.kept[rows.quality == 0].mean() < 0.15
    )
