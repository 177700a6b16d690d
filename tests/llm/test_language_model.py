import math
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from epiledger.llm import language_model, queries
from epiledger.llm.language_model import uniform_weights, fit_weights, score_texts
from epiledger.llm.shards import ShardLayout
from tests.llm.corpus import EDGE_CASE_ROWS, make_corpus_df, generate_prose

END, START = b" end", b" start"


def tokenize(text):
    return [*(text or "").encode().lower().split(), END]


def count_ngrams(text):
    """Count the text's n-grams and their contexts. Context keys end in None."""
    padded = [START, START, *tokenize(text)]
    ngrams = [
        tuple(padded[i - n : i + 1]) for i in range(2, len(padded)) for n in range(3)
    ]
    return Counter(ngrams) + Counter((*ngram[:-1], None) for ngram in ngrams)


def reference_token_probabilities(text, get_count, vocab_size):
    """Yield each token's bucket and its probabilities under n-gram orders 0 to 3."""
    padded = [START, START, *tokenize(text)]
    for i in range(2, len(padded)):
        ngrams = [tuple(padded[i - n : i + 1]) for n in range(3)]
        context_counts = [get_count((*ngram[:-1], None)) for ngram in ngrams]
        context_len = max(n for n in range(3) if context_counts[n])
        bucket = (
            context_len
            and context_len * language_model._LOG2_BUCKETS
            + context_counts[context_len].bit_length()
        )
        yield bucket, [
            1 / (vocab_size + 1),
            *(get_count(g) / max(c, 1) for g, c in zip(ngrams, context_counts)),
        ]


def assert_base_metrics(scored_rows, rows, is_training):
    counts = Counter(
        t for doc_id, text in rows if is_training(doc_id) for t in tokenize(text)
    )
    total = counts.total()

    def expected_metrics(doc_id, text):
        token_counts = [counts[token] for token in tokenize(text)]
        base_score = sum(
            math.log10((c + 0.1) / (total + 0.1 * (len(counts) + 1)))
            for c in token_counts
        )
        return (
            doc_id or 0,
            len(token_counts),
            sum(c > 0 for c in token_counts),
            total,
            base_score,
        )

    actual = [
        (r.doc_id or 0, r.n_tokens, r.n_known, r.train_tokens, r.base_score)
        for r in scored_rows
    ]
    assert sorted(actual) == [
        pytest.approx(row) for row in sorted(expected_metrics(*row) for row in rows)
    ]
    assert all(-math.inf < row.score <= 1e-9 for row in scored_rows)


def generate_markov_text(seed):
    """Generate numbered words from a Markov chain where word n + 1 usually follows word n."""
    rng, word_id, words = random.Random(seed), 0, []
    for _ in range(rng.randint(0, 60)):
        word_id = (word_id + 1) % 40 if rng.random() < 0.7 else rng.randrange(300)
        words.append(f"{rng.choice('wW')}{word_id}")
    return " ".join(words)


@pytest.mark.parametrize(
    "layout", [ShardLayout(), ShardLayout(shard_bytes=1_500, fan_out=3)]
)
def test_scores_match_reference_model_for_any_shard_layout(spark, layout):
    rows = [(n, generate_markov_text(n)) for n in range(150)]
    train_texts = [text for n, text in rows if n % 5]
    counts = sum(map(count_ngrams, train_texts), Counter())
    vocab_size = sum(len(ngram) == 1 for ngram in counts) - 1

    held_out = []
    for text, doc_counts in zip(train_texts, map(count_ngrams, train_texts)):
        del doc_counts[None,]
        held_out += reference_token_probabilities(
            text, lambda ngram: counts[ngram] - doc_counts[ngram], vocab_size
        )
    bins = defaultdict(list)
    for bucket, (uniform, unigram, *higher_orders) in held_out:
        estimates = round(unigram * counts[None,]), *higher_orders
        exponents = (math.frexp(value)[1] if value else None for value in estimates)
        bins[bucket, *exponents].append([uniform, unigram, *higher_orders])

    def reference_scores(groups):
        buckets, sizes, means = zip(
            *((b, len(group), np.mean(group, axis=0)) for b, group in groups)
        )
        weights = fit_weights(np.array(buckets), np.array(sizes), np.transpose(means))
        doc_probs = (
            reference_token_probabilities(text, counts.__getitem__, vocab_size)
            for _, text in rows
        )
        return [
            sum(math.log10(weights[bucket] @ probs) for bucket, probs in doc)
            for doc in doc_probs
        ]

    scored_rows = score_texts(
        make_corpus_df(spark, rows), col("doc_id") % 5 > 0, layout=layout
    ).collect()
    assert_base_metrics(scored_rows, rows, lambda doc_id: doc_id % 5)
    scores = [row.score for row in sorted(scored_rows)]
    assert scores == pytest.approx(
        reference_scores((key[0], group) for key, group in bins.items())
    )
    unbinned_scores = reference_scores((bucket, [probs]) for bucket, probs in held_out)
    assert sum(scores[::5]) == pytest.approx(sum(unbinned_scores[::5]), rel=0.001)
    eval_rows = [row for row in scored_rows if not row.training]
    assert sum(row.score for row in eval_rows) > 0.8 * sum(
        row.base_score for row in eval_rows
    )


def test_expectation_maximisation_recovers_a_known_mixture():
    components = np.array([[0.25] * 4, [0.7, 0.1, 0.1, 0.1], [0, 0, 0.5, 0.5]])
    true_weights = np.array([0.2, 0.5, 0.3])
    bucket = len(uniform_weights(2)) - 1
    weights = fit_weights(
        np.full(4, bucket), 1e7 * true_weights @ components, components, 5_000
    )
    assert weights[bucket] == pytest.approx(true_weights, abs=0.01)
    assert weights[0].tolist() == [0.5, 0.5, 0]


def test_sample_matches_reference_counts(spark, sample_folder, sample_rows):
    def is_training(doc_id):
        return zlib.crc32(str(doc_id).encode()) % 10 != 0

    scored_rows = queries.language_model_scores(spark, sample_folder).collect()
    assert_base_metrics(scored_rows, sample_rows, is_training)
    assert all(row.held_out != is_training(row.doc_id) for row in scored_rows)
    assert sum(row.score - row.base_score for row in scored_rows if row.held_out) > 0


def test_edge_case_rows_are_counted_and_scored(spark):
    scored_df = score_texts(
        make_corpus_df(spark, EDGE_CASE_ROWS),
        col("doc_id") != 9004,
        layout=ShardLayout(20_000),
    )
    assert_base_metrics(
        scored_df.collect(), EDGE_CASE_ROWS, lambda doc_id: doc_id not in (None, 9004)
    )


def test_scores_are_zero_without_training_rows(spark):
    (row,) = score_texts(
        make_corpus_df(spark, [(1, generate_prose(1))]), lit(False)
    ).collect()
    assert (row.n_known, row.train_tokens, row.base_score, row.score) == (0, 0, 0, 0)
    assert score_texts(make_corpus_df(spark, []), lit(True)).collect() == []


def test_duplicate_rows_across_shards_are_all_counted(spark):
    rows = (
        [(1, generate_prose(1, 20))] * 200
        + [(None, generate_prose(1, 30))] * 100
        + [(2, generate_prose(2))]
    )
    scored_df = score_texts(
        make_corpus_df(spark, rows), col("doc_id") > 0, layout=ShardLayout(8_000)
    )
    assert_base_metrics(scored_df.collect(), rows, lambda doc_id: doc_id is not None)
