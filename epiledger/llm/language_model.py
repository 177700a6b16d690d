"""Score texts with an n-gram model smoothed by deleted interpolation (Jelinek and Mercer, 1980).

A token's probability is a weighted sum of the uniform distribution and the maximum-likelihood
estimates of orders 1 to n. The weights are bucketed by the longest context seen in training and
the log2 of its count. They are fitted by expectation-maximisation on leave-one-out counts: each
training document is held out in turn and predicted from all the others.

Every n-gram of every training text is counted, and the counts stay distributed (see ``shards``).
Held-out tokens are aggregated into cells by bucket and by the log2 of their estimates. The number
of cells grows only logarithmically with corpus size, so a single task fits the weights.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from epiledger.llm.expressions import select_id_and_text
from epiledger.llm.shards import (
    KeySpace,
    ShardLayout,
    Shards,
    Tallies,
    Tally,
    Totals,
    read_totals,
)
from epiledger.llm.words import (
    LOWER_CASE_TABLE,
    Words,
    combine_hashes,
    distinct,
    segment_sums,
)

ORDER = 3
MAX_ORDER = 4

# Additive smoothing constant for the unigram baseline.
BASE_SMOOTHING = 0.1

# Unigrams are keyed by 64-bit hashes. Higher-order n-grams use shorter fingerprints, so about one
# lookup in 60,000 collides with another n-gram.
NGRAM_BITS = 36

_END = np.uint64(0x3C6EF372FE94F82B)
_START = np.uint64(0xA54FF53A5F1D36F1)
_LOG2_BUCKETS = 48
_MODEL_SCHEMA = "model struct<tokens: long, types: long, weights: binary>"


@dataclass(frozen=True)
class MixtureModel:
    """Training token count, vocabulary size, and weights indexed by bucket and order (from 0)."""

    tokens: int
    types: int
    weights: np.ndarray

    def components(self, estimates: np.ndarray) -> np.ndarray:
        """Return probabilities for orders 0 to n from unigram counts and higher-order estimates."""
        uniform = np.full(estimates.shape[1], 1 / (self.types + 1))
        unigram = estimates[0] / self.tokens if self.tokens else uniform
        return np.vstack([uniform, unigram, estimates[1:]])


def uniform_weights(order: int) -> np.ndarray:
    """Return equal weights for each bucket over the orders whose context was seen in training."""
    seen_orders = np.repeat(np.tri(order, order + 1, 1), _LOG2_BUCKETS, axis=0)
    return seen_orders / seen_orders.sum(axis=1, keepdims=True)


def fit_weights(
    buckets: np.ndarray,
    counts: np.ndarray,
    components: np.ndarray,
    max_iterations: int = 200,
) -> np.ndarray:
    """Fit the weights by expectation-maximisation, given each cell's held-out token ``counts``.

    Each bucket gets one evenly split pseudo-count, so the weight of a seen order is never zero.
    """
    weights = prior = uniform_weights(len(components) - 1)
    for _ in range(max_iterations):
        responsibilities = weights[buckets].T * components
        responsibilities *= counts / responsibilities.sum(axis=0)
        expected = prior + np.transpose(
            [np.bincount(buckets, row, len(prior)) for row in responsibilities]
        )
        prev_weights = weights
        weights = expected / expected.sum(axis=1, keepdims=True)
        if np.abs(weights - prev_weights).max() < 1e-5:
            break
    return weights


class _ShardTokens:
    """A shard's tokens: each text's lowercased words followed by an end token."""

    def __init__(self, rows: pa.Table):
        words = Words.of(rows["text"], LOWER_CASE_TABLE)
        self.hashes = np.insert(words.hashes, words.bounds[1:], _END)
        self.bounds = words.bounds + np.arange(len(words.bounds))
        self.training = np.repeat(rows["training"].to_numpy(), np.diff(self.bounds))

    def before(self, values: np.ndarray, fill_value) -> np.ndarray:
        """Lag ``values`` by one token, using ``fill_value`` for the first token of each text."""
        shifted = np.roll(values, 1)
        shifted[self.bounds[:-1]] = fill_value
        return shifted

    def keys(self, key_spaces: dict[int, KeySpace]) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each order with the keys of the n-grams ending at each token."""
        ngrams = self.hashes
        for order, key_space in key_spaces.items():
            if order > 1:
                ngrams = combine_hashes(self.before(ngrams, _START), self.hashes)
            yield order, key_space.keys(ngrams)

    def estimate(self, counts: np.ndarray) -> np.ndarray:
        """Convert counts of orders above 1 to relative frequencies in place and return the buckets.

        The context count is that of the preceding n-gram. The start count equals the end count.
        """
        buckets = np.zeros(counts.shape[1], np.int64)
        start_counts = counts[0, self.bounds[1:] - 1]
        for context_len in range(len(counts) - 1, 0, -1):
            context_counts = self.before(counts[context_len - 1], start_counts)
            counts[context_len] = np.minimum(
                counts[context_len], context_counts
            ) / np.maximum(context_counts, 1)
            context_buckets = (
                context_len * _LOG2_BUCKETS + _log2_bucket(context_counts)
            ) * (context_counts > 0)
            np.maximum(buckets, context_buckets, out=buckets)
        return buckets


def _log2_bucket(values: np.ndarray) -> np.ndarray:
    """Return 0 for zero, otherwise ``abs(floor(log2(value))) + 1`` capped at the last bucket."""
    return np.minimum(np.abs(np.frexp(values)[1] - 1) + 1, _LOG2_BUCKETS - 1) * (
        values > 0
    )


@dataclass(frozen=True)
class _NgramPasses:
    """The count, hold-out, fit and score passes. The ``topic`` column holds the n-gram order."""

    spaces: dict[int, KeySpace]

    @property
    def sums(self) -> list[str]:
        return [f"sum_{order}" for order in self.spaces]

    @property
    def cell_schema(self) -> pa.Schema:
        int_fields = dict.fromkeys(["cell", "tokens"], pa.int64())
        return pa.schema(
            int_fields | dict.fromkeys(["types", *self.sums], pa.float64())
        )

    def count(self, rows: pa.Table, _: Totals) -> Tallies:
        tokens = _ShardTokens(rows)
        return {
            order: Tally.of(keys, tokens.training)
            for order, keys in tokens.keys(self.spaces)
        }

    def hold_out(self, rows: pa.Table, lookup_results: pa.Table) -> pa.Table:
        tokens = _ShardTokens(rows)
        totals = read_totals(lookup_results)
        text_ids = np.repeat(np.arange(len(rows)), np.diff(tokens.bounds))
        estimates = np.empty((len(self.spaces), len(text_ids)))
        for order, keys in tokens.keys(self.spaces):
            index = distinct(keys)[1]
            per_text_index = distinct((index * len(rows) + text_ids).view(np.uint64))[1]
            estimates[order - 1] = (
                totals[order][index] - np.bincount(per_text_index)[per_text_index]
            )
            if order == 1:
                # Weight occurrences by 1 / count so each word adds one to the vocabulary size.
                type_weights = 1 / totals[order][index[tokens.training]]

        cells = tokens.estimate(estimates)
        for row in estimates:
            cells = cells * _LOG2_BUCKETS + _log2_bucket(row)
        cells, index = distinct(cells[tokens.training].view(np.uint64))
        sums = [np.bincount(index, row[tokens.training]) for row in estimates]
        columns = [
            cells.view(np.int64),
            np.bincount(index),
            np.bincount(index, type_weights),
            *sums,
        ]
        return pa.table(columns, self.cell_schema)

    def fit(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if not (batches := list(batches)):
            return
        cells = pa.Table.from_batches(batches).sort_by("cell")
        order = len(self.spaces)
        counts = cells["tokens"].to_numpy()
        vocab_size = round(cells["types"].to_numpy().sum())
        initial_model = MixtureModel(
            int(counts.sum()), vocab_size, uniform_weights(order)
        )
        means = np.array([cells[name].to_numpy() for name in self.sums]) / counts
        buckets = cells["cell"].to_numpy() // _LOG2_BUCKETS**order
        weights = fit_weights(buckets, counts, initial_model.components(means))
        model = {
            "tokens": initial_model.tokens,
            "types": initial_model.types,
            "weights": weights.tobytes(),
        }
        yield pa.RecordBatch.from_pylist([{"model": model}])

    def score(self, rows: pa.Table, lookup_results: pa.Table) -> pa.Table:
        tokens = _ShardTokens(rows)
        totals = read_totals(lookup_results)
        model = self._mixture(lookup_results)
        counts = np.empty((len(self.spaces), len(tokens.hashes)))
        for order, keys in tokens.keys(self.spaces):
            counts[order - 1] = totals[order][distinct(keys)[1]]
        known_counts = segment_sums(counts[0] > 0, tokens.bounds)
        base_probs = (counts[0] + BASE_SMOOTHING) / (
            model.tokens + BASE_SMOOTHING * (model.types + 1)
        )
        buckets = tokens.estimate(counts)
        mixture_probs = sum(
            w[buckets] * p for w, p in zip(model.weights.T, model.components(counts))
        )
        scores = [
            segment_sums(np.log10(probs), tokens.bounds)
            for probs in (base_probs, mixture_probs)
        ]
        token_counts = [
            np.diff(tokens.bounds),
            known_counts,
            np.full(len(rows), model.tokens),
        ]
        return pa.table(
            [rows["doc_id"], rows["training"], *token_counts, *scores], _SCORE_SCHEMA
        )

    def _mixture(self, lookup_results: pa.Table) -> MixtureModel:
        default_weights = uniform_weights(len(self.spaces))
        if not len(fitted := lookup_results["model"].drop_null()):
            return MixtureModel(0, 0, default_weights)
        num_tokens, vocab_size, weights = fitted[0].as_py().values()
        return MixtureModel(
            num_tokens,
            vocab_size,
            np.frombuffer(weights).reshape(default_weights.shape),
        )


_SCORE_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "training": pa.bool_()}
    | dict.fromkeys(["n_tokens", "n_known", "train_tokens"], pa.int64())
    | dict.fromkeys(["base_score", "score"], pa.float64())
)


def score_texts(
    docs: DataFrame,
    is_training: Column,
    order: int = ORDER,
    layout: ShardLayout = ShardLayout(),
) -> DataFrame:
    """Score every row with a model trained on the rows where ``is_training`` is true.

    Texts are split on ASCII whitespace, A to Z are lowercased, and an end token is appended.
    Returns ``doc_id``, ``training``, ``n_tokens``, ``n_known`` (tokens seen in training),
    ``train_tokens``, ``score`` (the log10 probability of the text), ``perplexity`` and
    ``base_score`` (the score under a unigram baseline with additive smoothing).

    A null or empty text has only the end token, and a null condition is treated as false. Duplicate
    rows are each counted, and ids may be null. With no training rows, every token maps to the
    single unknown token and both scores are 0.
    """
    if not 1 <= order <= MAX_ORDER:
        raise ValueError(f"The order must lie between 1 and {MAX_ORDER}.")
    shards = Shards(
        select_id_and_text(docs, is_training.eqNullSafe(True).alias("training")), layout
    )
    passes = _NgramPasses(
        {
            n: KeySpace(shards.count, 64 if n == 1 else NGRAM_BITS)
            for n in range(1, order + 1)
        }
    )
    counts = shards.totals(passes.count, passes.spaces)

    cells = shards.map(passes.hold_out, passes.cell_schema, counts)
    cells = cells.groupBy("cell").agg(
        *(F.sum(name).alias(name) for name in cells.columns[1:])
    )
    # Fit in a scalar subquery so that fitting and scoring run as one query and share shuffles.
    model = (
        cells.repartition(1)
        .mapInArrow(lambda batches: passes.fit(batches), _MODEL_SCHEMA)
        .scalar()
    )
    with_model = counts.withColumn("model", when(col("topic") == 1, model))
    scored = shards.map(passes.score, _SCORE_SCHEMA, with_model)
    return scored.withColumn("perplexity", F.pow(10, -col("score") / col("n_tokens")))
