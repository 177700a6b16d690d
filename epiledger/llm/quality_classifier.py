"""A text classifier based on supervised subword embeddings (Joulin et al., 2017).

Words, word bigrams and character n-grams are hashed into buckets, each with a learned embedding. A
document is represented by its mean embedding, which a softmax layer maps to class probabilities.
The model is trained on a bounded sample of the labelled rows; scoring reads each text in full and
requires no shuffle.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, broadcast, col, octet_length, xxhash64

from epiledger.llm import words
from epiledger.llm.batches import limit_arrow_batch_size
from epiledger.llm.expressions import select_id_and_text, text_or_empty

GOOD_LABEL = 1
THRESHOLD = 0.7

_CHAR_MULTIPLIER = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class SubwordConfig:
    """Feature hashing settings and feature extraction."""

    bucket_bits: int = 19
    longest_char_ngram: int = 4

    def features(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the bucket of every occurrence and the per-text offsets for each feature type."""
        tokens = words.Words.of(texts)
        shift = np.uint64(64 - self.bucket_bits)
        yield (tokens.hashes >> shift).view(np.int64), tokens.bounds

        starts = tokens.window_starts(2)
        first = tokens.hashes[starts]
        second = tokens.hashes[starts + 1]
        # All repeated-word bigrams share one bucket, so the feature generalises to unseen words.
        bigrams = words.combine_hashes(first, second) * (first != second)
        yield (bigrams >> shift).view(np.int64), np.searchsorted(starts, tokens.bounds)
        yield from self._char_ngrams(texts)

    def _char_ngrams(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield hashed character n-grams (n >= 2) of each word, padded with a space per side."""
        padded = b" " + b"  ".join(texts.cast(pa.large_binary()).to_pylist()) + b" "
        chars = padded.translate(words.PRESERVE_CASE_TABLE).decode().encode("utf-32-le")
        chars = np.frombuffer(chars, np.uint32)
        text_starts = words.lengths_to_offsets(pc.utf8_length(texts).to_numpy() + 2)
        in_word = chars != ord(" ")
        hashes = chars * _CHAR_MULTIPLIER
        is_valid = np.ones(len(chars), bool)
        for n in range(2, self.longest_char_ngram + 1):
            hashes = (
                (hashes ^ (hashes >> 15))[:-1] + chars[n - 1 :]
            ) * _CHAR_MULTIPLIER
            is_valid = is_valid[:-1] & (
                in_word[n - 2 : -1] if n > 2 else in_word[:-1] | in_word[1:]
            )
            starts = np.flatnonzero(is_valid)
            yield hashes[starts] >> (32 - self.bucket_bits), np.searchsorted(
                starts, text_starts
            )

    def bags(self, texts: pa.ChunkedArray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield each text's distinct feature buckets and their relative frequencies."""
        for chunk in words.iter_slices(texts):
            features = list(self.features(chunk))
            for row in range(len(chunk)):
                row_buckets = [
                    buckets[bounds[row] : bounds[row + 1]]
                    for buckets, bounds in features
                ]
                buckets, counts = np.unique(
                    np.concatenate(row_buckets), return_counts=True
                )
                yield buckets.astype(np.int32), (counts / max(counts.sum(), 1)).astype(
                    np.float32
                )


@dataclass(frozen=True)
class TrainingConfig:
    """Training settings. The sample is capped at ``max_rows`` full texts and ``max_bytes`` total."""

    max_rows: int = 5_000
    max_bytes: int = 16 << 20
    dimensions: int = 8
    epochs: int = 5
    learning_rate: float = 0.1
    seed: int = 0


@dataclass(frozen=True)
class Classifier:
    """Per-bucket ``embeddings`` and a softmax layer, trained on ``examples`` texts."""

    subwords: SubwordConfig
    embeddings: np.ndarray
    output: np.ndarray
    bias: np.ndarray
    examples: int

    def probability(self, spark: SparkSession, text: Column, label: int) -> Column:
        """Return the probability of ``label``. Null or empty texts are scored on the bias alone."""
        limit_arrow_batch_size(spark)
        # The output layer is linear, so precompute logits per bucket instead of per document. The
        # size of the broadcast table depends only on the configuration.
        logit_table = spark.sparkContext.broadcast(
            np.ascontiguousarray(self.output @ self.embeddings.T)
        )
        subwords, bias = self.subwords, self.bias

        def score_chunk(texts: pa.Array) -> np.ndarray:
            logits = np.zeros((len(bias), len(texts)))
            counts = np.zeros(len(texts))
            for buckets, bounds in subwords.features(texts):
                logits += [
                    words.segment_sums(row.take(buckets), bounds)
                    for row in logit_table.value
                ]
                counts += np.diff(bounds)
            return _softmax(logits / np.maximum(counts, 1) + bias[:, None])[label]

        @arrow_udf("double")
        def class_probability(texts: pa.Array) -> pa.Array:
            return pa.array(
                np.concatenate(
                    [score_chunk(chunk) for chunk in words.iter_slices(texts)]
                )
            )

        return class_probability(text)


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=0))
    return exp_logits / exp_logits.sum(axis=0)


def fit(
    docs: DataFrame,
    labels: DataFrame,
    num_classes: int = 2,
    subwords: SubwordConfig = SubwordConfig(),
    training: TrainingConfig = TrainingConfig(),
) -> Classifier:
    """Train a classifier on ``labels`` (``doc_id``, ``label``) and the matching documents.

    Null, out-of-range and unmatched labels are ignored, and duplicate rows count once. With no
    training examples, the model predicts a uniform distribution for every text.
    """
    sample = _sample_labelled_texts(
        docs, labels.filter(col("label").between(0, num_classes - 1)), training
    )
    bags = list(subwords.bags(sample["text"]))
    return _fit_sgd(bags, sample["label"].to_pylist(), num_classes, subwords, training)


def _sample_labelled_texts(
    docs: DataFrame, labels: DataFrame, training: TrainingConfig
) -> pa.Table:
    """Sample labelled texts in hash order, selecting on byte size to avoid shuffling the texts.

    Both sides are deduplicated before the join, as an ID duplicated in both would fan out.
    """
    keyed = select_id_and_text(docs).withColumn("key", xxhash64("doc_id", "text"))
    candidates = (
        keyed.select("doc_id", "key", octet_length("text").alias("size"))
        .distinct()
        .join(labels.select("doc_id", col("label").cast("int")).distinct(), "doc_id")
        .select("key", "label", "size")
        .orderBy("key", "label")
        .limit(training.max_rows)
    )
    keys = []
    targets = []
    remaining_bytes = training.max_bytes
    for key, label, size in candidates.collect():
        if size <= remaining_bytes:
            keys.append(key)
            targets.append(label)
            remaining_bytes -= size
    selected = pa.table(
        {"key": pa.array(keys, pa.int64()), "label": pa.array(targets, pa.int32())}
    )
    selected = broadcast(docs.sparkSession.createDataFrame(selected))
    sample = (
        keyed.join(selected, "key").select("key", "label", "text").distinct().toArrow()
    )
    return sample.sort_by([("key", "ascending"), ("label", "ascending")])


def _fit_sgd(
    bags: Sequence[tuple[np.ndarray, np.ndarray]],
    labels: Sequence[int],
    num_classes: int,
    subwords: SubwordConfig,
    training: TrainingConfig,
) -> Classifier:
    """Minimise cross-entropy with SGD, decaying the learning rate linearly to zero."""
    rng = np.random.default_rng(training.seed)
    embeddings = np.zeros((1 << subwords.bucket_bits, training.dimensions), np.float32)
    output = rng.normal(
        0, training.dimensions**-0.5, (num_classes, training.dimensions)
    )
    output = output.astype(np.float32)
    bias = np.zeros(num_classes, np.float32)
    # Averaging over thousands of features gives each a tiny gradient. Rescale so that a typical
    # document's mean embedding has the same step size as the output layer.
    squared_norms = [freqs @ freqs for _, freqs in bags if len(freqs)]
    grad_scale = 1 / float(np.median(squared_norms)) if squared_norms else 1.0

    order = np.concatenate([rng.permutation(len(bags)) for _ in range(training.epochs)])
    for step, example in enumerate(order):
        buckets, freqs = bags[example]
        vectors = embeddings.take(buckets, axis=0)
        mean = freqs @ vectors
        error = _softmax(output @ mean + bias)
        error[labels[example]] -= 1
        error *= training.learning_rate * (1 - step / len(order))
        clipped_scale = grad_scale / max(grad_scale * float(freqs @ freqs), 1)
        embeddings[buckets] = vectors - np.outer(
            freqs, clipped_scale * (error @ output)
        )
        output -= np.outer(error, mean)
        bias -= error
    return Classifier(subwords, embeddings, output, bias, len(bags))


def score_documents(
    docs: DataFrame, model: Classifier, threshold: float = THRESHOLD
) -> DataFrame:
    """Return ``doc_id``, ``score`` and ``predicted`` for each input row.

    The score is the probability of class 1, and a score equal to the threshold predicts 1. Rows
    with a null or duplicate ID are scored like any other.
    """
    score = model.probability(docs.sparkSession, col("text"), GOOD_LABEL)
    scored = select_id_and_text(docs).select("doc_id", score.alias("score"))
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))


def filter_by_score(
    docs: DataFrame, model: Classifier, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows that score at least ``threshold``, preserving all columns."""
    return docs.filter(
        model.probability(docs.sparkSession, text_or_empty(), GOOD_LABEL) >= threshold
    )
