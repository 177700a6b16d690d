import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from epiledger.llm.words import Words, distinct, rolling_hashes, iter_slices
from tests.llm.corpus import split_words

TEXTS = st.lists(st.none() | st.text("ab\x00é \n\t ", max_size=60), max_size=6)


def same_grouping(left, right):
    return len(set(left)) == len(set(right)) == len(set(zip(left, right, strict=True)))


@settings(deadline=None)
@given(TEXTS)
def test_words_have_correct_offsets_and_are_hashed_by_content(texts):
    words = Words.of(pa.array(texts, pa.string()))
    decoded_words = [
        [
            (text or "").encode()[words.starts[i] : words.ends[i]].decode()
            for i in range(*span)
        ]
        for text, *span in zip(texts, words.bounds, words.bounds[1:])
    ]
    assert decoded_words == list(map(split_words, texts))
    assert same_grouping(sum(decoded_words, []), words.hashes.tolist())


@settings(deadline=None)
@given(st.lists(st.sampled_from("ab"), max_size=60), st.integers(1, 12))
def test_rolling_hashes_are_equal_iff_ngrams_are_equal(words, width):
    hashes = rolling_hashes(Words.of(pa.array([" ".join(words)])).hashes, width)
    ngrams = [tuple(words[i : i + width]) for i in range(len(words) - width + 1)]
    assert same_grouping(ngrams, hashes.tolist())


@settings(deadline=None)
@given(st.lists(st.integers(0, 9) | st.integers(2**64 - 9, 2**64 - 1)))
def test_distinct_matches_numpy_unique(keys):
    keys = np.array(keys, np.uint64)
    for actual, expected in zip(distinct(keys), np.unique(keys, return_inverse=True)):
        assert actual.tolist() == expected.tolist()


def test_slices_preserve_text_boundaries_and_order():
    texts = ["a" * size for size in (3, 50, 0, 4, 4, 4, 9)]
    batches = [batch.to_pylist() for batch in iter_slices(pa.array(texts), 8)]
    assert sum(batches, []) == texts and len(batches) > 2
