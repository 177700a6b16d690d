import random
from collections import Counter

import pytest

from epiledger.llm import queries, queries_sql
from epiledger.llm.shards import ShardLayout
from epiledger.llm.substring_dedup import remove_repeats
from tests.comparison import assert_matches_sql
from tests.llm.corpus import EDGE_CASE_ROWS, make_corpus_df, generate_prose, split_words


def reference_dedup(rows, window):
    def get_ngrams(words):
        return [tuple(words[i : i + window]) for i in range(len(words) - window + 1)]

    ngram_counts = Counter(
        ngram for _, text in rows for ngram in get_ngrams(split_words(text))
    )
    for doc_id, words in ((doc_id, split_words(text)) for doc_id, text in rows):
        starts = (
            i for i, ngram in enumerate(get_ngrams(words)) if ngram_counts[ngram] > 1
        )
        removed_indices = frozenset(i + n for i in starts for n in range(window))
        remaining_words = tuple(
            word for i, word in enumerate(words) if i not in removed_indices
        )
        yield doc_id, len(words), len(removed_indices), removed_indices, remaining_words


def assert_matches_reference_dedup(spark, rows, window, layout):
    deduped_rows = remove_repeats(make_corpus_df(spark, rows), window, layout).collect()
    removed_indices = (
        frozenset(i for span in row.repeats for i in range(*span))
        for row in deduped_rows
    )
    actual = (
        (*row[:3], indices, tuple(split_words(row.text)))
        for row, indices in zip(deduped_rows, removed_indices)
    )
    assert Counter(actual) == Counter(reference_dedup(rows, window))
    assert all(
        a.end < b.start
        for row in deduped_rows
        for a, b in zip(row.repeats, row.repeats[1:])
    )


@pytest.mark.parametrize(
    "window, layout",
    [
        (1, ShardLayout()),
        (12, ShardLayout(900)),
        (13, ShardLayout(shard_bytes=900, fan_out=3)),
    ],
)
def test_matches_reference_on_two_word_vocabulary(spark, window, layout):
    rng = random.Random(window)
    rows = [(n, " ".join(rng.choices("ab", k=rng.randint(0, 90)))) for n in range(60)]
    assert_matches_reference_dedup(spark, rows, window, layout)


def test_detects_window_length_duplicate_at_every_alignment(spark):
    def embed_passage(n, passage):
        return n, " ".join([*(f"{n}a{k}" for k in range(n % 19)), *passage, f"{n}z"])

    rows = [
        embed_passage(n, [f"{n // 2}p{k}" for k in range(34 + n // 2 % 2)])
        for n in range(152)
    ]
    rows += [
        (200, "ha " * 36),
        (201, "ho " * 35),
        (202, generate_prose(9006, 30_000)[-900:]),
        *EDGE_CASE_ROWS,
    ]
    rows += [(n, generate_prose(7, 50)) for n in range(300, 400)]
    assert_matches_reference_dedup(spark, rows, 35, ShardLayout(40_000))


def test_preserves_whitespace_in_remaining_text(spark):
    docs = make_corpus_df(spark, [(1, " Día\tuno\nx y z\n\nfin "), (2, "x  y\nz")])
    deduped_rows = remove_repeats(docs, window=3).orderBy("doc_id").collect()
    assert [row.repeats for row in deduped_rows] == [[(2, 5)], [(0, 3)]]
    assert [row.text for row in deduped_rows] == [" Día\tuno\nfin ", ""]
    assert remove_repeats(make_corpus_df(spark, [])).collect() == []


@pytest.mark.parametrize("longest", [0, 10, 20, 50])
def test_handles_corpus_without_blocks_windows_or_duplicates(spark, longest):
    assert_matches_reference_dedup(
        spark, [(1, None), (2, generate_prose(2, longest))], 35, ShardLayout()
    )


def test_sample_matches_sql(spark, sample_folder):
    deduped_df = queries.repeated_passage_removal(spark, sample_folder)
    assert_matches_sql(
        deduped_df, queries_sql.REPEATED_PASSAGE_REMOVAL_SQL, sample_folder
    )


def test_duplicate_rows_across_shards_are_all_emptied(spark):
    rows = (
        [(None, generate_prose(1, 40))] * 200
        + [(2, generate_prose(2, 900))] * 2
        + [(3, generate_prose(3))]
    )
    assert_matches_reference_dedup(spark, rows, 35, ShardLayout(8_000))
