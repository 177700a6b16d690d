import random
import re
from collections import Counter
from itertools import combinations

import pytest

from epiledger.llm import queries
from epiledger.llm.decontamination import (
    OverlapConfig,
    drop_contaminated,
    find_overlaps,
    flag_contaminated,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    collect_multiset,
    make_corpus_df,
    generate_words,
    generate_prose,
)

ITEM_COLUMNS = ("item_id", "text")


def tokenize(text):
    return re.findall(r"[^\W_]+", (text or "").lower())


def reference_overlaps(rows, items):
    for doc_id, doc_tokens in ((doc_id, tokenize(text)) for doc_id, text in rows):
        for item_id, item_tokens in (
            (item_id, tokenize(text)) for item_id, text in set(items)
        ):
            window_size, max_mismatches = (
                (13, 2) if len(item_tokens) >= 13 else (len(item_tokens), 0)
            )
            matches = [
                (doc_start, mismatches)
                for doc_start in range(len(doc_tokens) - window_size + 1)
                for item_start in range(len(item_tokens) - window_size + 1)
                if (
                    mismatches := sum(
                        a != b
                        for a, b in zip(
                            doc_tokens[doc_start : doc_start + window_size],
                            item_tokens[item_start:],
                        )
                    )
                )
                <= max_mismatches
            ]
            if matches and window_size >= 7:
                starts, mismatch_counts = zip(*matches)
                yield doc_id, item_id, min(starts), max(starts) + window_size, min(
                    mismatch_counts
                )


@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"])
def test_overlaps_match_brute_force_reference(spark, settings, broadcast_limit):
    rng = random.Random(1)

    def generate_text(max_words):
        return " ".join(
            rng.choices(["a", "B", "c,"], [9, 3, 1], k=rng.randint(0, max_words))
        )

    rows = [(n, generate_text(40)) for n in range(120)]
    items = [(n, generate_text(20)) for n in range(14)] + [
        (20, None),
        (None, generate_text(30)),
    ]
    rows = rows + rows[:4] + [(None, rows[5][1])]
    items = items + items[:3]
    with settings({"spark.sql.autoBroadcastJoinThreshold": broadcast_limit}):
        actual = collect_multiset(
            find_overlaps(
                make_corpus_df(spark, rows), make_corpus_df(spark, items, ITEM_COLUMNS)
            )
        )
    assert len(actual) > 40 and actual == Counter(reference_overlaps(rows, items))


def test_detects_overlap_with_two_substitutions_but_not_three(spark):
    item_words = generate_words(1, 13)
    substitutions = [*combinations(range(13), 2), *combinations(range(13), 3)]
    variants = [
        " ".join("X" if i in positions else w for i, w in enumerate(item_words))
        for positions in substitutions
    ]
    docs_df = make_corpus_df(
        spark,
        [
            (n, f"{generate_prose(n + 5, 20)} {variant} z")
            for n, variant in enumerate(variants)
        ],
    )
    flagged_df = flag_contaminated(
        docs_df, make_corpus_df(spark, [(7, " ".join(item_words))], ITEM_COLUMNS)
    )
    expected_flags = {2: (True, 1, 7), 3: (False, 0, None)}
    assert collect_multiset(flagged_df) == Counter(
        (n, *expected_flags[len(positions)])
        for n, positions in enumerate(substitutions)
    )


def test_drops_only_contaminated_rows_regardless_of_overlap_position(spark):
    item_text = " ".join(generate_words(2, 30))
    obfuscated_text = generate_prose(1, 30_000) + item_text.upper().replace(" ", ",\n")
    contaminated_rows = [
        (1, obfuscated_text),
        (9009, item_text),
        (None, item_text),
        (2, item_text),
        (2, item_text),
    ]
    docs_df = make_corpus_df(spark, EDGE_CASE_ROWS + contaminated_rows)
    benchmark_df = make_corpus_df(spark, [(5, item_text), (3, item_text)], ITEM_COLUMNS)
    assert collect_multiset(
        drop_contaminated(docs_df, benchmark_df)
    ) == collect_multiset(make_corpus_df(spark, EDGE_CASE_ROWS))
    flags = collect_multiset(
        flag_contaminated(docs_df, benchmark_df), "contaminated", "n_items", "item_id"
    )
    assert flags == {
        (False, 0, None): len(EDGE_CASE_ROWS),
        (True, 2, 3): len(contaminated_rows),
    }


def test_empty_tables(spark):
    docs = [(1, generate_prose(1))]
    items = [(1, generate_prose(1))]
    assert (
        flag_contaminated(
            make_corpus_df(spark, []), make_corpus_df(spark, items, ITEM_COLUMNS)
        ).collect()
        == []
    )
    assert (
        drop_contaminated(
            make_corpus_df(spark, docs), make_corpus_df(spark, [], ITEM_COLUMNS)
        ).count()
        == 1
    )


def test_rejects_masks_that_could_miss_an_overlap():
    with pytest.raises(ValueError, match="miss"):
        OverlapConfig(masks=("111111",))


def test_flags_sample_documents_that_share_ngrams_with_benchmark(
    spark, sample_folder, sample_rows
):
    def get_ngrams(text, n):
        tokens = tokenize(text)
        return {tuple(tokens[i : i + n]) for i in range(len(tokens) - n + 1)}

    def find_overlapping_doc_ids(n):
        items = queries.read_table(spark, sample_folder, "benchmark").collect()
        benchmark_ngrams = set().union(*(get_ngrams(item.text, n) for item in items))
        return {
            doc_id
            for doc_id, text in sample_rows
            if get_ngrams(text, n) & benchmark_ngrams
        }

    result = queries.benchmark_contamination(spark, sample_folder).collect()
    assert len(result) == len(sample_rows)
    assert (
        set()
        < find_overlapping_doc_ids(13)
        <= {row.doc_id for row in result if row.contaminated}
        <= find_overlapping_doc_ids(8)
    )
