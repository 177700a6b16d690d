import random
from collections import Counter
from itertools import combinations

import pyarrow as pa
import pytest

from epiledger.llm import queries
from epiledger.llm.components import connected_components
from epiledger.llm.jaccard_join import SimilarityJoin, drop_near_duplicates
from epiledger.llm.minhash_forest import ForestConfig
from epiledger.operators import joins
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    collect_multiset,
    make_corpus_df,
    generate_words,
    generate_prose,
    split_words,
)


def shingles(text):
    words = split_words(text)
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))}


def reference_similar_pairs(rows, threshold=0.8):
    shingle_sets = [
        (doc_id, set(map(hash, shingles(text)))) for doc_id, text in sorted(rows)
    ]
    for (left_id, left), (right_id, right) in combinations(shingle_sets, 2):
        if min(len(left), len(right)) >= threshold * max(len(left), len(right)) - 1:
            intersection_size = len(left & right)
            if (
                jaccard := intersection_size
                / (len(left) + len(right) - intersection_size)
            ) >= threshold:
                yield left_id, right_id, jaccard


def reference_component_roots(nodes, edges):
    roots = {node: node for node in nodes}
    while any(roots[a] != roots[b] for a, b in edges):
        for a, b in edges:
            roots[a] = roots[b] = min(roots[a], roots[b])
    return roots


def reference_clusters(rows, threshold=0.8):
    edges = [pair[:2] for pair in reference_similar_pairs(rows, threshold)]
    degrees = Counter(node for edge in edges for node in edge)
    roots = reference_component_roots(dict(rows), edges)
    return Counter((doc_id, root, degrees[doc_id]) for doc_id, root in roots.items())


def generate_near_duplicates():
    """Generate a large cluster, a transitive chain, exact duplicates and near-threshold pairs."""
    rng, texts = random.Random(1), []
    for n in range(120):
        words = generate_words(1, 100)
        for _ in range(rng.randint(0, 2)):
            words[rng.randrange(100)] = f"edit{n}"
        texts.append(words)
    texts += [generate_words(2, 400)[start : start + 100] for start in range(0, 300, 8)]
    texts += [generate_words(3, 60)] * 90
    for n in range(10, 50):
        texts += [generate_words(n, 54)[:length] for length in (54, 44, 43)]
    rng.shuffle(texts)
    return [(n, " ".join(words)) for n, words in enumerate(texts)]


@pytest.mark.parametrize(
    "forest, lookups_are_small",
    [
        (ForestConfig(), True),
        (ForestConfig(block_texts=16), False),
        (ForestConfig(threshold=0.6), True),
    ],
)
def test_pairs_and_clusters_match_brute_force_reference(
    spark, monkeypatch, forest, lookups_are_small
):
    monkeypatch.setattr(joins, "is_small", lambda _: lookups_are_small)
    rows = generate_near_duplicates()
    join = SimilarityJoin(make_corpus_df(spark, rows), forest)
    assert collect_multiset(
        join.classes().drop("representative")
    ) == reference_clusters(rows, forest.threshold)
    first_id_by_text = {text: doc_id for doc_id, text in reversed(rows)}
    assert collect_multiset(join.membership()) == Counter(
        (doc_id, first_id_by_text[text]) for doc_id, text in rows
    )
    representatives = [(doc_id, text) for text, doc_id in first_id_by_text.items()]
    assert collect_multiset(join.pairs()) == Counter(
        reference_similar_pairs(representatives, forest.threshold)
    )


def test_keeps_one_document_per_cluster_when_split_across_blocks(spark):
    rows = generate_near_duplicates()
    deduplicated_df = drop_near_duplicates(
        make_corpus_df(spark, rows), ForestConfig(block_texts=2)
    )
    assert {row.doc_id for row in deduplicated_df.collect()} == {
        root for _, root, _ in reference_clusters(rows)
    }


def test_sample_clusters_match_brute_force_reference(
    spark, settings, sample_folder, sample_rows
):
    with settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        actual = collect_multiset(queries.near_duplicate_classes(spark, sample_folder))
    assert actual == reference_clusters(sample_rows)


def test_keeps_one_row_per_cluster_for_edge_cases(spark):
    docs_df = make_corpus_df(
        spark, [*EDGE_CASE_ROWS, (9100, generate_prose(9006, 29_000)), (9101, " one\n")]
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    expected_ids = [9001, 9004, 9005, 9006, 9007, 9008, 9009, None, None, -(2**63)]
    assert collect_multiset(deduplicated_df, "doc_id") == Counter(
        (doc_id,) for doc_id in expected_ids
    )
    assert deduplicated_df.columns == docs_df.columns and collect_multiset(
        deduplicated_df
    ) <= collect_multiset(docs_df)


def test_identical_rows_are_deduplicated_before_join(spark, settings, capsys):
    rows = [(1, generate_prose(1))] * 600 + [
        (2, generate_prose(1) + " Bade."),
        (3, generate_prose(3)),
    ]
    with settings({"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        docs_df = make_corpus_df(spark, rows)
        deduplicated_df = drop_near_duplicates(docs_df)
        pairs_df = SimilarityJoin(docs_df).pairs()
        for result_df in (deduplicated_df, pairs_df):
            result_df.explain()
            _, plan_below_join = capsys.readouterr().out.split("SortMergeJoin", 1)
            assert "partial_first" in plan_below_join
        assert collect_multiset(deduplicated_df, "doc_id") == {(1,): 1, (3,): 1}
        assert collect_multiset(pairs_df, "doc_id", "other_id") == {(1, 2): 1}


def test_empty_input_returns_no_clusters(spark):
    assert SimilarityJoin(make_corpus_df(spark, [])).classes().collect() == []


def test_selects_longest_prefix_that_meets_target_recall():
    for forest in (
        ForestConfig(),
        ForestConfig(recall=0.9, depth=16),
        ForestConfig(threshold=0.5),
    ):
        max_prefix_length = forest.prefixes[0]
        assert (
            forest.recall_at(max_prefix_length)
            >= forest.recall
            > forest.recall_at(max_prefix_length + 1)
        )
    with pytest.raises(ValueError, match="recall"):
        list(ForestConfig(trees=2).prefixes)


def test_connected_components_on_path_star_and_random_graphs(spark):
    rng = random.Random(4)
    path = rng.sample(range(100), 100)
    edges = [*zip(path, path[1:]), *((400, n) for n in range(100, 400)), (7, 7)]
    edges += [(rng.randrange(500, 700), rng.randrange(500, 700)) for _ in range(120)]
    edge_table = pa.table(list(map(pa.array, zip(*edges, (None, 3)))), names=["a", "b"])
    roots = reference_component_roots({node for edge in edges for node in edge}, edges)
    expected = Counter((node, root) for node, root in roots.items() if node != root)
    assert (
        collect_multiset(connected_components(spark.createDataFrame(edge_table)))
        == expected
    )
