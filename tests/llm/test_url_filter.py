import random
from collections import Counter

import pytest
from pyspark.sql.functions import col

from epiledger.llm import queries, queries_sql
from epiledger.llm.bloom_cascade import CascadeTooLarge, build_cascade
from epiledger.llm.url_filter import RULES_PER_PASS, classify_urls, create_rule_table
from tests.comparison import assert_matches_sql
from tests.llm.corpus import collect_multiset, make_corpus_df

PAGE_COLUMNS = ("page_id", "url")
LONG_HOST = "a." * 20_000 + "example.org"

EXPECTED_VERDICTS = {
    None: ("", "", None, "allow"),
    "": ("", "", None, "allow"),
    "example.org/es/": ("", "", None, "allow"),
    "http://example.org": ("example.org", "", None, "allow"),
    "http://org/": ("org", "/", "org/", "allow"),
    "HTTP://WWW.Example.ORG/es/1?x#y": (
        "www.example.org",
        "/es/1",
        "example.org/es/",
        "block",
    ),
    "http://example.org/ES/": ("example.org", "/ES/", "org/", "allow"),
    "http://badexample.org/es/": ("badexample.org", "/es/", "org/", "allow"),
    "http://example.org/en/19\n": (
        "example.org",
        "/en/19\n",
        "example.org/en/1",
        "block",
    ),
    "http://example.org:80/es/": ("example.org:80", "/es/", None, "allow"),
    "http://a.net?to=http://a.com/de/": ("a.net", "", None, "allow"),
    "://É.com/de/://x": ("É.com", "/de/://x", "com/de/", "block"),
    "http://best-casino7.net/": ("best-casino7.net", "/", None, "block"),
    "http://casino.com/fr/": ("casino.com", "/fr/", "com/fr/", "allow"),
    "http://roads.net/casino": ("roads.net", "/casino", None, "allow"),
    f"http://{LONG_HOST}/es/": (LONG_HOST, "/es/", "example.org/es/", "block"),
}


def test_edge_case_urls_match_expected_verdicts(spark):
    rows = [*enumerate(EXPECTED_VERDICTS), (4, "http://org/"), (None, "http://org/")]
    classified_df = classify_urls(
        make_corpus_df(spark, rows, PAGE_COLUMNS),
        create_rule_table(spark, queries.URL_RULES),
    )
    assert collect_multiset(classified_df) == Counter(
        (page_id, *EXPECTED_VERDICTS[url]) for page_id, url in rows
    )


@pytest.mark.parametrize("rules_per_pass", [RULES_PER_PASS, 60])
def test_large_rule_set_matches_brute_force_search(spark, capsys, rules_per_pass):
    rng = random.Random(1)

    def generate_host_and_path():
        host = ".".join(rng.choices("abcdefg", k=rng.randint(1, 4)))
        return host, "/" + "".join(rng.choices("xy/", k=rng.randint(0, 4)))

    def reference_match(host, path):
        matching_rules = [
            (
                len(host_suffix + path_prefix),
                len(host_suffix),
                verdict,
                host_suffix + path_prefix,
            )
            for host_suffix, path_prefix, verdict in rules
            if f".{host}".endswith(f".{host_suffix}") and path.startswith(path_prefix)
        ]
        return max(matching_rules, default=(0, 0, "allow", None))[:1:-1]

    rules = [
        (*generate_host_and_path(), rng.choice(["allow", "block"])) for _ in range(150)
    ]
    url_parts = [generate_host_and_path() for _ in range(1_500)]
    pages_df = make_corpus_df(
        spark,
        [(n, "http://" + "".join(parts)) for n, parts in enumerate(url_parts)],
        PAGE_COLUMNS,
    )
    invalid_rules = [
        (None, "/", "block"),
        ("", "/", "block"),
        ("a", "/", None),
        ("a", None, "maybe"),
    ]
    classified_df = classify_urls(
        pages_df,
        create_rule_table(spark, rules + invalid_rules),
        rules_per_pass=rules_per_pass,
    )
    assert collect_multiset(classified_df) == Counter(
        (n, *parts, *reference_match(*parts)) for n, parts in enumerate(url_parts)
    )
    classified_df.explain()
    plan = capsys.readouterr().out
    assert not any(operator in plan for operator in ("Join", "Exchange", "Python"))


def test_cascade_is_compact_and_exact_on_its_universe(spark):
    universe_df = spark.range(200_000).select(col("id").alias("key"))
    members_df = spark.range(0, 220_000, 40).select(col("id").alias("key"))
    cascade = build_cascade(members_df.union(members_df), universe_df)
    assert len(cascade.levels) > 2 and cascade.size_bytes < 3 * members_df.count()
    assert universe_df.filter(
        cascade.contains(col("key")) != (col("key") % 40 == 0)
    ).isEmpty()
    with pytest.raises(CascadeTooLarge):
        build_cascade(members_df, universe_df, max_bytes=1_000)


def test_empty_tables(spark):
    assert (
        classify_urls(
            make_corpus_df(spark, [], PAGE_COLUMNS),
            create_rule_table(spark, queries.URL_RULES),
        ).collect()
        == []
    )
    classified_df = classify_urls(
        make_corpus_df(spark, [(1, "http://a.org/")], PAGE_COLUMNS),
        create_rule_table(spark, []),
        [],
    )
    assert collect_multiset(classified_df, "rule", "verdict") == {(None, "allow"): 1}


def test_sample_matches_sql(spark, sample_folder):
    classified_df = queries.url_verdicts(spark, sample_folder)
    assert_matches_sql(classified_df, queries_sql.URL_VERDICTS_SQL, sample_folder)
