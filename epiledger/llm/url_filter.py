"""Filter URLs against allowlists and blocklists, using Bloom filter cascades instead of joins.

Each URL has a few candidate keys that a rule could match: its host suffixes combined with its path
prefixes. The cascades are exact over the keys of all pages, so classification is a scan with
built-in expressions and no shuffle, regardless of how many pages share a host. Cascades are embedded
in the query plan, so a very large rule list is applied in several passes of bounded size.
"""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    call_function,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    flatten,
    inline,
    left,
    lit,
    pmod,
    regexp_extract,
    size,
    split,
    struct,
    transform,
    translate,
    when,
    xxhash64,
)

from epiledger.llm.bloom_cascade import MAX_BYTES, build_cascade
from epiledger.sources.scratch import materialize

ALLOW, BLOCK = "allow", "block"

# The cascade for this many rules stays well within ``MAX_BYTES``.
RULES_PER_PASS = 2_000_000

# Hostname keywords that indicate adult, gambling, drug-selling, advertising and spam sites.
BLOCKED_HOST_WORDS = (
    "ads adserver adult bets betting camgirls casino casinos cialis escort escorts gambling hentai "
    "malware phishing pills poker porn porno spam viagra warez xxx"
).split()

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"


def extract_host(url: Column) -> Column:
    """Extract the text after the first ``://`` up to ``/``, ``?`` or ``#``, lowercasing ASCII letters."""
    return _ascii_lower(
        regexp_extract(coalesce(url, lit("")), _HOST_AND_PATH_PATTERN, 1)
    )


def extract_path(url: Column) -> Column:
    """Extract the text after the host up to ``?`` or ``#``."""
    return regexp_extract(coalesce(url, lit("")), _HOST_AND_PATH_PATTERN, 2)


def _ascii_lower(text: Column) -> Column:
    return translate(text, _UPPER, _UPPER.lower())


def create_rule_table(
    spark: SparkSession, rules: Sequence[tuple[str, str, str]]
) -> DataFrame:
    """Build the rules DataFrame for ``classify_urls`` from a short list of (host, path, verdict)."""
    rows = array(*(struct(*map(lit, rule)) for rule in rules))
    typed_rows = rows.cast("array<struct<host: string, path: string, verdict: string>>")
    return spark.range(0, 1, 1, 1).select(inline(typed_rows))


def classify_urls(
    pages_df: DataFrame,
    rules_df: DataFrame,
    blocked_words: Sequence[str] = BLOCKED_HOST_WORDS,
    max_bytes: int = MAX_BYTES,
    rules_per_pass: int = RULES_PER_PASS,
) -> DataFrame:
    """Return ``page_id``, ``host``, ``path``, the applied ``rule`` and the ``verdict`` for each page.

    A rule (``host``, ``path``, ``verdict``) matches URLs on its host or any subdomain whose path
    starts with the rule's path. The longest rule takes precedence, with ties broken by the longer
    host, and a rule listed with both verdicts blocks. Rules without a host or a valid verdict are
    ignored, and a null path is treated as empty. If no rule matches, a page is blocked if any
    alphabetic token in its host is in ``blocked_words``, and allowed otherwise.

    A null URL, or one without ``://``, has an empty host and path and is allowed. Duplicate rows and
    null ids are classified like any other. Any number of rules is supported, and the result does not
    depend on ``rules_per_pass``. Raises ``CascadeTooLarge`` if one pass exceeds ``max_bytes``.
    """
    url = col("url").cast("string")
    parsed_df = pages_df.select(
        "page_id", extract_host(url).alias("host"), extract_path(url).alias("path")
    )
    host, path = col("host"), col("path")
    rules_df = (
        rules_df.filter((host != "") & col("verdict").isin(ALLOW, BLOCK))
        .select(
            _ascii_lower(host).alias("host"),
            coalesce(path, lit("")).alias("path"),
            "verdict",
        )
        .withColumn("key", struct("host", "path"))
    )

    blocklist = explode(lit(list(blocked_words)).cast("array<string>")).alias("key")
    blocklist = pages_df.sparkSession.range(0, 1, 1, 1).select(blocklist)
    has_blocked_word = (
        size(
            _filter_listed_keys(parsed_df, split(host, "[^a-z]+"), blocklist, max_bytes)
        )
        > 0
    )
    null_rule = lit(None).cast("struct<host: string, path: string>")
    classified_df = parsed_df.withColumns(
        {"winner": null_rule, "blocked": has_blocked_word}
    )

    num_passes = math.ceil(rules_df.count() / rules_per_pass)
    for pass_index in range(num_passes):
        batch_df = rules_df.filter(pmod(xxhash64("key"), lit(num_passes)) == pass_index)
        classified_df = _apply_rule_overrides(
            materialize(classified_df) if pass_index else classified_df,
            batch_df,
            max_bytes,
        )
    return classified_df.select(
        "page_id",
        "host",
        "path",
        concat("winner.host", "winner.path").alias("rule"),
        when(col("blocked"), BLOCK).otherwise(ALLOW).alias("verdict"),
    )


def _filter_listed_keys(
    pages_df: DataFrame, keys: Column, lookup_df: DataFrame, max_bytes: int
) -> Column:
    """Filter each page's ``keys`` to those present in ``lookup_df``."""
    cascade = build_cascade(
        lookup_df, pages_df.select(explode(keys).alias("key")), max_bytes
    )
    return F.filter(keys, lambda key: cascade.contains(key))


def _apply_rule_overrides(
    classified_df: DataFrame, rules_df: DataFrame, max_bytes: int
) -> DataFrame:
    """Update ``winner`` and ``blocked`` where a matching rule takes precedence over the current one."""
    candidate_keys = _make_key_builder(rules_df)(col("host"), col("path"))
    matched_keys = _filter_listed_keys(
        classified_df, candidate_keys, rules_df, max_bytes
    )
    block_cascade = build_cascade(
        rules_df.filter(col("verdict") == BLOCK), rules_df, max_bytes
    )
    previous_rule = col("earlier")
    best_rule = col("winner")
    keep_if_unchanged = when(best_rule.eqNullSafe(previous_rule), col("blocked"))
    return (
        classified_df.withColumnRenamed("winner", "earlier")
        .withColumn(
            "winner", _most_specific_key(concat(matched_keys, array(previous_rule)))
        )
        .withColumn(
            "blocked", keep_if_unchanged.otherwise(block_cascade.contains(best_rule))
        )
        .drop("earlier")
    )


def _make_key_builder(rules_df: DataFrame) -> Callable[[Column, Column], Column]:
    """Return a function that builds a URL's keys, one per label count and path length in the rules."""
    label_counts, path_lengths = rules_df.agg(
        collect_set(size(split("host", r"\."))), collect_set(F.length("path"))
    ).first()
    label_counts, path_lengths = (
        lit(sorted(sizes)).cast("array<int>") for sizes in (label_counts, path_lengths)
    )

    def build_keys(host: Column, path: Column) -> Column:
        def build_suffix_keys(num_labels: Column) -> Column:
            host_suffix = call_function(
                "substring_index", host, lit("."), -num_labels
            ).alias("host")
            prefix_lengths = F.filter(
                path_lengths, lambda length: length <= F.length(path)
            )
            return transform(
                prefix_lengths,
                lambda n: struct(host_suffix, left(path, n).alias("path")),
            )

        return flatten(transform(label_counts, build_suffix_keys))

    return build_keys


def _most_specific_key(keys: Column) -> Column:
    def with_specificity(key: Column) -> Column:
        host_length = F.length(key.host)
        path_length = F.length(key.path)
        return struct(
            (host_length + path_length).alias("length"),
            host_length.alias("host_length"),
            key.alias("key"),
        )

    return array_max(transform(keys, with_specificity)).getField("key")
