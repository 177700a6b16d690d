"""DuckDB SQL equivalents of the corpus queries that have a single exact result."""

from epiledger.llm.queries import URL_RULES
from epiledger.llm.url_filter import BLOCKED_HOST_WORDS

URL_VERDICTS_SQL = f"""
WITH rules (rule_host, rule_path, verdict) AS (VALUES {", ".join(map(repr, URL_RULES))}),
rests AS (
    SELECT page_id,
        if(contains(url, '://'), substr(url, strpos(url, '://') + 3), '') AS rest,
        split_part(split_part(rest, '#', 1), '?', 1) AS located,
        split_part(located, '/', 1) AS spelt_host
    FROM pages
),
parts AS (
    SELECT page_id,
        translate(spelt_host, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
        substr(located, length(spelt_host) + 1) AS path
    FROM rests
)
SELECT page_id, host, path, rule_host || rule_path AS rule,
    coalesce(verdict, if(
        list_has_any(regexp_extract_all(host, '[a-z]+'), {list(BLOCKED_HOST_WORDS)}),
        'block', 'allow')) AS verdict
FROM parts LEFT JOIN rules
    ON ends_with('.' || host, '.' || rule_host) AND starts_with(path, rule_path)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(rule) DESC) = 1
"""

REPEATED_PASSAGE_REMOVAL_SQL = r"""
WITH texts AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
),
words AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place,
        len(words) AS n_words
    FROM texts
),
runs AS (
    SELECT doc_id, word, place, CASE WHEN place + 34 <= n_words THEN string_agg(word, ' ') OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 34 FOLLOWING) END AS run
    FROM words
),
counted AS (SELECT doc_id, word, place, count(run) OVER (PARTITION BY run) AS times FROM runs),
covered AS (
    SELECT doc_id, word, place,
        max(times) OVER (PARTITION BY doc_id ORDER BY place ROWS 34 PRECEDING) > 1 AS removed
    FROM counted
)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (removed) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256
FROM texts LEFT JOIN covered USING (doc_id)
GROUP BY doc_id
"""
