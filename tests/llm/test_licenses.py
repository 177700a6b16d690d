import random
import re
from collections import Counter

import pyarrow as pa
import pytest

from epiledger.llm import queries
from epiledger.llm.license_templates import TEMPLATES, Template
from epiledger.llm.licenses import TemplateIndex, scan_licenses
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    collect_multiset,
    make_corpus_df,
    generate_prose,
)

INDEX = TemplateIndex(TEMPLATES, 0.8)
NOTICES = {
    "All rights reserved": "All-Rights-Reserved",
    "Licensed under the Apache License, Version 2.0": "Apache-2.0",
    "Licensed under CC BY-NC 4.0": "CC-BY-NC-4.0",
    "Released under the MIT License": "MIT",
    "This work is licensed under the GNU General Public License, version 3": "GPL-3.0",
}


def normalise_text(text):
    return re.findall("[a-z0-9]+", text.lower())


def dice(left_words, right_words):
    left, right = (set(zip(words, words[1:])) for words in (left_words, right_words))
    return 2 * len(left & right) / (len(left) + len(right))


def scan(text, index=INDEX):
    return index.scan(pa.array([text]))[0]


def test_every_template_is_recognised_inside_prose():
    texts = [
        f"{generate_prose(n, 20)} {template.text} {generate_prose(n, 20)}"
        for n, template in enumerate(TEMPLATES)
    ]
    for template, text, matches in zip(TEMPLATES, texts, INDEX.scan(pa.array(texts))):
        ((name, score, start, end),) = matches
        assert (name, score) == (template.license, 1)
        assert dice(normalise_text(text[start:end]), normalise_text(template.text)) == 1


def test_matching_tolerates_formatting_spelling_and_small_edits():
    full_text = max(
        (template.text for template in TEMPLATES if template.license == "BSD-3-Clause"),
        key=len,
    )
    edited = (
        full_text.replace("the copyright holder", "Acme Inc.")
        .replace("\n", "\r\n * ")
        .upper()
    )
    ((name, score, start, end),) = scan(edited)
    assert name == "BSD-3-Clause"
    assert (
        0.9
        < score
        == dice(normalise_text(edited[start:end]), normalise_text(full_text))
        < 1
    )
    assert [match[0] for match in scan("licenced under the MIT Licence")] == ["MIT"]


def test_detects_adjacent_notices_and_ignores_incidental_mentions():
    assert [match[0] for match in scan(". ".join([*NOTICES] * 3))] == [
        *NOTICES.values()
    ] * 3
    assert (
        scan(
            "He was released under the terms of a general licence, and has all rights."
        )
        == []
    )


def test_size_bounds_do_not_prune_spans_that_meet_threshold():
    rng = random.Random(3)
    words = [f"w{n}" for n in range(24)]
    index = TemplateIndex([Template("made-up", " ".join(words))], 0.8)
    outcomes = Counter()
    for _ in range(150):
        tokens = [word for word in ["a", *words, "b"] if rng.random() < 0.93]
        for _ in range(rng.randint(0, 4)):
            tokens.insert(rng.randrange(len(tokens)), rng.choice(["x", "y", *words]))
        best_score = max(
            dice(tokens[a:b], words) for b in range(len(tokens) + 1) for a in range(b)
        )
        scores = [match[1] for match in scan(" ".join(tokens), index)]
        assert scores == (
            [pytest.approx(best_score, abs=0.02)] if best_score >= 0.8 else []
        )
        outcomes[bool(scores)] += 1
    assert min(outcomes[True], outcomes[False]) > 20


def test_handles_edge_case_rows_and_tied_scores(spark):
    tied_row = (
        1,
        f"{generate_prose(1, 30_000)} Released under the MIT License. All rights reserved.",
    )
    actual = collect_multiset(
        scan_licenses(make_corpus_df(spark, [*EDGE_CASE_ROWS, tied_row])),
        "doc_id",
        "license",
        "dice",
    )
    assert actual == Counter(
        [*((doc_id, None, None) for doc_id, _ in EDGE_CASE_ROWS), (1, "MIT", 1)]
    )
    assert scan_licenses(make_corpus_df(spark, [])).collect() == []
    assert scan(tied_row[1], TemplateIndex([], 0.8)) == []


def test_detects_notices_in_sample(spark, sample_folder, sample_rows):
    rows_by_id = {
        row.doc_id: row
        for row in queries.document_licenses(spark, sample_folder).collect()
    }
    for doc_id, text in sample_rows:
        normalised = " ".join(normalise_text(text))
        expected = {
            name
            for notice, name in NOTICES.items()
            if " ".join(normalise_text(notice)) in normalised
        }
        assert expected <= {
            match.split(":")[0] for match in rows_by_id[doc_id].matches.split(",")
        }
        assert rows_by_id[doc_id].license is None or re.search(
            "licens|reserved", normalised
        )
    assert sum(row.n_matches for row in rows_by_id.values()) > 10
