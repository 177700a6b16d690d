import hashlib
import random
import re
from collections import Counter

import pytest

from epiledger.llm import queries
from epiledger.llm.secret_scan import MASK, find_spans, redact, scan_secrets
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    collect_multiset,
    make_corpus_df,
    generate_prose,
)

# All credentials in this file are fake test values.
SECRET_VALUE = "t0p$ecret!9x"


def find_literals(text):
    return [
        text[span.start : span.end]
        for span in find_spans(text)
        if span.kind == "literal"
    ]


def reference_findings(doc_id, text):
    assignment_pattern = r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([\w+/.=-]+)"""
    detectors = {
        "assign": (assignment_pattern, 2, 8),
        "access": ("AKIA[A-Z0-9]+", 0, 16),
        "hex": ("[0-9a-f]+", 0, 32),
    }
    findings = [
        (match.start(), priority, kind, match.end())
        for priority, (kind, (pattern, group, min_length)) in enumerate(
            detectors.items()
        )
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    serialised = ",".join(
        f"{kind}:{start}:{end}" for start, _, kind, end in sorted(findings)
    )
    counts = (sum(finding[2] == kind for finding in findings) for kind in detectors)
    return doc_id, *counts, hashlib.sha256(serialised.encode()).hexdigest()


@pytest.mark.parametrize(
    "line",
    [
        "DB_PASSWORD={}",
        "export AUTH_TOKEN='{}'",
        '{{"user": "ann", "clientSecret": "{}"}}',
        "db:\n  pwd: {}\n  host: local",
        "const privateKey = `{}`;",
        'passphrase := "{}"',
        'self.signing_key: str = "{}"',
        "$config['db_pass'] = '{}';",
        "array('credentials' => '{}')",
        "<password>{}</password>",
        "https://example.org/login?pwd={}&next=home",
        'connect("Server=db;Pwd={};Timeout=5")',
    ],
)
def test_detects_literals_across_syntaxes(line):
    assert find_literals(
        f"Some prose: é 🙂.\n{line.format(SECRET_VALUE)}\nMore prose."
    ) == [SECRET_VALUE]


@pytest.mark.parametrize(
    "code, expected",
    [
        ('a = "k9!vQ2"\nb = a\npassword = b', ["k9!vQ2"]),
        (
            'a = "k9!v"; b = "Q2#x"; c = "idle"; api_secret = a + "-" + b',
            ["k9!v", "Q2#x", "-"],
        ),
        ("PART=k9!vQ2\nDB_PWD=${PART}", ["k9!vQ2"]),
        ('part = "k9!vQ2"\npwd = f"x1{part}"', ["k9!vQ2", "x1"]),
        ('a = "old!1"\na = "new!2"\npwd = a', ["new!2"]),
        ('a = "old!1"\na = read()\npwd = a', []),
    ],
)
def test_constant_propagation_resolves_literals(code, expected):
    assert find_literals(code) == expected


@pytest.mark.parametrize(
    "text",
    [
        "The secret: nobody knows. Password: forgotten.",
        'password = getpass("Your word")',
        "pwd = os.environ['PWD']",
        'pwd = "${VAULT_PWD}"',
        'pwd = "<your word>"; pwd2 = "********"; pwd3 = None',
        'password_file = "/etc/app/words!"; token_count = 12345',
        'if pwd == "k9!vQ2": title = "k9!vQ2"',
    ],
)
def test_ignores_prose_placeholders_and_metadata(text):
    assert find_literals(text) == []


@pytest.mark.parametrize(
    "unit", ["a=", 'a="', "a = a + a\n", "a=b+", ">", "a:", "?a=", "{a}"]
)
def test_pathological_inputs_are_scanned_in_reasonable_time(unit):
    assert SECRET_VALUE in find_literals(
        f'a = "{SECRET_VALUE}"\npwd = a\n' + unit * 20_000
    )


def test_pattern_findings_match_reference(spark, sample_rows, tmp_path):
    rng = random.Random(1)
    fragments = [
        "token",
        "API_KEY",
        "paſſword",
        "toKen",
        "=",
        " : ",
        '"',
        "ab12",
        "AKIA",
        "Z9" * 5,
    ]
    fragments += ["0af" * 9, "🙂", "\n"]
    rows = [(n, "".join(rng.choices(fragments, k=40))) for n in range(-300, 0)]
    rows += EDGE_CASE_ROWS + sample_rows
    make_corpus_df(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    findings_df = queries.secret_findings(spark, str(tmp_path))
    assert collect_multiset(findings_df.drop("spans")) == Counter(
        reference_findings(*row) for row in rows
    )
    for row in findings_df.collect():
        base_spans = ",".join(
            span for span in row.spans.split(",") if not span.startswith("literal")
        )
        assert hashlib.sha256(base_spans.encode()).hexdigest() == row.base_sha256


def test_redaction_masks_only_secret_values_and_preserves_other_rows(spark):
    template = generate_prose(1, 20_000) + ' token = "{}" é pwd={} {}'
    text_with_secrets = template.format("0a" * 20, SECRET_VALUE, "AKIA" + "Z" * 16)
    redacted_df = redact(
        make_corpus_df(spark, [*EDGE_CASE_ROWS, (1, text_with_secrets)])
    )
    assert collect_multiset(redacted_df) == collect_multiset(
        make_corpus_df(spark, [*EDGE_CASE_ROWS, (1, template.format(MASK, MASK, MASK))])
    )
    assert scan_secrets(redacted_df).filter("size(spans) > 0").isEmpty()
    assert (
        redact(make_corpus_df(spark, [])).collect()
        == scan_secrets(make_corpus_df(spark, [])).collect()
        == []
    )
