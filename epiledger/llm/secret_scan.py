"""Detect and redact credentials in full texts.

Three regex patterns detect the simple cases. In addition, assignments are lexed, their constants are
propagated, and each literal is scored by the variable name it flows into. This detects passwords with
punctuation, unusual names, and secrets assigned through intermediate variables.
"""

import math
import re
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, col, length

from epiledger.llm.assignments import Assignment, read_assignments
from epiledger.llm.batches import limit_arrow_batch_size
from epiledger.llm.expressions import select_id_and_text, text_or_empty

PATTERN_KINDS = ("assign", "access", "hex")
KINDS = (*PATTERN_KINDS, "literal")
THRESHOLD = 0.5
MASK = "<REDACTED>"

# How strongly a word in a variable name suggests that its value is a secret.
SENSITIVE_WORDS = {
    **dict.fromkeys(["apikey", "passphrase", "passwd", "password", "secret"], 1.0),
    **dict.fromkeys(["credential", "credentials", "pwd", "token"], 0.9),
    **dict.fromkeys(["auth", "authorization", "bearer", "pass"], 0.7),
    **dict.fromkeys(["key", "salt", "signature"], 0.5),
}
# Words that indicate a secret when followed by "key".
KEY_QUALIFIERS = frozenset(
    "access account api app client encryption license master private signing".split()
)
# Name suffixes that indicate metadata about a secret rather than the secret itself.
METADATA_WORDS = frozenset(
    "count dir endpoint env expiry field file header hint id label length limit name path policy "
    "prompt size timeout ttl type uri url".split()
)

_ASSIGNMENT_PATTERN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    re.ASCII | re.IGNORECASE,
)
_MIN_ASSIGNED_LENGTH = 8
_ACCESS_KEY_PATTERN = re.compile(r"AKIA[A-Z0-9]{12,}")
_HEX_PATTERN = re.compile(r"[0-9a-f]{32,}")

_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_PLACEHOLDER_PATTERN = re.compile(
    r"(?i:none|null|nil|true|false|undefined|required|optional|string|redacted|changeme|password"
    r"|(?:your|enter|insert|example|dummy|placeholder)[\W_].*)"
    r"|(.)\1*|<.*>|\$?\{.*\}|\$[A-Z_]+|%.*[%s]|[A-Za-z_]+(?:\.[A-Za-z_]+)+"
)
_PROSE_WORD_PATTERN = re.compile(r"[^\W\d]+(?:-[^\W\d]+)*[.!?:]*")
_SPANS_SCHEMA = "array<struct<kind: string, start: long, end: long, value_start: long, score: double>>"


class Span(NamedTuple):
    """A finding, with offsets in code points. The secret itself is ``text[value_start:end]``."""

    kind: str
    start: int
    end: int
    value_start: int
    score: float = 1.0


def name_sensitivity(name: str) -> float:
    """Score from 0 to 1 how likely a variable with this name is to hold a secret."""
    words = [word.lower() for word in _NAME_WORD_PATTERN.findall(name)]
    if not words or words[-1] in METADATA_WORDS:
        return 0.0
    if any(
        first in KEY_QUALIFIERS and second == "key"
        for first, second in zip(words, words[1:])
    ):
        return 1.0
    return max(
        SENSITIVE_WORDS.get(word, float(word.endswith("password"))) for word in words
    )


def value_plausibility(value: str) -> float:
    """Score a value from 0 (placeholder or phrase) to 1 (at least 64 bits of entropy)."""
    if (
        len(value) < 4
        or len(value.split()) > 4
        or _PLACEHOLDER_PATTERN.fullmatch(value)
    ):
        return 0.0
    entropy_bits = sum(
        count * math.log2(len(value) / count) for count in Counter(value).values()
    )
    return 0.5 + 0.5 * min(entropy_bits / 64, 1)


def _score_assignment(assignment: Assignment) -> float:
    sensitivity = name_sensitivity(assignment.name)
    value = assignment.constant.value
    if not sensitivity or assignment.doubtful and _PROSE_WORD_PATTERN.fullmatch(value):
        return 0.0
    return sensitivity * value_plausibility(value)


def _pattern_spans(text: str) -> Iterator[Span]:
    if ":" in text or "=" in text:
        for match in _ASSIGNMENT_PATTERN.finditer(text):
            if len(match[2]) >= _MIN_ASSIGNED_LENGTH:
                yield Span("assign", *match.span(), match.start(2))
    for kind, pattern in (("access", _ACCESS_KEY_PATTERN), ("hex", _HEX_PATTERN)):
        for match in pattern.finditer(text):
            yield Span(kind, *match.span(), match.start())


def _literal_spans(text: str, threshold: float) -> Iterator[Span]:
    """Yield spans of literals that flow into a sensitive variable, each with its highest score."""
    scored = [
        (_score_assignment(assignment), assignment.constant)
        for assignment in read_assignments(text)
    ]
    visited = set()
    for score, constant in sorted(scored, key=lambda pair: -pair[0]):
        stack = [constant] if score >= threshold else []
        while stack:
            if (node := stack.pop()) not in visited:
                visited.add(node)
                stack += node.sources
                yield from (
                    Span("literal", start, end, start, score)
                    for start, end in node.spans
                )


def find_spans(text: str, threshold: float = THRESHOLD) -> list[Span]:
    """Return findings sorted by start, then kind, skipping literals already matched by a pattern."""
    spans = list(_pattern_spans(text))
    matched_ranges = {(span.value_start, span.end) for span in spans}
    spans += [
        span
        for span in _literal_spans(text, threshold)
        if span[1:3] not in matched_ranges
    ]
    return sorted(
        spans, key=lambda span: (span.start, KINDS.index(span.kind), span.end)
    )


def _mask_secrets(text: str, threshold: float, mask: str) -> str | None:
    """Return the text with its secrets masked, or None if it has none."""
    parts, cursor = [], 0
    for start, end in sorted(
        (span.value_start, span.end) for span in find_spans(text, threshold)
    ):
        if start > cursor or not parts:
            parts += [text[cursor:start], mask]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]]) if parts else None


def secret_spans(text: Column, threshold: float = THRESHOLD) -> Column:
    """Return a text's findings as an array of ``Span`` structs, empty for null or empty text."""

    @arrow_udf(_SPANS_SCHEMA)
    def find_secrets(texts: pa.Array) -> pa.Array:
        field_types = [pa.string(), pa.int64(), pa.int64(), pa.int64(), pa.float64()]
        findings = [
            list(map(tuple, find_spans(value.as_py() or "", threshold)))
            for value in texts
        ]
        return pa.array(findings, pa.list_(pa.struct(zip(Span._fields, field_types))))

    return find_secrets(text)


def scan_secrets(docs_df: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Return ``doc_id`` and ``spans`` for each input row, including rows with null or duplicate ids."""
    limit_arrow_batch_size(docs_df.sparkSession)
    spans = secret_spans(col("text"), threshold)
    return select_id_and_text(docs_df).select("doc_id", spans.alias("spans"))


def redact(
    docs_df: DataFrame,
    threshold: float = THRESHOLD,
    mask: str = MASK,
    length_column: str | None = None,
) -> DataFrame:
    """Replace each secret in ``text`` with ``mask``, preserving all rows and columns.

    Variable names are kept, and adjacent or overlapping secrets share one mask. ``length_column`` is
    updated to the length of the masked text. Rows with null text or no findings are unchanged.
    """

    @arrow_udf("string")
    def mask_secrets(texts: pa.Array) -> pa.Array:
        return pa.array(
            (_mask_secrets(value.as_py(), threshold, mask) for value in texts),
            pa.string(),
        )

    limit_arrow_batch_size(docs_df.sparkSession)
    masked_text = mask_secrets(text_or_empty())
    updates = {"text": masked_text} | (
        {length_column: length(masked_text)} if length_column else {}
    )
    return docs_df.withColumns(
        {name: coalesce(new_value, name) for name, new_value in updates.items()}
    )
