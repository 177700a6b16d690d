"""Detect licence texts and notices using the Dice coefficient over word bigrams.

Texts and templates share one normalisation: words are lowercased runs of ASCII letters and digits,
and British spellings of "licence" map to the American ones. A licence may match any span of a
document. Only dense clusters of template bigrams are searched, and two size bounds prune most
comparisons: a coefficient of ``t`` against a template of ``n`` bigrams requires at least
``n * t / (2 - t)`` shared bigrams, in a span of at most ``n * (2 - t) / t``. Boilerplate common to
most licences, such as "released under the", is not enough for a match on its own.
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_max, array_position, arrow_udf, col, get

from epiledger.llm.batches import limit_arrow_batch_size
from epiledger.llm.expressions import select_id_and_text
from epiledger.llm.license_templates import TEMPLATES, Template
from epiledger.llm.words import ALPHANUMERIC_TABLE, Words, rolling_hashes, iter_slices

THRESHOLD = 0.8

# Spelling variants mapped to their canonical form.
SPELLING_VARIANTS = {
    "licence": "license",
    "licenced": "licensed",
    "licences": "licenses",
}

# A candidate span ends when more than this many consecutive bigrams match no template.
MAX_GAP = 20

_PREFILTER_BITS = 20
_EPSILON = 1e-9
_MATCHES_SCHEMA = "array<struct<license: string, dice: double, start: long, end: long>>"
_MATCH_ARROW_TYPE = pa.struct(
    {
        "license": pa.string(),
        "dice": pa.float64(),
        "start": pa.int64(),
        "end": pa.int64(),
    }
)


class _Match(NamedTuple):
    """A match on bigrams ``first`` to ``last``; ``evidence`` is shared minus unshared bigrams."""

    evidence: int
    dice: float
    license: str
    first: int
    last: int


class TemplateIndex:
    """An inverted index from bigrams to the licence templates that contain them."""

    def __init__(self, templates: Sequence[Template], threshold: float):
        self._threshold = threshold - _EPSILON
        self._ratio = self._threshold / (2 - self._threshold)
        self._licenses = [template.license for template in templates]
        spellings = Words.of(
            pa.array([" ".join(pair) for pair in SPELLING_VARIANTS.items()])
        )
        self._same_word = spellings.hashes.reshape(-1, 2)

        words, bigrams = self._bigrams(
            pa.array([t.text for t in templates], pa.string())
        )
        starts = words.window_starts(2)
        self._known, bigram_ids = np.unique(bigrams[starts], return_inverse=True)
        self._holds = np.zeros((len(self._known), len(templates)), bool)
        self._holds[bigram_ids, np.searchsorted(words.bounds, starts, "right") - 1] = (
            True
        )
        self._sizes = self._holds.sum(axis=0)
        self._least_shared = np.maximum(np.ceil(self._sizes * self._ratio), 1)

        names = np.array(self._licenses, str)
        license_counts = np.array([len(set(names[mask])) for mask in self._holds])
        self._is_telling = license_counts <= max(len(set(names)) / 2, 1)

    def _bigrams(self, texts: pa.Array) -> tuple[Words, np.ndarray]:
        words = Words.of(texts, ALPHANUMERIC_TABLE)
        for variant, canonical in self._same_word:
            words.hashes[words.hashes == variant] = canonical
        return words, rolling_hashes(words.hashes, 2)

    def scan(self, texts: pa.Array) -> list[list[tuple[str, float, int, int]]]:
        """Return each text's matches in order: licence, Dice score, start and end code points."""
        words, bigrams = self._bigrams(texts)
        matches_by_row = [[] for _ in range(len(texts))]
        for row, hits in self._passages(words, bigrams):
            for match in _resolve_overlaps(self._matches(bigrams, hits)):
                span = int(words.starts[match.first]), int(words.ends[match.last + 1])
                matches_by_row[row].append((match.license, match.dice, *span))
        return [
            _to_code_point_offsets(texts[row], matches) if matches else matches
            for row, matches in enumerate(matches_by_row)
        ]

    def _passages(
        self, words: Words, bigrams: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield the row and positions of each cluster of indexed bigrams large enough to match."""
        shift = np.uint64(64 - _PREFILTER_BITS)
        prefilter = np.zeros(1 << _PREFILTER_BITS, bool)
        prefilter[self._known >> shift] = True
        hits = np.flatnonzero(prefilter.take((bigrams >> shift).view(np.int64)))
        rows = np.searchsorted(words.bounds, hits, "right") - 1
        is_valid = np.isin(bigrams[hits], self._known) & (
            hits + 1 < words.bounds[rows + 1]
        )
        hits, rows = hits[is_valid], rows[is_valid]

        breaks = np.flatnonzero((np.diff(hits) > MAX_GAP + 1) | (np.diff(rows) > 0)) + 1
        min_hits = self._least_shared.min(initial=np.inf)
        for start, end in zip([0, *breaks], [*breaks, len(hits)]):
            if end - start >= min_hits:
                yield rows[start], hits[start:end]

    def _matches(self, bigrams: np.ndarray, hits: np.ndarray) -> Iterator[_Match]:
        bigram_ids = np.searchsorted(self._known, bigrams[hits])
        shared_counts = self._holds[np.unique(bigram_ids)].sum(axis=0)
        distinctive_hits = hits[self._is_telling[bigram_ids]]
        for template_id in np.flatnonzero(shared_counts >= self._least_shared):
            template_hits = hits[self._holds[bigram_ids, template_id]]
            template_bigrams = set(bigrams[template_hits].tolist())
            for first in template_hits[np.diff(template_hits, prepend=-2) > 1].tolist():
                match = self._best_from(
                    template_id,
                    template_bigrams,
                    bigrams[: template_hits[-1] + 1],
                    first,
                )
                lo, hi = np.searchsorted(distinctive_hits, [first, match.last + 1])
                if match.dice >= self._threshold and hi > lo:
                    yield match

    def _best_from(
        self, template_id: int, template_bigrams: set, bigrams: np.ndarray, first: int
    ) -> _Match:
        """Return the best-matching span starting at ``first``, preferring the shortest on ties."""
        template_size = int(self._sizes[template_id])
        max_size = template_size / self._ratio
        seen, shared, best = set(), 0, None
        # Licences repeat some bigrams, so scan up to twice the limit on distinct bigrams.
        for last, bigram in enumerate(
            bigrams[first : first + int(2 * max_size)].tolist(), first
        ):
            if bigram in seen:
                continue
            seen.add(bigram)
            if len(seen) > max_size:
                break
            shared += bigram in template_bigrams
            dice = 2 * shared / (len(seen) + template_size)
            if best is None or dice > best.dice:
                evidence = 3 * shared - len(seen) - template_size
                best = _Match(evidence, dice, self._licenses[template_id], first, last)
        return best


def _resolve_overlaps(matches: Iterator[_Match]) -> list[_Match]:
    selected, covered_positions = [], set()
    for match in sorted(matches, key=lambda m: (-m.evidence, -m.dice, *m[2:])):
        span = range(match.first, match.last + 2)
        if covered_positions.isdisjoint(span):
            selected.append(match)
            covered_positions.update(span)
    return sorted(selected, key=lambda match: match.first)


def _to_code_point_offsets(text: pa.Scalar, matches: list[tuple]) -> list[tuple]:
    data = text.as_buffer().to_pybytes()
    converted, byte_offset, char_offset = [], 0, 0
    for name, dice, start, end in matches:
        char_start = char_offset + len(data[byte_offset:start].decode())
        byte_offset = end
        char_offset = char_start + len(data[start:end].decode())
        converted.append((name, dice, char_start, char_offset))
    return converted


def license_matches(
    text: Column,
    templates: Sequence[Template] = TEMPLATES,
    threshold: float = THRESHOLD,
) -> Column:
    """Return all licence matches in text order: ``license``, ``dice``, ``start`` and ``end``.

    Offsets are in code points, with an exclusive end. Overlaps are resolved by the highest count of
    shared minus unshared bigrams, then the highest Dice coefficient, then licence name.
    """
    index = TemplateIndex(templates, threshold)

    @arrow_udf(_MATCHES_SCHEMA)
    def find_licenses(texts: pa.Array) -> pa.Array:
        matches_by_row = [
            matches for chunk in iter_slices(texts) for matches in index.scan(chunk)
        ]
        return pa.array(matches_by_row, pa.list_(_MATCH_ARROW_TYPE))

    return find_licenses(text)


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Return ``doc_id``, the best ``license`` and ``dice``, and all ``matches`` for each row.

    The best match has the highest Dice coefficient, with ties going to the earliest. Null, empty
    or unlicensed texts get a null licence and no matches. IDs may be null or duplicated.
    """
    limit_arrow_batch_size(docs.sparkSession)
    matches = license_matches(col("text"), templates, threshold)
    matched = select_id_and_text(docs).select("doc_id", matches.alias("matches"))
    scored = matched.withColumn("dice", array_max("matches.dice"))
    best = get(
        "matches.license", array_position("matches.dice", col("dice")).cast("int") - 1
    )
    return scored.select("doc_id", best.alias("license"), "dice", "matches")
