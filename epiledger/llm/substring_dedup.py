"""Remove duplicate substrings from a corpus using fixed-block anchors.

Each text is split into non-overlapping blocks of half a window, and only those are indexed (Bentley
and McIlroy, 1999). Every occurrence of a repeated window contains a whole block, so probing the
index with every block-length n-gram finds all of them. Each hit is then extended to the windows
around it. An extension is confirmed if another hit has the same one, and adjacent or overlapping
extensions are merged into maximal repeats. Hits are compared by counting their extensions rather
than pairwise, so a million copies of one passage cost the same as a million different passages.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from epiledger.llm.expressions import select_id_and_text
from epiledger.llm.shards import (
    KeySpace,
    ShardLayout,
    Shards,
    Tallies,
    Tally,
    Totals,
    read_totals,
)
from epiledger.llm.words import (
    Words,
    lengths_to_offsets,
    distinct,
    concat_ranges,
    rolling_hashes,
    segment_sums,
)

WINDOW = 35

# A false positive only costs an extension, so short fingerprints are enough for the index.
# Extensions are compared by two independent 64-bit hashes, counted under topics 1 and 2.
_BLOCK_BITS = 28
_BLOCKS, _EXTENSIONS = 0, (1, 2)

_SPAN_ARROW_TYPE = pa.struct({"start": pa.int64(), "end": pa.int64()})
_RESULT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "n_words": pa.int64(),
        "n_removed": pa.int64(),
        "repeats": pa.list_(_SPAN_ARROW_TYPE),
        "text": pa.string(),
    }
)


@dataclass(frozen=True)
class _RepeatFinder:
    """The three passes over a shard: index and probe blocks, extend hits, and remove repeats."""

    window: int
    block_space: KeySpace
    extension_space: KeySpace

    @property
    def block(self) -> int:
        return (self.window + 1) // 2

    def index_and_probe(self, shard: pa.Table, _: Totals) -> Tallies:
        _, keys, is_block = self._probes(Words.of(shard["text"]))
        return {_BLOCKS: Tally.of(keys, is_block)}

    def extend_hits(self, shard: pa.Table, totals: Totals) -> Tallies:
        _, keys = self._extensions(Words.of(shard["text"]), totals)
        return {topic: Tally.of(keys[topic]) for topic in _EXTENSIONS}

    def remove(self, shard: pa.Table, responses: pa.Table) -> pa.Table:
        words = Words.of(shard["text"])
        totals = read_totals(responses)
        starts, keys = self._extensions(words, totals)
        if len(starts):
            counts = [totals[topic][distinct(keys[topic])[1]] for topic in _EXTENSIONS]
            starts = starts[np.min(counts, axis=0) > 1]
        return _remove_windows(shard, words, starts, self.window)

    def _probes(self, words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each block-length n-gram's start and key, and whether it is an indexed block."""
        starts = words.window_starts(self.block)
        ngram_counts = np.maximum(words.counts - self.block + 1, 0)
        keys = self.block_space.keys(rolling_hashes(words.hashes, self.block)[starts])
        return (
            starts,
            keys,
            concat_ranges(np.zeros_like(ngram_counts), ngram_counts) % self.block == 0,
        )

    def _extensions(self, words: Words, totals: Totals) -> tuple[np.ndarray, dict]:
        """Return the starts and per-topic keys of windows that contain a block indexed elsewhere."""
        is_hit = np.zeros(len(words.hashes), bool)
        probe_starts, keys, is_block = self._probes(words)
        if len(probe_starts):
            is_hit[probe_starts] = totals[_BLOCKS][distinct(keys)[1]] > is_block
        cumulative_hits, starts = lengths_to_offsets(is_hit), words.window_starts(
            self.window
        )
        starts = starts[
            cumulative_hits[starts + self.window - self.block + 1]
            > cumulative_hits[starts]
        ]
        return starts, {
            seed: self.extension_space.keys(
                rolling_hashes(words.hashes, self.window, seed)[starts]
            )
            for seed in _EXTENSIONS
        }


def _remove_windows(
    shard: pa.Table, words: Words, starts: np.ndarray, window: int
) -> pa.Table:
    """Merge the windows at ``starts`` into maximal repeats and remove them from the texts."""
    doc_indices = np.searchsorted(words.bounds, starts, "right") - 1
    is_new_span = np.ones(len(starts), bool)
    is_new_span[1:] = (np.diff(starts) > window) | (np.diff(doc_indices) > 0)
    span_starts = starts[is_new_span]
    span_ends = starts[np.roll(is_new_span, -1)] + window
    doc_indices = doc_indices[is_new_span]
    span_offsets = np.searchsorted(doc_indices, np.arange(len(shard) + 1))

    texts = shard["text"].cast(pa.large_binary()).to_pylist()
    for doc_index in np.unique(doc_indices):
        text, parts, cursor = texts[doc_index], [], 0
        for i in range(span_offsets[doc_index], span_offsets[doc_index + 1]):
            parts.append(text[cursor : words.starts[span_starts[i]]])
            cursor = (
                words.starts[span_ends[i]]
                if span_ends[i] < words.bounds[doc_index + 1]
                else len(text)
            )
        texts[doc_index] = b"".join([*parts, text[cursor:]])

    doc_starts = words.bounds[doc_indices]
    spans = pa.StructArray.from_arrays(
        [span_starts - doc_starts, span_ends - doc_starts],
        fields=list(_SPAN_ARROW_TYPE),
    )
    repeats = pa.ListArray.from_arrays(span_offsets.astype(np.int32), spans)
    columns = [
        shard["doc_id"],
        words.counts,
        segment_sums(span_ends - span_starts, span_offsets),
        repeats,
        texts,
    ]
    return pa.table(columns, _RESULT_SCHEMA)


def remove_repeats(
    docs_df: DataFrame, window: int = WINDOW, layout: ShardLayout = ShardLayout()
) -> DataFrame:
    """Remove every sequence of ``window`` words that occurs more than once in the corpus.

    All occurrences are removed, including those within one document. Duplicates are detected on the
    original input. Words are split on ASCII whitespace and compared without normalization.

    Returns one row per input row: ``doc_id``, ``n_words``, ``n_removed``, the maximal ``repeats``
    (word positions, end exclusive) and the remaining ``text`` with its original whitespace. Null
    text is treated as empty, and texts shorter than the window are unchanged. Ids may be null, and
    duplicate rows count as repeats of each other.
    """
    shards = Shards(select_id_and_text(docs_df), layout)
    finder = _RepeatFinder(
        window, KeySpace(shards.count, _BLOCK_BITS), KeySpace(shards.count)
    )
    block_totals_df = shards.totals(
        finder.index_and_probe, {_BLOCKS: finder.block_space}
    )
    key_spaces = dict.fromkeys(_EXTENSIONS, finder.extension_space)
    return shards.map(
        finder.remove,
        _RESULT_SCHEMA,
        shards.totals(finder.extend_hits, key_spaces, block_totals_df),
    )
