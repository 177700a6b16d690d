"""Vectorised tokenisation and word hashing for batches of texts within a task.

Uses numpy on Arrow's UTF-8 buffer to avoid creating a Python object per word.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Texts are scanned in slices of about this size, which keeps temporary arrays in the CPU's cache.
SLICE_BYTES = 1 << 19

_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array([(1 << 8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64)

# Byte translation tables that normalise text before it is split on spaces.
PRESERVE_CASE_TABLE = bytes.maketrans(b"\t\n\v\f\r", b"     ")
LOWER_CASE_TABLE = PRESERVE_CASE_TABLE.lower()
ALPHANUMERIC_TABLE = bytes(
    byte if bytes([byte]).isalnum() else 32 for byte in LOWER_CASE_TABLE
)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective mix of unsigned 64-bit integers."""
    values = values ^ (values >> np.uint64(30))
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


def combine_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Combine two hash arrays element-wise. The result depends on argument order."""
    return mix64(left * _GOLDEN_GAMMA + right)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each segment of ``values`` delimited by ``offsets``. Empty segments sum to zero."""
    non_empty = offsets[:-1] < offsets[1:]
    dtype = np.float64 if values.dtype.kind == "f" else np.int64
    sums = np.zeros(len(non_empty), dtype)
    sums[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty], dtype=dtype)
    return sums


def distinct(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct uint64 keys and each input key's index among them.

    Sorting values is several times faster than an argsort, so each key's position is packed into
    the low bits of the sort key. A fallback argsort handles the rare case where the bits dropped
    by packing leave keys out of order.
    """
    position_bits = len(keys).bit_length()
    dropped_bits = max(int(keys.max(initial=0)).bit_length() + position_bits - 64, 0)
    packed = (keys >> dropped_bits << position_bits) | np.arange(
        len(keys), dtype=np.uint64
    )
    packed.sort()
    order = (packed & ((1 << position_bits) - 1)).view(np.int64)
    sorted_keys = keys[order]
    if (sorted_keys[1:] < sorted_keys[:-1]).any():
        order = order[np.argsort(sorted_keys, kind="stable")]
        sorted_keys = keys[order]
    is_new = np.ones(len(keys), bool)
    is_new[1:] = sorted_keys[1:] != sorted_keys[:-1]
    inverse = np.empty(len(keys), np.int64)
    inverse[order] = np.cumsum(is_new) - 1
    return sorted_keys[is_new], inverse


def iter_slices(
    texts: pa.Array | pa.ChunkedArray, slice_bytes: int = SLICE_BYTES
) -> Iterator[pa.Array]:
    """Yield one or more consecutive slices of about ``slice_bytes``, never splitting a text."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    starts = lengths_to_offsets(pc.binary_length(texts).to_numpy())[:-1]
    boundaries = [0, *(np.flatnonzero(np.diff(starts // slice_bytes)) + 1), len(texts)]
    for start, end in zip(boundaries, boundaries[1:]):
        yield texts[start:end]


def hash_spans(data: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each ``data[start:end]``, reading eight-byte blocks."""
    blocks = np.ndarray(len(data) + 1, "<u8", data + bytes(8), strides=(1,))
    lengths = ends - starts
    head_blocks = blocks[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
    hashes = mix64(head_blocks + (lengths + 1).astype(np.uint64) * _GOLDEN_GAMMA)

    long_spans = np.flatnonzero(lengths > 8)
    tail_counts = (lengths[long_spans] - 1) // 8
    offsets = 8 * concat_ranges(np.ones_like(tail_counts), tail_counts)
    tail_blocks = blocks[np.repeat(starts[long_spans], tail_counts) + offsets]
    tail_blocks &= _LOW_BYTE_MASKS[
        np.minimum(np.repeat(lengths[long_spans], tail_counts) - offsets, 8)
    ]
    tail_blocks = combine_hashes(mix64(tail_blocks), offsets.astype(np.uint64))
    hashes[long_spans] += np.add.reduceat(
        tail_blocks, lengths_to_offsets(tail_counts)[:-1]
    )
    return hashes


@dataclass(frozen=True)
class Words:
    """Word hashes and offsets for a batch of tokenised texts, in input order.

    Text ``i`` has the words from ``bounds[i]`` up to ``bounds[i + 1]``. ``starts`` and ``ends``
    are byte offsets relative to the text containing the word.
    """

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(
        cls,
        texts: pa.Array | pa.ChunkedArray,
        translation_table: bytes = PRESERVE_CASE_TABLE,
    ) -> "Words":
        scans = [_scan(batch, translation_table) for batch in iter_slices(texts)]
        hashes, starts, ends, counts = map(np.concatenate, zip(*scans))
        return cls(hashes, starts, ends, lengths_to_offsets(counts))

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def window_starts(self, width: int) -> np.ndarray:
        """Return the start index of every ``width``-word window that lies within one text."""
        return concat_ranges(self.bounds[:-1], np.maximum(self.counts - width + 1, 0))


def _scan(texts: pa.Array, translation_table: bytes) -> tuple[np.ndarray, ...]:
    data = b" ".join([b"", *texts.cast(pa.large_binary()).to_pylist(), b""]).translate(
        translation_table
    )
    text_starts = lengths_to_offsets(pc.binary_length(texts).to_numpy() + 1) + 1
    is_word_byte = np.frombuffer(data, np.uint8) != 32
    boundaries = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1]) + 1
    starts = boundaries[::2].copy()
    ends = boundaries[1::2].copy()
    counts = np.diff(np.searchsorted(starts, text_starts))
    base_offsets = np.repeat(text_starts[:-1], counts)
    hashes = hash_spans(data, starts, ends)
    return (
        hashes,
        (starts - base_offsets).astype(np.int32),
        (ends - base_offsets).astype(np.int32),
        counts,
    )


def rolling_hashes(hashes: np.ndarray, width: int, seed: int = 0) -> np.ndarray:
    """Hash every full sliding window of ``width`` items.

    Each pass combines adjacent or overlapping windows, up to doubling their length, so the number
    of passes is logarithmic in ``width``.
    """
    window_hashes = mix64(hashes + np.uint64(seed)) if seed else hashes
    length = 1
    while length < width:
        step = min(length, width - length)
        window_hashes = combine_hashes(window_hashes[:-step], window_hashes[step:])
        length += step
    return window_hashes
