"""Batches of points inside a task."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def as_matrix(arrays: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """A column of equally long arrays, one per matrix row."""
    return np.asarray(pc.list_flatten(arrays)).reshape(len(arrays), -1)


def squared_distances(points: np.ndarray, others: np.ndarray) -> np.ndarray:
    """From each point to each of the others. Differences keep equal points at exactly zero."""
    total = np.zeros((len(others), len(points)))
    gaps = np.empty_like(total)
    for own, other in zip(np.ascontiguousarray(points.T), others.T):
        np.subtract(own, other[:, None], out=gaps)
        total += np.square(gaps, out=gaps)
    return total.T


def sum_by_label(values: np.ndarray, labels: np.ndarray, count: int) -> np.ndarray:
    """The column sums of the rows that carry each of ``count`` labels."""
    return np.column_stack([np.bincount(labels, column, count) for column in values.T])


def hashed_uniforms(ids: np.ndarray, seed: tuple[int, ...], count: int) -> np.ndarray:
    """``count`` rows of numbers between 0 and 1 that depend only on each id and the seed."""
    salts = np.random.SeedSequence(seed).generate_state(count, np.uint64)
    bits = ids.view(np.uint64) + salts[:, None]
    # The multipliers of the SplitMix64 generator.
    for multiplier in (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB):
        bits = (bits ^ (bits >> 31)) * np.uint64(multiplier)
    return ((bits >> 12) + 0.5) / 2**52
