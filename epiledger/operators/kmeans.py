"""K-means for multiple values of k and random starts, batched into shared passes over the data.

Choosing k takes ninety fits, and running them sequentially would launch thousands of Spark jobs.
Instead, each pass over the points serves every start: first to sample its next centre with greedy
k-means++ (Arthur and Vassilvitskii, 2007), then to update its centres with a Lloyd iteration. Tasks
process blocks of points and return only per-cluster aggregates.

Input rows have a bigint ``id`` and a ``point`` array. The many short passes run on cached NumPy
blocks, because planning a query for each would take longer than the pass itself.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import groupby, islice
from typing import NamedTuple, TypeVar

import numpy as np
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import (
    aggregate,
    array_min,
    from_json,
    lit,
    size,
    sqrt,
    struct,
    transform,
    zip_with,
)

from epiledger.operators.points import hashed_uniforms, squared_distances, sum_by_label

# Cluster centres keyed by (k, start index).
Centres = dict[tuple[int, int], np.ndarray]
Key = TypeVar("Key")

BLOCK_POINTS = 16_384

# Number of candidates sampled for each new centre; the best one is kept.
_DRAWS = 4
# Up to this many partition results are merged on the driver; above that, use tree aggregation.
_MERGE_BATCH_SIZE = 256


@dataclass(frozen=True)
class SearchConfig:
    """Initialization and convergence settings for k-means.

    A start stops when an iteration's relative decrease in inertia is below ``tolerance``, but
    the best start for each k continues until its centres stop changing.
    """

    starts: int = 10
    seed: int = 42
    tolerance: float = 1e-4
    max_iterations: int = 300


@dataclass(frozen=True)
class Clustering:
    """Cluster centres and sizes, largest first, and the inertia (within-cluster sum of squares)."""

    centres: np.ndarray
    inertia: float
    sizes: tuple[int, ...] = ()

    @property
    def k(self) -> int:
        return len(self.centres)


class _PointBlock(NamedTuple):
    ids: np.ndarray
    points: np.ndarray


class _Options(NamedTuple):
    """For each candidate centre, the resulting inertia and the candidates sampled for the next one.

    Uses weighted sampling by exponential race: each point gets an exponential waiting time whose
    rate is its squared distance to the nearest centre. Taking the minimum samples a point in
    proportion to that weight, so blocks can also be merged by taking the minimum.
    """

    inertia: np.ndarray
    waits: np.ndarray
    drawn: np.ndarray

    @classmethod
    def of(
        cls,
        block: _PointBlock,
        seed: tuple,
        centres: np.ndarray,
        candidates: np.ndarray,
    ):
        min_distances = squared_distances(block.points, centres).min(
            axis=1, initial=np.inf
        )
        rates = np.minimum(squared_distances(block.points, candidates).T, min_distances)
        return cls.race(block, seed, rates)

    @classmethod
    def race(cls, block: _PointBlock, seed: tuple, rates: np.ndarray):
        with np.errstate(divide="ignore"):
            wait_times = (
                -np.log(hashed_uniforms(block.ids, seed, _DRAWS)) / rates[:, None]
            )
        return cls(
            rates.sum(axis=1),
            wait_times.min(axis=2),
            block.points[wait_times.argmin(axis=2)],
        )

    def merge(self, other: "_Options") -> "_Options":
        samples = np.where(
            (other.waits < self.waits)[..., None], other.drawn, self.drawn
        )
        return _Options(
            self.inertia + other.inertia, np.minimum(self.waits, other.waits), samples
        )


class _Tally(NamedTuple):
    """Per-cluster aggregates for one Lloyd iteration, plus the point farthest from its centre."""

    sizes: np.ndarray
    totals: np.ndarray
    first_ids: np.ndarray
    inertia: float
    farthest: tuple[float, ...]

    @classmethod
    def of(cls, block: _PointBlock, centres: np.ndarray):
        k = len(centres)
        distances = squared_distances(block.points, centres)
        labels = distances.argmin(axis=1)
        min_distances = distances.min(axis=1)
        first_ids = np.full(k, np.iinfo(np.int64).max)
        np.minimum.at(first_ids, labels, block.ids)
        farthest = (
            float(min_distances.max()),
            *block.points[min_distances.argmax()].tolist(),
        )
        sizes = np.bincount(labels, minlength=k)
        totals = sum_by_label(block.points, labels, k)
        return cls(sizes, totals, first_ids, float(min_distances.sum()), farthest)

    def merge(self, other: "_Tally") -> "_Tally":
        return _Tally(
            self.sizes + other.sizes,
            self.totals + other.totals,
            np.minimum(self.first_ids, other.first_ids),
            self.inertia + other.inertia,
            max(self.farthest, other.farthest),
        )

    def ranked(self, centres: np.ndarray) -> Clustering:
        order = np.lexsort([self.first_ids, -self.sizes])
        return Clustering(
            centres[order], self.inertia, tuple(self.sizes[order].tolist())
        )

    def next_centres(self) -> np.ndarray:
        """Return the cluster means, reinitializing empty clusters at the farthest point."""
        means = np.tile(self.farthest[1:], (len(self.sizes), 1))
        return np.divide(
            self.totals, self.sizes[:, None], out=means, where=self.sizes[:, None] > 0
        )


def _iter_blocks(rows: Iterator[Row]) -> Iterable[_PointBlock]:
    while batch := list(islice(rows, BLOCK_POINTS)):
        ids, points = zip(*batch)
        yield _PointBlock(np.array(ids, np.int64), np.array(points, float, order="F"))


def _build_block_rdd(points_df: DataFrame) -> RDD:
    num_partitions = max(points_df.sparkSession.sparkContext.defaultParallelism, 2)
    partitioned_df = (
        points_df.select("id", "point")
        .repartition(num_partitions, "id")
        .sortWithinPartitions("id")
    )
    return partitioned_df.rdd.mapPartitions(_iter_blocks).persist(
        StorageLevel.MEMORY_AND_DISK
    )


def _aggregate_blocks(
    blocks: RDD, aggregators: dict[Key, Callable[[_PointBlock], tuple]]
) -> dict:
    """Apply each aggregator to every block and merge the partial results by key."""
    partial_results = blocks.map(
        lambda block: {key: fn(block) for key, fn in aggregators.items()}
    )

    def merge(left: dict, right: dict) -> dict:
        return left | {
            key: left[key].merge(stats) if left else stats
            for key, stats in right.items()
        }

    if blocks.getNumPartitions() > _MERGE_BATCH_SIZE:
        return partial_results.treeAggregate({}, merge, merge)
    return partial_results.fold({}, merge)


def _initial_centres(
    blocks: RDD, k_values: Sequence[int], config: SearchConfig
) -> Centres:
    """Initialize centres with greedy k-means++, using one pass per centre.

    Each k reuses a start's first k centres, provided some point is distinct from all of them.
    """

    def sample_uniformly(block: _PointBlock, start: int) -> _Options:
        return _Options.race(
            block, (config.seed, start, 0), np.ones((1, len(block.ids)))
        )

    samples = _aggregate_blocks(
        blocks, {n: partial(sample_uniformly, start=n) for n in range(config.starts)}
    )
    active_starts = {
        start: (sample.drawn[0, :0], sample.drawn[0, :1])
        for start, sample in samples.items()
    }
    initial_centres = {}
    for k in range(1, max(k_values) + 1):
        aggregators = {
            start: partial(
                _Options.of,
                seed=(config.seed, start, k),
                centres=selected,
                candidates=sampled,
            )
            for start, (selected, sampled) in active_starts.items()
        }
        for start, stats in (
            _aggregate_blocks(blocks, aggregators).items() if active_starts else ()
        ):
            (centres, candidates), best_idx = active_starts.pop(
                start
            ), _argmin_with_tolerance(stats.inertia)
            if stats.inertia[best_idx] > 0:
                active_starts[start] = (
                    np.vstack([centres, candidates[best_idx]]),
                    stats.drawn[best_idx],
                )
                initial_centres[k, start] = active_starts[start][0]
    return {
        (k, start): centres
        for (k, start), centres in initial_centres.items()
        if k in k_values
    }


def _argmin_with_tolerance(inertias: Sequence[float]) -> int:
    """Return the first near-minimum index, since floating-point sums vary with partitioning."""
    return int(np.argmax(np.asarray(inertias) <= min(inertias) * (1 + 1e-9)))


def _select_best_starts(
    results: dict[tuple[int, int], Clustering],
) -> list[tuple[int, int]]:
    """Return the (k, start) key with the lowest inertia so far for each k."""
    by_k = (list(starts) for _, starts in groupby(sorted(results), lambda key: key[0]))
    return [
        starts[_argmin_with_tolerance([results[key].inertia for key in starts])]
        for starts in by_k
    ]


def _run_lloyd_iterations(
    blocks: RDD, active_centres: Centres, config: SearchConfig
) -> list[Clustering]:
    """Run Lloyd iterations on all starts together until each stops; return the best for each k."""
    results = {}
    for _ in range(config.max_iterations):
        if not active_centres:
            break
        prev_inertia = {key: result.inertia for key, result in results.items()}
        aggregators = {
            key: partial(_Tally.of, centres=centres)
            for key, centres in active_centres.items()
        }
        cluster_stats = _aggregate_blocks(blocks, aggregators)
        results |= {
            key: stats.ranked(active_centres[key])
            for key, stats in cluster_stats.items()
            if stats.sizes.all()
        }
        tolerances = dict.fromkeys(cluster_stats, config.tolerance) | dict.fromkeys(
            _select_best_starts(results), 0
        )
        active_centres = {
            key: stats.next_centres()
            for key, stats in cluster_stats.items()
            if not stats.sizes.all()
            or stats.inertia < prev_inertia.get(key, np.inf) * (1 - tolerances[key])
        }
    return [results[key] for key in _select_best_starts(results)]


def fit(
    points_df: DataFrame, k_values: Sequence[int], config: SearchConfig = SearchConfig()
) -> list[Clustering]:
    """Return the best clustering for each k in ``k_values`` below the number of distinct points.

    A start depends only on the points, the seed and its index, so the result for a given k is
    independent of the partitioning and of the other k values requested.
    """
    blocks = _build_block_rdd(points_df)
    try:
        return _run_lloyd_iterations(
            blocks, _initial_centres(blocks, k_values, config), config
        )
    finally:
        blocks.unpersist()


def with_assignments(
    points_df: DataFrame, clusterings: Sequence[Clustering]
) -> DataFrame:
    """Add ``assignments``, with the ``k``, nearest ``cluster`` and ``distance`` per clustering."""
    all_centres = from_json(
        lit(str([clustering.centres.tolist() for clustering in clusterings])),
        "array<array<array<double>>>",
    )

    def distance_to(centre):
        squared_diffs = zip_with("point", centre, lambda x, y: (x - y) * (x - y))
        return sqrt(aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x))

    def find_nearest_cluster(centres):
        candidates = transform(
            centres,
            lambda centre, index: struct(
                distance_to(centre).alias("distance"),
                index.alias("cluster"),
                size(centres).alias("k"),
            ),
        )
        return array_min(candidates)

    return points_df.withColumn(
        "assignments", transform(all_centres, find_nearest_cluster)
    )
