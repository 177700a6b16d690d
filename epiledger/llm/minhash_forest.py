"""Near-duplicate candidate generation with a MinHash LSH forest (Bawa, Condie and Ganesan, 2005).

A text's signature defines one path of MinHash labels per tree. Each tree is a prefix trie, stored
as a table of paths sorted within their common root. The search starts at a text's leaf and shortens
the required prefix one label at a time until the forest reaches the target recall for pairs at the
threshold, then by one more label if the resulting node is still sparse. Dense regions are thus
searched only as widely as the recall requires, while sparse regions gain recall at little cost.
"""

import math
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    bit_xor,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    greatest,
    lit,
    map_from_entries,
    posexplode,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)

from epiledger.llm.words import (
    Words,
    lengths_to_offsets,
    mix64,
    concat_ranges,
    rolling_hashes,
    iter_slices,
)
from epiledger.operators.joins import join_salted
from epiledger.sources.scratch import materialize

LABEL_DTYPE = np.dtype("<u2")

# Probability that a pair at the threshold has too few matching labels to be compared.
_PREFILTER_MISS_RATE = 1e-8
# In a large corpus, shorter prefixes would collide by chance for unrelated texts.
_MIN_USEFUL_PREFIX_LENGTH = 3


@dataclass(frozen=True)
class ForestConfig:
    """Similarity threshold and LSH forest parameters.

    ``recall`` is the minimum probability of finding a pair exactly at ``threshold``; it is much
    higher for more similar pairs. A node is sparse if it has at most ``sparse_node`` texts. Nodes
    with more than ``block_texts`` texts or ``block_shingles`` shingles are split into blocks.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    recall: float = 1 - 1e-7
    trees: int = 32
    depth: int = 5
    sparse_node: int = 8
    block_texts: int = 512
    block_shingles: int = 1 << 20

    def recall_at(self, prefix_length: int) -> float:
        """Return the probability that a pair at the threshold shares such a prefix in any tree."""
        return (
            1 - (1 - self.threshold**prefix_length) ** self.trees - _PREFILTER_MISS_RATE
        )

    @property
    def prefixes(self) -> range:
        """The prefix lengths to search, descending from the longest that meets the recall."""
        for longest in range(self.depth, 0, -1):
            if self.recall_at(longest) >= self.recall:
                shortest = max(longest - 1, min(longest, _MIN_USEFUL_PREFIX_LENGTH))
                return range(longest, shortest - 1, -1)
        raise ValueError(f"{self.trees} trees can't reach a recall of {self.recall}.")

    @property
    def least_agreement(self) -> int:
        """The minimum number of matching signature labels for two texts to be compared."""
        n, p = self.trees * self.depth, self.threshold
        pmf = (math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n + 1))
        return next(
            k for k, cdf in enumerate(accumulate(pmf)) if cdf > _PREFILTER_MISS_RATE
        )

    def load(self, shingle_count_col: str) -> Column:
        """Return the block capacity a text uses, given its shingle count."""
        return greatest(shingle_count_col, lit(self.block_shingles // self.block_texts))

    def blocks(self, load: Column) -> Column:
        return ceil(load / self.block_shingles).cast("int")

    def shingles(
        self, texts: pa.Array | pa.ChunkedArray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return shingle hashes and per-text offsets. Short texts are padded to one shingle."""
        words, width = Words.of(texts), self.shingle_words
        pad_lengths = np.maximum(width - words.counts, 0)
        padded = np.insert(words.hashes, np.repeat(words.bounds[1:], pad_lengths), 0)
        counts = words.counts + pad_lengths - width + 1
        starts = concat_ranges(
            lengths_to_offsets(words.counts + pad_lengths)[:-1], counts
        )
        return rolling_hashes(padded, width)[starts], lengths_to_offsets(counts)

    def _sketches(self, texts: pa.Array) -> pa.Array:
        hashes, bounds = self.shingles(texts)
        values = (hashes >> np.uint64(32)).astype(np.uint32)
        multipliers = mix64(np.arange(1, self.trees * self.depth + 1, dtype=np.uint64))
        labels = np.empty((len(texts), len(multipliers)), LABEL_DTYPE)
        permuted = np.empty_like(values)
        for column, multiplier in enumerate(multipliers.astype(np.uint32) | 1):
            np.multiply(values, multiplier, out=permuted)
            labels[:, column] = np.minimum.reduceat(permuted, bounds[:-1])
        signatures = pa.array([row.tobytes() for row in labels], pa.binary())
        return pa.StructArray.from_arrays(
            [np.diff(bounds), signatures], ["shingles", "signature"]
        )

    def sketch(self, text: Column) -> Column:
        """Return a struct of the text's shingle count (``shingles``) and MinHash ``signature``."""

        @arrow_udf("struct<shingles: long, signature: binary>")
        def minhash(texts: pa.Array) -> pa.Array:
            return pa.concat_arrays(
                [self._sketches(chunk) for chunk in iter_slices(texts)]
            )

        return minhash(text)


def _tree_paths(sketches: DataFrame, config: ForestConfig) -> DataFrame:
    """Return each text's ``path`` in each ``tree``, truncated to the longest searched prefix."""
    size = config.prefixes[0] * LABEL_DTYPE.itemsize
    stride = config.depth * LABEL_DTYPE.itemsize
    paths = (
        substring("signature", tree * stride + 1, size) for tree in range(config.trees)
    )
    return sketches.select(
        "doc_id", "shingles", posexplode(array(*paths)).alias("tree", "path")
    )


def _assign_leaves_to_nodes(paths: DataFrame, config: ForestConfig) -> DataFrame:
    """Map each ``leaf`` to its candidate ``node`` and number of ``blocks``, dropping singletons.

    A node's ID is a hash of its members, so identical nodes share an ID across trees.
    """
    leaves = paths.groupBy("tree", "path").agg(
        count("*").alias("texts"),
        F.sum(config.load("shingles")).alias("load"),
        bit_xor(xxhash64("doc_id")).alias("node"),
    )

    def path_prefix(length: int) -> Column:
        return substring("path", 1, length * LABEL_DTYPE.itemsize)

    leaves = leaves.withColumn("root", path_prefix(config.prefixes[-1]))
    root_window = Window.partitionBy("tree", "root")
    stop_node = struct("texts", "load", "node")
    for prefix_length in config.prefixes[1:]:
        prefix_window = root_window.orderBy(path_prefix(prefix_length)).rangeBetween(
            0, 0
        )
        ancestor = struct(
            F.sum("texts").over(prefix_window).alias("texts"),
            F.sum("load").over(prefix_window).alias("load"),
            bit_xor("node").over(prefix_window).alias("node"),
        )
        stop_node = when(ancestor.texts <= config.sparse_node, ancestor).otherwise(
            stop_node
        )
    assignments = leaves.select(
        xxhash64("tree", "path").alias("leaf"), stop_node.alias("stop")
    )
    blocks = config.blocks(col("stop.load")).alias("blocks")
    return assignments.filter(col("stop.texts") > 1).select("leaf", "stop.node", blocks)


def find_candidate_nodes(sketches: DataFrame, config: ForestConfig) -> DataFrame:
    """Return ``nodes`` and ``blocks`` arrays, indexed by tree, for each text with candidates.

    ``sketches`` has one row per distinct text. The node is 0 in trees where a text has no
    candidates.
    """
    paths = _tree_paths(sketches, config)
    leaves = paths.select("doc_id", "tree", xxhash64("tree", "path").alias("leaf"))
    assignments = materialize(_assign_leaves_to_nodes(paths, config))
    doc_nodes = join_salted(leaves, assignments, "leaf", "inner", spread_by="doc_id")
    entries = collect_list(struct("tree", struct("node", "blocks")))
    nodes_by_doc = doc_nodes.groupBy("doc_id").agg(
        map_from_entries(entries).alias("stops")
    )
    trees = lit(list(range(config.trees)))
    node_map = col("stops")
    return nodes_by_doc.select(
        "doc_id",
        transform(trees, lambda tree: coalesce(node_map[tree].node, lit(0))).alias(
            "nodes"
        ),
        transform(trees, lambda tree: node_map[tree].blocks).alias("blocks"),
    )
