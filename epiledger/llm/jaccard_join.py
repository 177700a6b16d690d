"""Self-join documents on the Jaccard similarity of their word shingle sets.

Exact duplicates are first collapsed to their lowest id, the representative. The MinHash forest then
groups the distinct texts into nodes, and large nodes are split into tiles, each a pair of
bounded-size blocks. A candidate pair is assigned to the first tree in which it shares a node, so it
is verified only once. Tiles are prefiltered on signatures, and only texts still in a candidate pair
are fetched for the exact comparison. Links (pairs at or above the threshold) are counted within
each tile, so clustering never needs a row per pair.

Words are split on ASCII whitespace and compared without normalisation. A text shorter than one
shingle, including a null or empty text, matches only texts with the same words. Rows that share a
``doc_id`` are one document, represented by the text with the lowest MD5. Null ids are ignored.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    count,
    explode,
    first,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    signum,
    struct,
    when,
    xxhash64,
)

from epiledger.llm.batches import limit_arrow_batch_size
from epiledger.llm.components import connected_components
from epiledger.llm.expressions import select_id_and_text, indexes, text_key
from epiledger.llm.minhash_forest import LABEL_DTYPE, ForestConfig, find_candidate_nodes
from epiledger.llm.words import distinct
from epiledger.operators.joins import (
    broadcast_if_small,
    join_lookup,
    build_join_prefilter,
)
from epiledger.sources.scratch import materialize

# Deduplicate on these keys before joining on them to avoid skew: a heavily duplicated row then
# reaches its task once per scan rather than once per duplicate.
_DOCUMENT_KEYS = ["doc_id", "text_key"]

_ROW_BATCH_SIZE = 64
_SHINGLE_BATCH_SIZE = 2048


def _rebatch_by_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Rebatch rows sorted by tile so that no tile spans multiple batches."""
    pending = None
    for batch in batches:
        rows = pa.Table.from_batches(
            [*(pending.to_batches() if pending else []), batch]
        )
        tiles = rows["tile"].to_numpy()
        is_last_tile = tiles == tiles[-1]
        pending = rows.filter(is_last_tile)
        if not is_last_tile.all():
            yield rows.filter(~is_last_tile)
    if pending:
        yield pending


def _candidate_masks(
    rows: pa.Table, min_matches: int
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each tile's start offset and a boolean matrix of the candidate pairs to verify."""
    tiles, trees, sides = (rows[name].to_numpy() for name in ("tile", "tree", "side"))
    signatures = np.frombuffer(
        b"".join(rows["signature"].to_pylist()), LABEL_DTYPE
    ).reshape(len(rows), -1)
    nodes = rows["nodes"].combine_chunks().flatten().to_numpy().reshape(len(rows), -1)
    bounds = [0, *(np.flatnonzero(tiles[1:] != tiles[:-1]) + 1).tolist(), len(rows)]
    for start, end in zip(bounds, bounds[1:]):
        tile_sigs = signatures[start:end]
        prev_nodes = nodes[start:end, : trees[start]]
        side = sides[start:end]
        # The side is 0 in a single-block tile, and -1 or 1 in a two-block tile.
        mask = side[:, None] == -side
        for offset in range(0, end - start, _ROW_BATCH_SIZE):
            chunk = slice(offset, offset + _ROW_BATCH_SIZE)
            mask[chunk] &= (tile_sigs[chunk, None] == tile_sigs).sum(
                axis=2, dtype=np.int16
            ) >= min_matches
            mask[chunk] &= ~(
                (prev_nodes[chunk, None] == prev_nodes) & (prev_nodes != 0)
            ).any(axis=2)
        np.fill_diagonal(mask, False)
        yield start, mask


def _intersection_sizes(
    sets: list[np.ndarray], left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return each pair's intersection size, using matrix products when there are many pairs."""
    if len(left) <= 2 * len(sets):
        pairs = zip(left, right)
        return np.array(
            [len(np.intersect1d(sets[a], sets[b], True)) for a, b in pairs], np.int64
        )
    set_ids = np.repeat(np.arange(len(sets)), [len(shingles) for shingles in sets])
    columns = distinct(np.concatenate(sets))[1]
    is_shared = np.bincount(columns) > 1
    shared_mask = is_shared[columns]
    chunks, columns = np.divmod(
        (np.cumsum(is_shared) - 1)[columns[shared_mask]], _SHINGLE_BATCH_SIZE
    )
    set_ids = set_ids[shared_mask]
    sizes = np.zeros(len(left), np.int64)
    for chunk in np.unique(chunks):
        in_chunk = chunks == chunk
        incidence = np.zeros((len(sets), columns[in_chunk].max() + 1), np.float32)
        incidence[set_ids[in_chunk], columns[in_chunk]] = 1
        sizes += (incidence @ incidence.T)[left, right].astype(np.int64)
    return sizes


def _component_roots(
    num_vertices: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    roots = np.arange(num_vertices)
    while (roots[left] != roots[right]).any():
        min_roots = np.minimum(roots[left], roots[right])
        np.minimum.at(roots, left, min_roots)
        np.minimum.at(roots, right, min_roots)
        roots = roots[roots]
    return roots


@dataclass(frozen=True)
class _TileProcessor:
    """Executor-side functions that prefilter and verify the candidate pairs in each tile."""

    forest: ForestConfig

    def screen(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _rebatch_by_tile(batches):
            masks = _candidate_masks(rows, self.forest.least_agreement)
            has_candidate = np.concatenate([mask.any(axis=0) for _, mask in masks])
            yield from rows.filter(has_candidate).to_batches()

    def _verified(
        self, rows: pa.Table
    ) -> Iterator[tuple[pa.Table, *tuple[np.ndarray, ...]]]:
        """Yield each tile's rows, its link endpoints and their exact Jaccard similarities."""
        for start, mask in _candidate_masks(rows, self.forest.least_agreement):
            tile = rows.slice(start, len(mask))
            hashes, bounds = self.forest.shingles(tile["text"])
            sets = [
                distinct(text_hashes)[0]
                for text_hashes in np.split(hashes, bounds[1:-1])
            ]
            sizes = np.array([len(shingles) for shingles in sets])
            left, right = np.nonzero(np.triu(mask))
            intersection = _intersection_sizes(sets, left, right)
            jaccard = intersection / (sizes[left] + sizes[right] - intersection)
            is_match = jaccard >= self.forest.threshold
            yield tile, left[is_match], right[is_match], jaccard[is_match]

    def list_links(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _rebatch_by_tile(batches):
            for tile, left, right, jaccard in self._verified(rows):
                ids = tile["doc_id"].to_numpy()
                links = {
                    "doc_id": ids[left],
                    "other_id": ids[right],
                    "jaccard": jaccard,
                }
                yield pa.record_batch(links)

    def count_links(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Per tile, yield each linked text's matching document count and component's lowest id."""
        for rows in _rebatch_by_tile(batches):
            results = []
            for tile, left, right, _ in self._verified(rows):
                ids = tile["doc_id"].to_numpy()
                copies = tile["copies"].to_numpy()
                size = len(tile)
                link_counts = np.bincount(
                    np.append(left, right), copies[np.append(right, left)], size
                )
                root_ids = ids[_component_roots(size, left, right)]
                results.append(
                    np.array([ids, link_counts.astype(np.int64), root_ids])[
                        :, link_counts > 0
                    ]
                )
            yield pa.record_batch(
                list(np.hstack(results)), names=["doc_id", "links", "root"]
            )


class SimilarityJoin:
    """Self-join of ``docs``. The constructor sketches every text; the methods complete the join."""

    def __init__(self, docs: DataFrame, forest: ForestConfig = ForestConfig()):
        limit_arrow_batch_size(docs.sparkSession)
        self._forest = forest
        self._work = _TileProcessor(forest)
        self._rows = select_id_and_text(docs, text_key().alias("text_key")).dropna(
            subset="doc_id"
        )
        sketch = struct("text_key", forest.sketch(col("text")).alias("sketch")).alias(
            "own"
        )
        by_id = (
            self._rows.select("doc_id", sketch)
            .groupBy("doc_id")
            .agg(F.min("own").alias("own"))
        )
        self._documents = materialize(
            by_id.select("doc_id", "own.text_key", "own.sketch.*")
        )
        self._texts = materialize(
            self._documents.groupBy("text_key").agg(
                F.min("doc_id").alias("doc_id"),
                count("*").alias("copies"),
                *(first(name).alias(name) for name in ("shingles", "signature")),
            )
        )

    def membership(self) -> DataFrame:
        """Map each ``doc_id`` to its ``representative``, the lowest id with the same text."""
        return self._per_document(self._texts.select("text_key", _representative()))

    def pairs(self) -> DataFrame:
        """Return all links between representatives: ``doc_id`` < ``other_id``, and ``jaccard``.

        Large near-duplicate clusters produce many pairs; ``classes`` avoids enumerating them.
        """
        processor = self._work
        schema = "doc_id long, other_id long, jaccard double"
        tiles = self._with_texts(_all_tiles(self._members))
        return tiles.mapInArrow(lambda batches: processor.list_links(batches), schema)

    def classes(self) -> DataFrame:
        """Return ``doc_id``, ``class_id``, ``n_links`` and ``representative`` for each document.

        ``n_links`` counts the other documents at or above the threshold, including exact
        duplicates. ``class_id`` is the lowest id in the document's cluster (connected component).
        """
        linked = self._linked(_all_tiles(self._members))
        link_counts = linked.groupBy("doc_id").agg(F.sum("links").alias("links"))
        by_text = self._texts.join(link_counts, "doc_id", "left").join(
            _cluster_roots(linked), "doc_id", "left"
        )
        by_text = by_text.select(
            "text_key",
            coalesce("root", "doc_id").alias("class_id"),
            (col("copies") - 1 + coalesce("links", lit(0))).alias("n_links"),
            _representative(),
        )
        return self._per_document(materialize(by_text))

    def first_of_each_class(self) -> DataFrame:
        """Return the ``doc_id`` and ``text_key`` of the lowest-id document in each cluster.

        Finds the same clusters as ``classes`` without computing every link. Comparing adjacent
        blocks connects most of a large near-duplicate cluster, and only the remaining texts are
        compared with all others, so the cost is linear rather than quadratic in the cluster size.
        """
        roots = _cluster_roots(self._linked(_neighbouring_tiles(self._members)))
        large_node_members = self._members.filter(col("blocks") > 2)
        if not large_node_members.isEmpty():
            cross_links = self._linked(
                _cross_cluster_tiles(large_node_members, roots, self._forest)
            )
            roots = _cluster_roots(cross_links.select("doc_id", "root").union(roots))
        return self._texts.join(roots, "doc_id", "left_anti").select(
            "doc_id", "text_key"
        )

    @cached_property
    def _members(self) -> DataFrame:
        """One row per text and distinct node, assigned to the first ``tree`` with that node."""
        text_nodes = materialize(
            self._texts.join(find_candidate_nodes(self._texts, self._forest), "doc_id")
        )
        tree, node = col("tree"), col("node")
        return (
            text_nodes.select("*", posexplode("nodes").alias("tree", "node"))
            .filter((node != 0) & (array_position("nodes", node) == tree + 1))
            .withColumn("blocks", col("blocks")[tree])
        )

    def _with_texts(self, tiles: DataFrame) -> DataFrame:
        processor = self._work
        candidates = _repartition_by_tile(tiles).mapInArrow(
            lambda batches: processor.screen(batches), tiles.schema
        )
        candidates = materialize(candidates)
        prefilter = build_join_prefilter(
            materialize(candidates.select("doc_id")), "doc_id"
        )
        return _repartition_by_tile(
            candidates.join(
                prefilter(self._rows).dropDuplicates(_DOCUMENT_KEYS), _DOCUMENT_KEYS
            )
        )

    def _linked(self, tiles: DataFrame) -> DataFrame:
        processor = self._work
        schema = "doc_id long, links long, root long"
        with_texts = self._with_texts(tiles)
        return materialize(
            with_texts.mapInArrow(
                lambda batches: processor.count_links(batches), schema
            )
        )

    def _per_document(self, by_text: DataFrame) -> DataFrame:
        documents = self._documents.select("doc_id", "text_key")
        return join_lookup(documents, by_text, "text_key", spread_by="doc_id").drop(
            "text_key"
        )


def _cluster_roots(linked: DataFrame) -> DataFrame:
    """Map each non-root representative to the ``root`` of its cluster."""
    return connected_components(linked.select("doc_id", "root")).toDF("doc_id", "root")


def _assign_block(num_blocks: Column) -> Column:
    return pmod(xxhash64("doc_id"), num_blocks).cast("int")


def _explode_tiles(
    members: DataFrame, block: Column, other_blocks: Column
) -> DataFrame:
    """Explode node members to one row per tile, pairing ``block`` with each of ``other_blocks``."""
    other_block = col("other")
    return members.withColumn("other", explode(other_blocks)).select(
        xxhash64("node", least(block, other_block), greatest(block, other_block)).alias(
            "tile"
        ),
        signum(block - other_block).cast("int").alias("side"),
        *("tree", "doc_id", "text_key", "copies", "signature", "nodes"),
    )


def _all_tiles(members: DataFrame) -> DataFrame:
    return _explode_tiles(members, _assign_block(col("blocks")), indexes(col("blocks")))


def _neighbouring_tiles(members: DataFrame) -> DataFrame:
    block = _assign_block(col("blocks"))
    last_block = col("blocks") - 1
    return _explode_tiles(
        members,
        block,
        sequence(greatest(block - 1, lit(0)), least(block + 1, last_block)),
    )


def _cross_cluster_tiles(
    members: DataFrame, roots: DataFrame, forest: ForestConfig
) -> DataFrame:
    """Build tiles covering all pairs in a node except those within its largest cluster.

    Texts outside that cluster are assigned to separate blocks, which are numbered first.
    """
    root = col("root")
    outer_blocks = col("outer")
    inner_blocks = col("blocks")
    members = members.join(broadcast_if_small(roots), "doc_id", "left")
    members = members.withColumn("root", coalesce(root, "doc_id"))
    cluster_loads = members.groupBy("node", "root").agg(
        F.sum(forest.load("shingles")).alias("load")
    )
    splits = cluster_loads.groupBy("node").agg(
        F.max(struct("load", "root"))["root"].alias("largest"),
        forest.blocks(F.sum("load") - F.max("load")).alias("outer"),
    )
    members = join_lookup(members, materialize(splits), "node", spread_by="doc_id")
    in_largest = root == col("largest")
    block = when(in_largest, outer_blocks + _assign_block(inner_blocks)).otherwise(
        _assign_block(outer_blocks)
    )
    return _explode_tiles(
        members,
        block,
        indexes(when(in_largest, outer_blocks).otherwise(outer_blocks + inner_blocks)),
    )


def _representative() -> Column:
    return col("doc_id").alias("representative")


def _repartition_by_tile(df: DataFrame) -> DataFrame:
    """Repartition by tile with a fixed partition count, as tiles are CPU-heavy for their size."""
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(num_partitions, "tile").sortWithinPartitions("tile", "doc_id")


def drop_near_duplicates(
    docs: DataFrame, forest: ForestConfig = ForestConfig()
) -> DataFrame:
    """Keep the lowest-id row of each near-duplicate cluster, plus all rows with a null id.

    Among rows with the same id and text, an arbitrary one is kept with all its columns.
    """
    root_docs = SimilarityJoin(docs, forest).first_of_each_class()
    keyed_docs = docs.select(
        col("doc_id").cast("long"),
        text_key().alias("text_key"),
        struct("*").alias("row"),
    )
    deduplicated = keyed_docs.dropDuplicates(_DOCUMENT_KEYS).join(
        root_docs, _DOCUMENT_KEYS, "left_semi"
    )
    return deduplicated.select("row.*").union(docs.filter(col("doc_id").isNull()))
