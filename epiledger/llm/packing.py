"""Pack tokenised documents into training sequences using best-fit decreasing (Ding et al., 2024).

Only documents longer than a sequence are split, into full windows and one remainder. The pieces
are hash-partitioned into groups of bounded size, Spark sorts each group by descending length, and
each piece is assigned to the open window with the least remaining capacity that fits it.
"""

import math
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    col,
    collect_list,
    concat,
    desc,
    lit,
    pmod,
    rpad,
    sort_array,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from epiledger.llm.batches import limit_arrow_batch_size
from epiledger.llm.expressions import select_id_and_text
from epiledger.llm.row_keys import SALT_BUCKET_BYTES, with_row_keys
from epiledger.llm.token_ids import ID_DTYPE, Encoder, to_binary_array
from epiledger.llm.words import concat_ranges

WINDOW = 2048

# Groups are packed independently. At this group size, that adds less than 0.1% more windows.
DOCUMENTS_PER_GROUP = 10_000

_PIECE_SCHEMA = (
    "doc_id long, start long, length long, doc_tokens long, ids binary, row_key long"
)


class OpenWindows:
    """Partially filled windows, stored in a segment tree indexed by remaining capacity."""

    def __init__(self, window: int):
        self._window = window
        self._leaves = 1 << window.bit_length()
        # Each node holds the largest remaining capacity of any window in its subtree.
        self._largest = [0] * (2 * self._leaves)
        self._with_room: list[list[int]] = [[] for _ in range(window + 1)]
        self.opened = 0

    def place(self, length: int) -> tuple[int, int]:
        """Assign a piece to the best-fit window and return the window ID and offset."""
        if not 0 < length <= self._window:
            raise ValueError(
                f"A piece of {length} tokens doesn't fit a window of {self._window}."
            )
        if self._largest[1] >= length:
            capacity = self._tightest(length)
            window_id = self._with_room[capacity].pop()
            self._refresh(capacity)
        else:
            capacity, window_id = self._window, self.opened
            self.opened += 1
        if capacity > length:
            self._with_room[capacity - length].append(window_id)
            self._refresh(capacity - length)
        return window_id, self._window - capacity

    def _tightest(self, length: int) -> int:
        node = 1
        while node < self._leaves:
            node = 2 * node + (self._largest[2 * node] < length)
        return node - self._leaves

    def _refresh(self, capacity: int) -> None:
        node = self._leaves + capacity
        self._largest[node] = capacity if self._with_room[capacity] else 0
        while node := node // 2:
            self._largest[node] = max(
                self._largest[2 * node], self._largest[2 * node + 1]
            )


def tokenise_and_split(
    docs: DataFrame,
    tokenizer_file: str,
    eos_id: int,
    window: int = WINDOW,
    lot_bytes: int = SALT_BUCKET_BYTES,
) -> DataFrame:
    """Tokenise each row, append ``eos_id`` and split the tokens into full windows and a remainder.

    Returns ``doc_id``, ``start`` (token offset in the document), ``length``, ``doc_tokens``,
    ``ids`` (unsigned 32-bit, little-endian) and ``row_key``, a partition key shared by at most
    about ``lot_bytes`` of duplicate rows. A null or empty text yields only the EOS token. Each row
    is a separate document, even if its ID is null or duplicated. The tokenizer file is only needed
    on the driver.
    """
    limit_arrow_batch_size(docs.sparkSession)
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    tokenizer_json = docs.sparkSession.sparkContext.broadcast(tokenizer_json)

    def tokenise_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = None
        for batch in batches:
            encoder = encoder or Encoder(tokenizer_json.value)
            row_offset = 0
            for ids, bounds in encoder.encode(batch["text"]):
                rows = batch.slice(row_offset, len(bounds) - 1)
                row_offset += len(rows)
                ids_with_eos = np.insert(ids, bounds[1:], eos_id)
                yield _build_piece_batch(
                    rows, ids_with_eos, bounds + np.arange(len(bounds)), window
                )

    return with_row_keys(select_id_and_text(docs), lot_bytes).rows.mapInArrow(
        tokenise_batches, _PIECE_SCHEMA
    )


def _build_piece_batch(
    rows: pa.RecordBatch, ids: np.ndarray, bounds: np.ndarray, window: int
) -> pa.RecordBatch:
    doc_tokens = np.diff(bounds)
    piece_counts = -(-doc_tokens // window)
    doc_indices = np.repeat(np.arange(len(piece_counts)), piece_counts)
    starts = concat_ranges(np.zeros_like(piece_counts), piece_counts) * window
    piece_bounds = np.append(bounds[doc_indices] + starts, bounds[-1])
    return pa.record_batch(
        {
            "doc_id": rows["doc_id"].take(doc_indices),
            "start": starts,
            "length": np.diff(piece_bounds),
            "doc_tokens": doc_tokens[doc_indices],
            "ids": to_binary_array(ids, piece_bounds * ID_DTYPE.itemsize).cast(
                pa.binary()
            ),
            "row_key": rows["row_key"].take(doc_indices),
        }
    )


def group_count(docs: DataFrame, documents_per_group: int = DOCUMENTS_PER_GROUP) -> int:
    """Return the number of packing groups. Each document leaves at most one window open."""
    return max(1, math.ceil(docs.count() / documents_per_group))


def assign_to_sequences(
    pieces: DataFrame, num_groups: int, window: int = WINDOW, spread_by: str = "doc_id"
) -> DataFrame:
    """Add each piece's ``sequence_id`` and ``offset`` in that sequence, preserving other columns.

    ``spread_by`` names the column that identifies documents when pieces are hashed into groups.
    Ties in length are broken by ``doc_id`` and ``start``, so the result is deterministic regardless
    of partitioning or retries. Sequence IDs are unique but not consecutive.
    """
    pieces = pieces.drop("sequence_id", "offset")
    output_schema = (
        StructType(list(pieces.schema)).add("sequence_id", "long").add("offset", "long")
    )
    # sequence_id temporarily holds the group ID until the piece is assigned to a sequence.
    group = pmod(xxhash64(spread_by, "start", "doc_tokens"), lit(num_groups)).cast(
        "int"
    )
    num_partitions = min(
        num_groups, int(pieces.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current_group_id, windows = None, None
        for batch in batches:
            sequence_ids, offsets = [], []
            for group_id, length in zip(
                batch["sequence_id"].tolist(), batch["length"].tolist()
            ):
                if group_id != current_group_id:
                    current_group_id = group_id
                    windows = OpenWindows(window)
                window_id, offset = windows.place(length)
                sequence_ids.append(window_id * num_groups + group_id)
                offsets.append(offset)
            new_columns = [
                pa.array(sequence_ids, pa.int64()),
                pa.array(offsets, pa.int64()),
            ]
            yield pa.record_batch(
                [*batch.columns[:-1], *new_columns], names=output_schema.names
            )

    row_hash = xxhash64(*(f"`{name}`" for name in pieces.columns))
    return (
        pieces.withColumn("sequence_id", group)
        .repartitionById(num_partitions, "sequence_id")
        .sortWithinPartitions(
            "sequence_id", desc("length"), "doc_id", "start", row_hash
        )
        .mapInArrow(pack_partition, output_schema)
    )


def pack(
    docs: DataFrame, tokenizer_file: str, eos_id: int, window: int = WINDOW
) -> DataFrame:
    """Return all pieces with their token IDs, sequence and offset. Empty input yields no rows."""
    pieces = tokenise_and_split(docs, tokenizer_file, eos_id, window)
    return assign_to_sequences(pieces, group_count(docs), window, "row_key").drop(
        "row_key"
    )


def assemble_sequences(
    assigned_pieces: DataFrame, pad_id: int, window: int = WINDOW
) -> DataFrame:
    """Return ``sequence_id``, ``n_tokens``, ``doc_ids``, ``offsets`` and ``ids`` per sequence.

    Token IDs are padded to the window size, unless the token count is already a power of two.
    """
    sequences = assigned_pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias("pieces"),
    )
    ids = aggregate("pieces.ids", lit(b""), lambda acc, piece: concat(acc, piece))
    padded_length = when(bit_count("n_tokens") == 1, col("n_tokens")).otherwise(window)
    padding = lit(np.array(pad_id, ID_DTYPE).tobytes())
    return sequences.select(
        "sequence_id",
        "n_tokens",
        col("pieces.doc_id").alias("doc_ids"),
        col("pieces.offset").alias("offsets"),
        rpad(ids, (padded_length * ID_DTYPE.itemsize).cast("int"), padding).alias(
            "ids"
        ),
    )
