"""Count hashed keys across a corpus and return the totals to the documents that contain them.

Counting n-grams with one row per occurrence and joining the counts back shuffles dozens of bytes per
word and skews tasks on frequent keys. Instead, documents are partitioned into evenly sized shards.
Each shard sends its distinct keys once, in sorted and compressed runs, to the group that owns the
key range. The owner sums the counts and responds with the totals in the same order.

No group receives requests from more than ``fan_out`` others. With more shards than that, runs are
merged at intermediate hops, as in a tree aggregation. This bounds each group's input even if one key
makes up a third of the corpus, and keeps runs long enough to compress.
"""

import math
import struct
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod
from pyspark.sql.pandas.types import from_arrow_schema

from epiledger.llm.row_keys import with_row_keys
from epiledger.llm.words import lengths_to_offsets, distinct

_SALT_BUCKETS_PER_SHARD = 4

_HEADER_FORMAT = "<BIQ"
_REQUEST_SCHEMA = pa.schema(
    {
        "receiver": pa.int32(),
        "sender": pa.int32(),
        "topic": pa.int32(),
        "keys": pa.binary(),
        "weights": pa.binary(),
    }
)
_RESPONSE_SCHEMA = pa.schema(
    {
        "asker": pa.int32(),
        "answerer": pa.int32(),
        "topic": pa.int32(),
        "totals": pa.binary(),
    }
)


@dataclass(frozen=True)
class ShardLayout:
    """Target bytes of text per shard, and the maximum number of peers a group exchanges counts with."""

    shard_bytes: int = 8 << 20
    fan_out: int = 1024


class Tally(NamedTuple):
    """Sorted distinct keys and one shard's partial count for each."""

    keys: np.ndarray
    weights: np.ndarray

    @classmethod
    def of(cls, keys: np.ndarray, weights: np.ndarray | None = None) -> "Tally":
        unique_keys, inverse = distinct(keys)
        return cls(unique_keys, np.bincount(inverse, weights).astype(np.int64))


# Independent counts are identified by an integer topic. Totals are aligned with a tally's keys.
Tallies = Mapping[int, Tally]
Totals = Mapping[int, np.ndarray]


@dataclass(frozen=True)
class KeySpace:
    """Keys composed of an owner id and a fingerprint of up to ``bits`` bits.

    The owner count scales with the corpus, so the collision rate of short fingerprints stays constant.
    """

    owners: int
    bits: int = 64

    @property
    def per_owner(self) -> int:
        return min(1 << self.bits, ((1 << 64) - 1) // self.owners)

    def keys(self, hashes: np.ndarray) -> np.ndarray:
        return hashes % np.uint64(self.owners * self.per_owner)


def _pack(values: np.ndarray, base_value: int = 0) -> bytes:
    """Split small integers into byte planes and compress them with zstd."""
    byte_width = (int(values.max()).bit_length() + 7) // 8
    planes = (
        values.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :byte_width].T.tobytes()
    )
    header = struct.pack(_HEADER_FORMAT, byte_width, len(values), base_value)
    return header + pa.compress(planes, "zstd", asbytes=True)


def _unpack(packed: bytes) -> np.ndarray:
    """Decode the output of ``_pack``, adding the base value to the first element."""
    byte_width, count, base_value = struct.unpack_from(_HEADER_FORMAT, packed)
    planes = pa.decompress(
        packed[struct.calcsize(_HEADER_FORMAT) :],
        byte_width * count,
        "zstd",
        asbytes=True,
    )
    values = np.zeros(count, "<u8")
    for byte_index, plane in enumerate(
        np.frombuffer(planes, np.uint8).reshape(byte_width, count)
    ):
        values.view(np.uint8)[byte_index::8] = plane
    values[0] += np.uint64(base_value)
    return values


def _to_arrow_table(rows: list[tuple], schema: pa.Schema) -> pa.Table:
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def _group_by_topic(
    messages: pa.Table, sort_column: str
) -> Iterator[tuple[int, list[dict]]]:
    topics = messages["topic"].to_numpy()
    for topic in np.unique(topics).tolist():
        yield topic, messages.filter(topics == topic).sort_by(sort_column).to_pylist()


def read_totals(responses: pa.Table) -> Totals:
    """Decode the responses sent to a shard into totals by topic."""
    return {
        topic: np.concatenate(
            [_unpack(response["totals"]) for response in topic_responses]
        ).view(np.int64)
        for topic, topic_responses in _group_by_topic(
            responses.select(_RESPONSE_SCHEMA.names), "answerer"
        )
    }


def _merge_requests(requests: list[dict]) -> tuple[Tally, list[np.ndarray]]:
    """Sum the requests by key, returning the tally and the indices of each request's keys in it."""
    keys = [np.cumsum(_unpack(request["keys"])) for request in requests]
    weights = np.concatenate([_unpack(request["weights"]) for request in requests])
    unique_keys, inverse = distinct(np.concatenate(keys))
    request_indices = np.split(
        inverse, lengths_to_offsets([len(run) for run in keys])[1:-1]
    )
    return (
        Tally(
            unique_keys, np.bincount(inverse, weights.view(np.int64)).astype(np.int64)
        ),
        request_indices,
    )


def _build_responses(requests: pa.Table, next_hop_totals: Totals | None) -> pa.Table:
    """Respond to requests with ``next_hop_totals`` or, at the owner, with their summed counts."""
    rows = []
    for topic, topic_requests in _group_by_topic(requests, "sender"):
        tally, request_indices = _merge_requests(topic_requests)
        totals = tally.weights if next_hop_totals is None else next_hop_totals[topic]
        for request, indices in zip(topic_requests, request_indices):
            rows.append(
                (request["sender"], request["receiver"], topic, _pack(totals[indices]))
            )
    return _to_arrow_table(rows, _RESPONSE_SCHEMA)


@dataclass(frozen=True)
class _RoutingHop:
    """One routing hop: sends each key to a group whose ``id // stride`` matches its owner's."""

    spaces: Mapping[int, KeySpace]
    stride: int

    def send(self, sender: int, tallies: Tallies) -> pa.Table:
        rows = []
        for topic, (keys, weights) in tallies.items():
            targets = keys // np.uint64(self.spaces[topic].per_owner * self.stride)
            offsets = (
                [0, *(np.flatnonzero(np.diff(targets)) + 1), len(keys)]
                if len(keys)
                else []
            )
            for start, end in zip(offsets, offsets[1:]):
                receiver = int(targets[start]) * self.stride + sender % self.stride
                packed_deltas = _pack(
                    np.diff(keys[start:end], prepend=keys[start]), int(keys[start])
                )
                rows.append(
                    (receiver, sender, topic, packed_deltas, _pack(weights[start:end]))
                )
        return _to_arrow_table(rows, _REQUEST_SCHEMA)

    def pass_on(self, requests: pa.Table) -> pa.Table:
        tallies = {
            topic: _merge_requests(group)[0]
            for topic, group in _group_by_topic(requests, "sender")
        }
        return self.send(requests["receiver"][0].as_py(), tallies)


class Shards:
    """Rows with ``doc_id`` and ``text``, sharded so that duplicate texts and rows spread evenly.

    The texts are shuffled once, and all passes within one query reuse that shuffle.
    """

    def __init__(self, rows: DataFrame, layout: ShardLayout = ShardLayout()):
        rows, total_bytes = with_row_keys(
            rows, math.ceil(layout.shard_bytes / _SALT_BUCKETS_PER_SHARD)
        )
        min_shards = max(1, math.ceil(total_bytes / layout.shard_bytes))
        self._hops = max(1, math.ceil(math.log(min_shards, layout.fan_out)))
        self._base = math.ceil(min_shards ** (1 / self._hops))
        self.count = self._base**self._hops
        num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        self._tasks = min(self.count, num_partitions)
        rows = rows.withColumn("shard", pmod("row_key", lit(self.count)).cast("int"))
        self._groups = self._dealt(rows.drop("row_key"), "shard").groupBy("shard")

    def _dealt(self, rows: DataFrame, partition_column: str) -> DataFrame:
        return rows.repartitionById(self._tasks, partition_column)

    def totals(
        self,
        count_fn: Callable[[pa.Table, Totals], Tallies],
        key_spaces: Mapping[int, KeySpace],
        previous_df: DataFrame | None = None,
    ) -> DataFrame:
        """Sum the partial counts of all shards and return the responses to pass to ``map``.

        ``count_fn`` receives a shard's rows and the totals from the earlier responses in
        ``previous_df``, which are included in the result. ``key_spaces`` maps topics to key spaces.
        """
        first_hop = _RoutingHop(key_spaces, self.count // self._base)

        def build_requests(rows: pa.Table, responses: pa.Table) -> pa.Table:
            return first_hop.send(
                rows["shard"][0].as_py(), count_fn(rows, read_totals(responses))
            )

        if previous_df is None:
            requests_df = self._groups.applyInArrow(
                lambda rows: build_requests(rows, _RESPONSE_SCHEMA.empty_table()),
                from_arrow_schema(_REQUEST_SCHEMA),
            )
            return self._answer(requests_df, first_hop)
        responses_df = self._answer(
            self.map(build_requests, _REQUEST_SCHEMA, previous_df), first_hop
        )
        return self._dealt(previous_df.union(responses_df), "asker")

    def _answer(self, requests_df: DataFrame, hop: _RoutingHop) -> DataFrame:
        by_receiver = self._dealt(requests_df, "receiver").groupBy("receiver")
        response_schema = from_arrow_schema(_RESPONSE_SCHEMA)
        if hop.stride == 1:
            responses_df = by_receiver.applyInArrow(
                lambda requests: _build_responses(requests, None), response_schema
            )
        else:
            next_hop = _RoutingHop(hop.spaces, hop.stride // self._base)
            merged_df = by_receiver.applyInArrow(
                lambda requests: next_hop.pass_on(requests),
                from_arrow_schema(_REQUEST_SCHEMA),
            )
            responses_df = by_receiver.cogroup(
                self._answer(merged_df, next_hop).groupBy("asker")
            ).applyInArrow(
                lambda requests, responses: _build_responses(
                    requests, read_totals(responses)
                ),
                response_schema,
            )
        return self._dealt(responses_df, "asker")

    def map(
        self,
        map_fn: Callable[[pa.Table, pa.Table], pa.Table],
        schema: pa.Schema,
        responses_df: DataFrame,
    ) -> DataFrame:
        """Apply ``map_fn`` to each shard's rows, cogrouped with its rows from ``responses_df``."""
        cogrouped = self._groups.cogroup(responses_df.groupBy("asker"))
        return cogrouped.applyInArrow(
            lambda rows, responses: map_fn(rows, responses), from_arrow_schema(schema)
        )
