from collections import Counter

import pyarrow as pa
import pytest

from epiledger.llm.expressions import select_id_and_text
from epiledger.llm.row_keys import with_row_keys
from epiledger.llm.shards import ShardLayout, Shards
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    collect_multiset,
    make_corpus_df,
    generate_prose,
)

DUPLICATE_ROWS = (
    [(7, generate_prose(7, 20))] * 400
    + [(None, None)] * 700
    + [(8, generate_prose(8, 900))] * 3
)


@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"])
def test_duplicate_rows_are_preserved_with_bounded_bytes_per_key(
    spark, settings, broadcast_limit
):
    rows = [*DUPLICATE_ROWS, *EDGE_CASE_ROWS]
    with settings({"spark.sql.autoBroadcastJoinThreshold": broadcast_limit}):
        keyed_df, total_bytes = with_row_keys(
            select_id_and_text(make_corpus_df(spark, rows)), lot_bytes=2_000
        )
        row_counts = collect_multiset(keyed_df)
    assert Counter(row[:2] for row in row_counts.elements()) == Counter(
        (n, t or "") for n, t in rows
    )
    assert all(
        (count - 1) * (len(text) + 64) <= 2_000
        for (_, text, _), count in row_counts.items()
    )
    assert total_bytes == sum(len((text or "").encode()) + 64 for _, text in rows)


def test_keys_are_independent_of_partitioning(spark):
    docs = select_id_and_text(make_corpus_df(spark, DUPLICATE_ROWS))
    first, second = (with_row_keys(docs.repartition(n), 2_000).rows for n in (1, 5))
    assert collect_multiset(first) == collect_multiset(second)


def test_heavily_duplicated_row_does_not_skew_shards(spark):
    rows = [(n, generate_prose(n, 20)) for n in range(1_000)] + [
        (None, generate_prose(0, 20))
    ] * 500
    shards = Shards(
        select_id_and_text(make_corpus_df(spark, rows)), ShardLayout(shard_bytes=10_000)
    )
    shard_sizes = shards.map(
        lambda shard, _: pa.table({"rows": [len(shard)]}),
        pa.schema({"rows": pa.int64()}),
        spark.createDataFrame([], "asker int"),
    ).collect()
    assert sum(size for (size,) in shard_sizes) == 1_500 and max(shard_sizes)[0] < 150
