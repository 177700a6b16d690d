import os
import zlib
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from epiledger.llm import packing, queries
from epiledger.llm.token_ids import Encoder
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    collect_multiset,
    make_corpus_df,
    generate_prose,
)

FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\n\n",
    "\r\n",
    "\t",
    " ",
    " ",
    "\x85",
    "\x1c",
    "　",
    "word",
    "'s",
    "'",
    "ll",
    "12",
    "é",
    "日本",
    "🙂",
    ".",
    "<|endoftext|>",
    "<",
    "€",
]


@pytest.fixture(scope="module")
def tokenizer(tokenizer_file):
    return Tokenizer.from_file(tokenizer_file)


@pytest.fixture(scope="module")
def encoder(tokenizer_file):
    return Encoder(Path(tokenizer_file).read_text())


def encode_texts(encoder, texts):
    batches = encoder.encode(pa.array(texts, pa.string()))
    return [
        ids[a:b].tolist()
        for ids, offsets in batches
        for a, b in zip(offsets, offsets[1:])
    ]


def reference_token_ids(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def reference_chunks(tokenizer, rows, seq_len):
    for doc_id, text in rows:
        ids = np.array([*reference_token_ids(tokenizer, text), 1], "<u4")
        for start in range(0, len(ids), seq_len):
            chunk = ids[start : start + seq_len]
            yield doc_id, start, len(chunk), len(ids), chunk.tobytes()


def assert_contiguous(chunks, seq_len):
    for _, group in chunks.sort_values("offset").groupby("sequence_id"):
        assert (
            list(group.offset) == [0, *group.length.cumsum()[:-1]]
            and group.length.sum() <= seq_len
        )


@settings(deadline=None, max_examples=400)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS), max_size=14).map("".join), max_size=5)
)
def test_per_word_encoding_matches_tokenizer(encoder, tokenizer, texts):
    assert encode_texts(encoder, texts) == [
        reference_token_ids(tokenizer, text) for text in texts
    ]


def test_other_tokenizers_fall_back_to_full_text_encoding():
    tokenizer_json = Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json").read_text()
    texts = [generate_prose(1), "", "Two  WORDS"]
    expected = [
        reference_token_ids(Tokenizer.from_str(tokenizer_json), text) for text in texts
    ]
    assert encode_texts(Encoder(tokenizer_json), texts) == expected


@given(st.lists(st.integers(1, 20), max_size=60))
def test_each_chunk_is_placed_in_best_fit_window(lengths):
    windows, free_space = packing.OpenWindows(20), {}
    for length in sorted(lengths, reverse=True):
        best_fit = min(
            (space for space in free_space.values() if space >= length), default=20
        )
        window_id, offset = windows.place(length)
        assert free_space.get(window_id, 20) == best_fit == 20 - offset
        free_space[window_id] = best_fit - length


def test_sample_is_packed_losslessly_with_high_utilisation(
    spark, sample_folder, sample_rows, tokenizer
):
    chunks = queries.packed_pieces(spark, sample_folder).toPandas()
    actual = chunks[["doc_id", "start", "length", "doc_tokens", "ids_crc32"]]
    reference = reference_chunks(tokenizer, sample_rows, 2048)
    expected = ((*rest, zlib.crc32(ids)) for *rest, ids in reference)
    assert sorted(actual.itertuples(index=False, name=None)) == sorted(expected)
    assert_contiguous(chunks, 2048)
    assert chunks.length.sum() / (2048 * chunks.sequence_id.nunique()) > 0.99


def test_edge_case_rows_round_trip_through_padded_sequences(
    spark, tokenizer_file, tokenizer
):
    packed_df = packing.pack(
        make_corpus_df(spark, EDGE_CASE_ROWS), tokenizer_file, 1, window=100
    )
    chunks = packed_df.toPandas()
    assert_contiguous(chunks, 100)
    sequences_df = packing.assemble_sequences(packed_df, 7, 100)
    sequences = {row.sequence_id: row for row in sequences_df.collect()}
    recovered_chunks = Counter(
        (
            *row[:4],
            bytes(sequences[row.sequence_id].ids[4 * row.offset :][: 4 * row.length]),
        )
        for row in packed_df.collect()
    )
    assert recovered_chunks == Counter(reference_chunks(tokenizer, EDGE_CASE_ROWS, 100))
    for row in sequences.values():
        padding = 0 if row.n_tokens.bit_count() == 1 else 100 - row.n_tokens
        assert np.frombuffer(row.ids, "<u4")[row.n_tokens :].tolist() == [7] * padding


def test_tie_breaking_is_independent_of_partitioning(spark, tokenizer_file):
    docs = make_corpus_df(spark, [(n % 90, f"word {n % 7}") for n in range(300)])
    chunks_df = packing.tokenise_and_split(docs, tokenizer_file, 1, 16)
    first, second = (
        packing.assign_to_sequences(chunks_df.repartition(n), 11, 16) for n in (1, 5)
    )
    assert collect_multiset(first) == collect_multiset(second)
    assert_contiguous(first.toPandas(), 16)


def test_empty_corpus_produces_no_chunks(spark, tokenizer_file):
    assert packing.pack(make_corpus_df(spark, []), tokenizer_file, 1).collect() == []


def test_duplicate_rows_are_distributed_across_packing_groups(spark, tokenizer_file):
    docs = make_corpus_df(spark, [(None, "the same words")] * 600)
    chunks_df = packing.tokenise_and_split(docs, tokenizer_file, 1, 16, lot_bytes=500)
    packed = packing.assign_to_sequences(
        chunks_df, 6, 16, spread_by="row_key"
    ).toPandas()
    assert len(packed) == 600 and (packed.sequence_id % 6).value_counts().max() < 200
    assert_contiguous(packed, 16)
