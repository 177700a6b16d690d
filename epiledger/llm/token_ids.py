"""Encode batches of text as token ids within a task, using a ``tokenizers`` file."""

import json
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from epiledger.llm.words import lengths_to_offsets, iter_slices

ID_DTYPE = np.dtype("<u4")

# Each task caches the token ids of the first words it sees, which include the frequent ones.
_MAX_CACHE_BYTES = 8 << 20
_SLICE_BYTES = 2 << 20
_WORDS_PER_CALL = 64


def to_binary_array(data: bytes | np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Return a zero-copy binary array of the bytes between consecutive offsets."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


class Encoder:
    """Produces exactly the same ids as the tokenizer, without adding special tokens.

    A byte-level BPE never merges across the whitespace that precedes a word. Texts are therefore
    split there and only uncached words are encoded, which is several times faster than encoding
    full texts. Other tokenizers fall back to encoding full texts.
    """

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        config = json.loads(tokenizer_json)
        self._by_word = _preserves_word_boundaries(config)
        self._words = self._ids = pa.array([], pa.large_binary())

        # In a byte-level vocabulary, each character represents one byte.
        token_lengths = {
            token_id: len(token)
            for token, token_id in self._tokenizer.get_vocab().items()
        }
        added_tokens = {
            token["id"]: token["content"].encode() for token in config["added_tokens"]
        }
        token_lengths |= {
            token_id: len(content) for token_id, content in added_tokens.items()
        }
        self._token_bytes = np.zeros(max(token_lengths) + 1, np.int64)
        self._token_bytes[list(token_lengths)] = list(token_lengths.values())

        # A word can't start with a byte that may also start whitespace or an added token.
        self._opens_word = np.arange(256) > ord(" ")
        self._opens_word[
            [0xC2, 0xE1, 0xE2, 0xE3, *(content[0] for content in added_tokens.values())]
        ] = False

    def encode(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield concatenated token ids and per-text offsets for consecutive batches of texts."""
        if not self._by_word:
            yield from map(self._encode_whole, iter_slices(texts))
            return
        for batch in iter_slices(texts, _SLICE_BYTES):
            words, word_offsets = self._cut_into_words(batch)
            dict_encoded = words.dictionary_encode()
            ids = self._look_up(dict_encoded.dictionary).take(dict_encoded.indices)
            token_offsets = (
                lengths_to_offsets(pc.binary_length(ids).to_numpy())[word_offsets]
                // ID_DTYPE.itemsize
            )
            yield np.frombuffer(
                ids.buffers()[2] or b"", ID_DTYPE, token_offsets[-1]
            ), token_offsets
            # Arrow's memory pool would otherwise retain every stale copy of the word cache.
            pa.default_memory_pool().release_unused()

    def _look_up(self, words: pa.Array) -> pa.Array:
        """Return the token ids of distinct words as bytes, caching new words up to the size limit."""
        # Probe the cached words against the input, the smaller side, to keep the hash table small.
        input_indices = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        cache_indices = np.full(len(words), -1)
        cache_indices[input_indices[input_indices >= 0]] = np.flatnonzero(
            input_indices >= 0
        )
        new_words = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(len(new_words))
        ids = pa.concat_arrays([self._ids, self._encode_words(new_words)])
        if ids.nbytes <= _MAX_CACHE_BYTES:
            self._words, self._ids = pa.concat_arrays([self._words, new_words]), ids
        return ids.take(cache_indices)

    def _encode_whole(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode one text per call, which keeps the tokenizer on the task's own thread."""
        encode = self._tokenizer.encode_batch_fast
        ids = [
            encode([text], add_special_tokens=False)[0].ids
            for text in texts.to_pylist()
        ]
        return np.fromiter(chain.from_iterable(ids), ID_DTYPE), lengths_to_offsets(
            [len(seq) for seq in ids]
        )

    def _word_starts(self, data: bytes) -> np.ndarray:
        """Flag spaces and newlines right before a word, with one entry per byte plus one for the end."""
        byte_values = np.frombuffer(data + b"  ", np.uint8)
        return ((byte_values == ord(" ")) | (byte_values == ord("\n")))[
            :-1
        ] & self._opens_word.take(byte_values[1:])

    def _cut_into_words(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        data = b"".join(texts.cast(pa.large_binary()).to_pylist())
        text_offsets = lengths_to_offsets(pc.binary_length(texts).to_numpy())
        is_boundary = self._word_starts(data)
        is_boundary[text_offsets - 1] = False
        is_boundary[text_offsets] = True
        split_offsets = np.flatnonzero(is_boundary)
        return to_binary_array(data, split_offsets), np.searchsorted(
            split_offsets, text_offsets
        )

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Return each word's token ids as bytes, by encoding joined words and splitting by byte length."""
        lengths = pc.binary_length(words).to_numpy()
        offsets = lengths_to_offsets(lengths)
        data = words.buffers()[2].to_pybytes()[: offsets[-1]] if len(words) else b""
        joins_previous = self._word_starts(data)[offsets[:-1]] & (lengths > 1)
        joins_previous[::_WORDS_PER_CALL] = False
        chunks = to_binary_array(
            data, np.append(offsets[:-1][~joins_previous], offsets[-1])
        )
        ids = np.concatenate(
            [self._encode_whole(batch)[0] for batch in iter_slices(chunks)]
        )
        token_offsets = np.searchsorted(
            lengths_to_offsets(self._token_bytes[ids]), offsets
        )
        return to_binary_array(ids, token_offsets * ID_DTYPE.itemsize)


def _preserves_word_boundaries(config: dict) -> bool:
    pre_tokenizer = config["pre_tokenizer"] or {}
    added_tokens = config["added_tokens"]
    return (
        config["normalizer"] is None
        and config["model"]["type"] == "BPE"
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not config["model"].get("continuing_subword_prefix")
        and not config["model"].get("end_of_word_suffix")
        and not any(token["lstrip"] or token["rstrip"] for token in added_tokens)
        and all(
            token["content"].split() == [token["content"]] for token in added_tokens
        )
    )
