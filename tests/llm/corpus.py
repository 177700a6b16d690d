"""Synthetic text for the corpus tests. None of it is real prose."""

import random
import re
from collections import Counter

import pyarrow as pa

SYLLABLES = "ba de fi go ku la me ni po ru sa te vi wo zu än é ñi".split()

# Column names the operators use internally, to verify that name collisions are handled safely.
CONFLICTING_COLUMNS = (
    "score",
    "predicted",
    "key",
    "label",
    "text_key",
    "row",
    "shard",
    "tokens",
    "seed",
    "at",
    "count",
    "spans",
    "matches",
    "training",
    "ids",
    "start",
    "offset",
    "kept",
    "n_words",
    "tile",
    "host",
    "path",
    "verdict",
    "a.b",
    "row_key",
    "lot",
    "copies",
)


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_words(seed, num_words):
    rng = random.Random(seed)
    return [
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    ]


def generate_prose(seed, num_words=120):
    """Generate synthetic text with ten words per sentence and three sentences per line."""
    words = generate_words(seed, num_words)
    sentences = [
        " ".join(words[i : i + 10]).capitalize() + "." for i in range(0, num_words, 10)
    ]
    return "\n".join(
        " ".join(sentences[i : i + 3]) for i in range(0, len(sentences), 3)
    )


def generate_corrupted_text(seed, num_words=120):
    """Generate text corrupted in one of four ways, selected by ``seed``."""
    words = split_words(generate_prose(seed, num_words))
    corrupted_variants = [
        [word + "#$%&"[len(word) % 4] * 3 for word in words],
        [word.upper() + "!!" for word in words],
        [word + " |" for word in words],
        [word for word in words[: num_words // 12] for _ in range(12)],
    ]
    return " ".join(corrupted_variants[seed % 4])


# Null and empty texts, unusual whitespace and characters, very long texts and words, a duplicate
# row, an ID with two different texts, and null IDs.
EDGE_CASE_ROWS = [
    (9001, None),
    (9002, ""),
    (9003, " \t\r\n\x0b\x0c "),
    (9004, "one"),
    (9005, "İI ǅ 𝒳𝒴 a b c  d  e\x85 \x00 \x1c ﻿ 日本語。"),
    (9006, generate_prose(9006, 30_000)),
    (9007, "x" * 50_000 + "é"),
    (9008, generate_prose(9008)),
    (9008, generate_prose(9008)),
    (9009, generate_prose(9009)),
    (9009, generate_prose(9010)),
    (None, generate_prose(9011)),
    (None, None),
    (-(2**63), generate_prose(9012)),
]


def make_corpus_df(spark, rows, column_names=("doc_id", "text")):
    """Build a DataFrame from (id, text) rows, adding ``CONFLICTING_COLUMNS`` with dummy values."""
    ids, texts = zip(*rows) if rows else ((), ())
    columns = {
        column_names[0]: pa.array(ids, pa.int64()),
        column_names[1]: pa.array(texts, pa.string()),
    }
    dummy_values = pa.array(
        [None if i % 2 else "x" for i in range(len(rows))], pa.string()
    )
    return spark.createDataFrame(
        pa.table(columns | dict.fromkeys(CONFLICTING_COLUMNS, dummy_values))
    )


def collect_multiset(df, *columns):
    """Collect the DataFrame's rows as a multiset of tuples."""
    return Counter(map(tuple, df.select(*columns or ["*"]).collect()))
