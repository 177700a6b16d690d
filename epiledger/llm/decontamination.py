"""Detect benchmark contamination in training documents with spaced seeds (Ma, Tromp and Li, 2002).

A document overlaps a benchmark item if a 13-token window of each differs in at most two positions.
Tokens are lowercased runs of letters and digits, so matching ignores case, punctuation and line
breaks. A seed hashes only the tokens at the 1 positions of a mask. The masks are chosen so that any
two substitutions leave at least one seed in the window intact, so there are no false negatives.
Documents and items are joined on their seeds, then the tokens around each hit are compared.

Only built-in expressions are used, and only documents with a hit are tokenised a second time.
"""

from dataclasses import dataclass
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    bit_or,
    broadcast,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    expr,
    get,
    inline,
    least,
    lit,
    lower,
    pmod,
    regexp_extract_all,
    size,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from epiledger.functions.evaluation import prevent_filter_pushdown
from epiledger.llm.expressions import (
    select_id_and_text,
    indexes,
    let,
    text_key,
    text_or_empty,
)
from epiledger.operators.joins import broadcast_if_small, is_small, join_lookup
from epiledger.sources.scratch import materialize

# Size of the Bloom filter in 64-bit words. Used when benchmark seeds are too large to broadcast.
BLOOM_FILTER_WORDS = 1 << 20


@dataclass(frozen=True)
class OverlapConfig:
    """Overlap thresholds and spaced seed masks.

    An item shorter than ``window`` must match exactly and in full. Items with fewer than
    ``shortest_item`` tokens are too short to indicate leakage and are ignored.
    """

    window: int = 13
    substitutions: int = 2
    masks: tuple[str, ...] = ("1111101", "1011000111")
    shortest_item: int = 7

    def __post_init__(self):
        if min(map(len, self.masks)) > self.shortest_item:
            raise ValueError("No mask fits into the shortest item.")
        placements = [
            {start + offset for offset in _mask_offsets(mask)}
            for mask in self.masks
            for start in range(self.window - len(mask) + 1)
        ]
        for mismatches in combinations(range(self.window), self.substitutions):
            if not any(placement.isdisjoint(mismatches) for placement in placements):
                raise ValueError(
                    f"The masks miss overlaps with substitutions at {mismatches}."
                )

    @property
    def reach(self) -> int:
        """Maximum offset of a seed from the start of a window that contains it."""
        return self.window - min(map(len, self.masks))


def _mask_offsets(mask: str) -> list[int]:
    return [offset for offset, bit in enumerate(mask) if bit == "1"]


def _tokenise(df: DataFrame) -> DataFrame:
    tokens = regexp_extract_all(lower(text_or_empty()), lit(r"[\p{L}\p{M}\p{N}]+"), 0)
    return prevent_filter_pushdown(
        df.withColumn("tokens", tokens).drop("text"), "tokens"
    )


def _seeds_at(config: OverlapConfig, tokens: Column, position: Column) -> Column:
    """Return one seed per mask at ``position``, or null where the mask runs past the last token."""

    def hash_seed(mask_index: int, mask: str) -> Column:
        selected = [get(tokens, position + offset) for offset in _mask_offsets(mask)]
        return when(
            position + len(mask) <= size(tokens), xxhash64(lit(mask_index), *selected)
        )

    return array(
        *(hash_seed(mask_index, mask) for mask_index, mask in enumerate(config.masks))
    )


def _explode_seeds(
    df: DataFrame, positions: Column, config: OverlapConfig
) -> DataFrame:
    """Explode to one row per position and mask that fits there, adding ``at`` and ``seed``."""
    exploded = df.withColumn("at", explode(positions))
    seeds = explode(_seeds_at(config, col("tokens"), col("at")))
    return exploded.withColumn("seed", seeds).filter(col("seed").isNotNull())


def _bloom_prefilter(probes: DataFrame, seeds: DataFrame) -> DataFrame:
    """Prefilter ``probes`` against ``seeds`` without shuffling them; a few false positives remain.

    Each seed sets three bits in one word of a Bloom filter, which stays small for any benchmark.
    """
    word_index = pmod("seed", lit(BLOOM_FILTER_WORDS)).alias("word")
    bitmask = expr(
        " | ".join(f"(1L << int((seed >> {shift}) & 63))" for shift in (40, 46, 52))
    )
    bloom_filter = seeds.groupBy(word_index).agg(bit_or(bitmask).alias("bits"))
    joined = probes.select("*", word_index).join(broadcast(bloom_filter), "word")
    return joined.filter(bitmask.bitwiseAND(col("bits")) == bitmask).select(
        *probes.columns
    )


def _context_tokens(config: OverlapConfig) -> Column:
    """Return the tokens of all windows that can contain the seed at ``at``, padded with nulls."""
    offsets = range(-config.reach, config.window)
    return array(*(get("tokens", col("at") + offset) for offset in offsets))


def _verified_windows(config: OverlapConfig) -> Column:
    """Return the ``start``, ``end`` and ``substitutions`` of each matching window around a hit."""
    length = least("item_tokens", lit(config.window))
    max_substitutions = when(
        col("item_tokens") >= config.window, config.substitutions
    ).otherwise(0)

    def mismatch_cost(doc_token: Column, item_token: Column) -> Column:
        return coalesce((doc_token != item_token).cast("int"), lit(config.window))

    def find_matching_windows(costs: Column) -> Column:
        def score_window(shift: Column) -> Column:
            mismatches = aggregate(
                F.slice(costs, shift + 1, length), lit(0), lambda acc, x: acc + x
            )
            start = col("at") - config.reach + shift
            return struct(
                start.alias("start"),
                (start + length).alias("end"),
                mismatches.alias("substitutions"),
            )

        candidates = transform(lit(list(range(config.reach + 1))), score_window)
        return F.filter(
            candidates, lambda window: window.substitutions <= max_substitutions
        )

    return let(zip_with("around", "item_around", mismatch_cost), find_matching_windows)


def _find_text_overlaps(
    docs: DataFrame, benchmark: DataFrame, config: OverlapConfig
) -> DataFrame:
    """Return the benchmark overlaps of each distinct text, keyed by ``text_key``."""
    all_positions = indexes(size("tokens"))
    items = _tokenise(benchmark.select("item_id", "text").distinct())
    items = items.filter(size("tokens") >= config.shortest_item)
    item_seeds = materialize(
        _explode_seeds(items, all_positions, config).select(
            "seed",
            "item_id",
            size("tokens").alias("item_tokens"),
            _context_tokens(config).alias("item_around"),
        )
    )
    distinct_seeds = materialize(item_seeds.select("seed").distinct())

    texts = select_id_and_text(docs, text_key().alias("text_key"))
    probes = _explode_seeds(_tokenise(texts), all_positions, config).drop("tokens")
    if not is_small(distinct_seeds):
        probes = materialize(_bloom_prefilter(probes, distinct_seeds))
    hits = join_lookup(probes, distinct_seeds, "seed", "inner", spread_by="doc_id")
    hits = materialize(
        hits.groupBy("text_key").agg(collect_set("at").alias("positions"))
    )

    candidates = join_lookup(texts, hits, "text_key", "inner", spread_by="doc_id")
    candidates = _tokenise(candidates.drop("doc_id").dropDuplicates(["text_key"]))
    hit_contexts = _explode_seeds(candidates, col("positions"), config).select(
        "text_key", "at", "seed", _context_tokens(config).alias("around")
    )
    return materialize(
        hit_contexts.join(broadcast_if_small(item_seeds), "seed")
        .select("text_key", "item_id", inline(_verified_windows(config)))
        .groupBy("text_key", "item_id")
        .agg(
            F.min("start").alias("start"),
            F.max("end").alias("end"),
            F.min("substitutions").alias("substitutions"),
        )
    )


def find_overlaps(
    docs: DataFrame, benchmark: DataFrame, config: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Return one row per input row and overlapping benchmark item (``item_id``, ``text``).

    ``start`` and ``end`` (exclusive) span the document's overlapping tokens, and ``substitutions``
    is the minimum over all matching windows. Duplicate benchmark rows count once.
    """
    overlaps = _find_text_overlaps(docs, benchmark, config)
    keyed_docs = select_id_and_text(docs).select("doc_id", text_key().alias("text_key"))
    return keyed_docs.join(broadcast_if_small(overlaps), "text_key").drop("text_key")


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Return ``doc_id``, ``contaminated``, ``n_items`` and ``item_id`` for each input row.

    ``item_id`` is the item with the longest overlap, with ties broken by lowest id. Null and empty
    texts are never flagged, and an empty benchmark flags nothing. Ids may be null or duplicated;
    each row is evaluated on its own text.
    """
    sort_key = struct((col("start") - col("end")).alias("shortness"), "item_id")
    by_text = _find_text_overlaps(docs, benchmark, config).groupBy("text_key")
    overlap_stats = materialize(
        by_text.agg(count("*").alias("n_items"), F.min(sort_key).alias("longest"))
    )
    keyed_docs = select_id_and_text(docs).select("doc_id", text_key().alias("text_key"))
    return join_lookup(
        keyed_docs, overlap_stats, "text_key", spread_by="doc_id"
    ).select(
        "doc_id",
        col("n_items").isNotNull().alias("contaminated"),
        coalesce("n_items", lit(0)).alias("n_items"),
        "longest.item_id",
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Drop rows that overlap any benchmark item, preserving all input columns."""
    overlap_counts = materialize(
        _find_text_overlaps(docs, benchmark, config).groupBy("text_key").count()
    )
    keyed_docs = docs.select(
        "doc_id", text_key().alias("text_key"), struct("*").alias("row")
    )
    joined = join_lookup(keyed_docs, overlap_counts, "text_key", spread_by="doc_id")
    return joined.filter(col("count").isNull()).select("row.*")
