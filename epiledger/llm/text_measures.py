"""Counts that describe the form of a whole text, from built-in functions and without a shuffle."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    col,
    concat_ws,
    get,
    greatest,
    inline,
    least,
    length,
    lit,
    pmod,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    right,
    rtrim,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from epiledger.llm.expressions import WORD_PATTERN, select_id_and_text, let

REPEAT_WINDOW = 8

_SPACE = r"\x20\x09-\x0D"
_SYMBOL_PATTERN = r"[#*$%&|<>]"
# A word as prose writes it: letters, at most the first a capital, in ordinary punctuation.
_PLAIN_WORD_PATTERN = (
    r"""["'(“«¿¡]?\p{L}[\p{Ll}\p{Lo}\p{M}'’-]*+["')”»]?[.,;:!?]?["')”»]?"""
)
_SENTENCE_END_PATTERN = (
    rf"""(?:[\p{{L}}\p{{N}}"')”»][.?!]|[。？！])["')”»]?[{_SPACE}]*$"""
)
_LINE_END_CHARS = 8
# Enough for the place of any word in an array, which holds at most 2 GB.
_POSITION_BITS = 28


def _adjacent_duplicates(ordered: Column, key: Callable[[Column], Column]) -> Column:
    """The entries of a sorted array whose key a neighbour has too."""

    def has_twin(entry: Column, place: Column) -> Column:
        before = key(get(ordered, place - 1))
        after = key(get(ordered, place + 1))
        return key(entry).eqNullSafe(before) | key(entry).eqNullSafe(after)

    return F.filter(ordered, has_twin)


def _ngram_hashes(words: Column, width: int) -> Column:
    """The hash of each run of ``width`` words, made from the hashes of two shorter runs."""
    if width == 1:
        return transform(words, lambda word: xxhash64(word))
    step = width // 2

    def paired(shorter: Column) -> Column:
        count = greatest(size(shorter) - step, lit(0))
        halves = F.slice(shorter, 1, count), F.slice(shorter, step + 1, count)
        return zip_with(*halves, lambda first, second: xxhash64(first, second))

    return let(_ngram_hashes(words, width - step), paired)


def _candidate_duplicate_positions(hashes: Column) -> Column:
    """The place of every hash that occurs twice, and perhaps of a few others."""
    tagged = transform(hashes, lambda own, at: shiftleft(own, _POSITION_BITS) + at)
    high_bits = partial(shiftright, numBits=_POSITION_BITS)
    twins = let(
        sort_array(tagged), lambda ordered: _adjacent_duplicates(ordered, high_bits)
    )
    places = transform(
        twins, lambda entry: pmod(entry, 1 << _POSITION_BITS).cast("int")
    )
    return when(size(array_distinct(hashes)) < size(hashes), places).otherwise(array())


def count_repeated_words(words: Column, width: int = REPEAT_WINDOW) -> Column:
    """How many words lie in a run of ``width`` that the text has twice or more.

    Only runs with equal hashes are spelt out and compared. ``words`` is read once for each of
    those, so it must be a lambda's variable, as from ``let``.
    """

    def spelt(at: Column) -> Column:
        run = concat_ws(" ", F.slice(words, at + 1, width))
        return struct(run.alias("run"), at.alias("at"))

    def covered_by(at: Column) -> Column:
        newly = transform(
            at, lambda start, i: least(start - get(at, i - 1), lit(width))
        )
        return aggregate(newly, lit(0), lambda total, more: total + more)

    suspects = transform(
        let(_ngram_hashes(words, width), _candidate_duplicate_positions), spelt
    )
    repeated = let(
        sort_array(suspects),
        lambda ordered: _adjacent_duplicates(ordered, lambda own: own.run),
    )
    return let(sort_array(repeated.getField("at")), covered_by)


def _count_matching(values: Column, condition) -> Column:
    return size(F.filter(values, condition))


def _word_measures(words: Column) -> Column:
    spaced = concat_ws(" ", lit(""), words, lit(""))
    unusual = regexp_count(spaced, lit(f" (?!{_PLAIN_WORD_PATTERN} )[^ ]"))
    return struct(
        size(words).alias("n_words"),
        length(concat_ws("", words)).alias("word_chars"),
        count_repeated_words(words).alias("n_repeat_words"),
        (size(words) - unusual).alias("n_plain_words"),
        _count_matching(words, lambda word, i: word == get(words, i - 1)).alias(
            "n_stuttered_words"
        ),
    )


def _line_measures(lines: Column) -> Column:
    ends = transform(lines, lambda line: right(rtrim(line), lit(_LINE_END_CHARS)))
    return struct(
        size(lines).alias("n_lines"),
        (size(lines) - size(array_distinct(lines))).alias("n_dup_lines"),
        _count_matching(ends, lambda end: end.rlike(_SENTENCE_END_PATTERN)).alias(
            "n_sentence_lines"
        ),
    )


def _char_measures(marked: Column) -> Column:
    """``marked`` is what is left of a text without its spaces and ordinary small letters."""

    def count(characters: str) -> Column:
        return length(marked) - length(regexp_replace(marked, f"{characters}+", ""))

    return struct(
        count(_SYMBOL_PATTERN).alias("n_symbols"),
        count(r"\p{Lu}").alias("n_capitals"),
        count(r"\P{L}").alias("n_non_letters"),
    )


def compute_text_measures(docs: DataFrame) -> DataFrame:
    """One row per input row: ``doc_id`` and counts, all zero for a null or empty text.

    Words are parted by ASCII white space and characters are code points.

    - ``n_words``, ``word_chars``: the words, and the characters in them.
    - ``n_repeat_words``: words in a run of eight that occurs twice or more, its first time too.
    - ``n_plain_words``: words of letters, in small letters after the first, and usual punctuation.
    - ``n_stuttered_words``: words equal to the one before.
    - ``n_lines``, ``n_dup_lines``, ``n_sentence_lines``: lines with a word, those of them that
      equal an earlier line, and those that end as a sentence does.
    - ``n_symbols``, ``n_capitals``, ``n_non_letters``: characters of ``#*$%&|<>``, capital letters,
      and characters of words that aren't letters.
    """
    words = regexp_extract_all("text", lit(WORD_PATTERN), 0)
    lines = F.filter(split("text", "\n"), lambda line: line.rlike(f"[^{_SPACE}]"))
    marked = regexp_replace("text", rf"[a-z{_SPACE}\p{{Ll}}\p{{Lo}}\p{{M}}]+", "")
    measures = struct(
        let(words, _word_measures).alias("words"),
        let(lines, _line_measures).alias("lines"),
        let(marked, _char_measures).alias("chars"),
    )
    # Going through a generator keeps each group from being computed again for each of its fields.
    groups = select_id_and_text(docs).select("doc_id", inline(array(measures)))
    counts = groups.select("doc_id", "words.*", "lines.*", "chars.*")
    return counts.select(*(col(name).cast("long") for name in counts.columns))
