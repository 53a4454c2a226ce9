"""Text statistics, defined as SQL expressions over a text column and its array of words."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from itertools import groupby

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    concat_ws,
    get,
    least,
    lit,
    regexp_count,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from tillflow.llm.frames import WORD_PATTERN

PHRASE_WORDS = 8
LETTER = r"[\p{L}\p{M}]"

# Common English insults.
INSULTS = """
    asshole bastard bitch clown cretin disgusting dumb dumbass idiot idiots imbecile jerk loser losers moron
    morons pathetic scum scumbag stupid trash worthless
""".split()


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once and only if this expression is reached."""
    return transform(array(value), body)[0]


def _lines(text: Column) -> Column:
    return F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))


def _count_duplicate_lines(text: Column) -> Column:
    return _let(_lines(text), lambda lines: size(lines) - size(array_distinct(lines)))


def phrase_hashes(words: Column, length: int) -> Column:
    """Return a 64-bit hash of each n-gram of ``length`` words, built from the hashes of its two halves."""
    if length == 1:
        return words
    half_length = (length + 1) // 2
    shift = length // 2

    def combine_halves(hashes: Column) -> Column:
        count = size(hashes) - shift
        return zip_with(
            F.slice(hashes, 1, count),
            F.slice(hashes, shift + 1, count),
            lambda a, b: xxhash64(a, b),
        )

    return _let(phrase_hashes(words, half_length), combine_halves)


def _count_repeated_phrase_words(words: Column) -> Column:
    """Count the words covered by repeated n-grams, skipping the sort for texts that have none."""

    def count_covered(ngrams: Column) -> Column:
        has_duplicates = size(array_distinct(ngrams)) < size(ngrams)
        return when(
            has_duplicates, _let(_duplicate_positions(ngrams), _count_covered_words)
        ).otherwise(0)

    return when(
        size(words) > PHRASE_WORDS,
        _let(phrase_hashes(words, PHRASE_WORDS), count_covered),
    ).otherwise(0)


def _duplicate_positions(values: Column) -> Column:
    """Return the positions of values that occur more than once, in ascending order."""

    def find_adjacent_duplicates(sorted_items: Column) -> Column:
        def equals_neighbour(item: Column, idx: Column) -> Column:
            return item["value"].isin(
                get(sorted_items, idx - 1)["value"], get(sorted_items, idx + 1)["value"]
            )

        return F.filter(sorted_items, equals_neighbour)["position"]

    indexed_items = transform(
        values, lambda value, idx: struct(value.alias("value"), idx.alias("position"))
    )
    return sort_array(_let(sort_array(indexed_items), find_adjacent_duplicates))


def _count_covered_words(starts: Column) -> Column:
    """Count the words covered by the n-grams at the sorted positions ``starts``, counting overlaps once."""
    word_counts = transform(
        starts,
        lambda start, idx: least(get(starts, idx + 1) - start, lit(PHRASE_WORDS)),
    )
    return aggregate(word_counts, lit(0), lambda total, count: total + count)


def _make_match_counter(pattern: str) -> Callable[[Column, Column], Column]:
    return lambda text, words: regexp_count(text, lit(pattern))


def build_word_pattern(words: Iterable[str]) -> str:
    """Build a case-insensitive whole-word regex. A lookahead on the leading letters rejects most positions early."""
    terms = sorted({word.lower() for word in words if word})
    prefix_pattern = "".join(
        map(_case_insensitive_char_class, zip(*terms, strict=False))
    )
    return (
        f"(?={prefix_pattern})(?<!{LETTER}){_build_trie_pattern(terms)}(?!{LETTER})"
        if terms
        else "(?!)"
    )


def _case_insensitive_char_class(letters: Iterable[str]) -> str:
    chars = {
        char
        for letter in letters
        for char in (letter, letter.upper())
        if len(char) == 1
    }
    return (
        "["
        + "".join(
            char if char.isalpha() else rf"\x{{{ord(char):x}}}"
            for char in sorted(chars)
        )
        + "]"
    )


def _build_trie_pattern(words: Sequence[str]) -> str:
    """Build a regex from sorted words, factoring out common prefixes so that long lists stay cheap to match."""
    branches = [
        first_char
        and _case_insensitive_char_class(first_char)
        + _build_trie_pattern([word[1:] for word in group])
        for first_char, group in groupby(words, lambda word: word[:1])
    ]
    return branches[0] if len(branches) == 1 else f"(?:{'|'.join(branches)})"


MEASURES: dict[str, Callable[[Column, Column], Column]] = {
    "n_words": lambda text, words: size(words),
    # Total length of all words, in code points.
    "word_chars": lambda text, words: F.length(concat_ws("", words)),
    "n_symbols": _make_match_counter("[#*$%&|<>]"),
    "n_capitals": _make_match_counter(r"\p{Lu}"),
    # Characters in words that are neither letters nor combining marks.
    "n_non_letters": _make_match_counter(r"[^\p{L}\p{M}\x20\x09-\x0D]"),
    "n_insults": _make_match_counter(build_word_pattern(INSULTS)),
    # Non-blank lines, and how many of them duplicate an earlier line.
    "n_lines": lambda text, words: size(_lines(text)),
    "n_dup_lines": lambda text, words: _count_duplicate_lines(text),
    # Words covered by a repeated n-gram of PHRASE_WORDS words, including its first occurrence.
    "n_repeat_words": lambda text, words: _count_repeated_phrase_words(words),
}
