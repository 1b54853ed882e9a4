"""README text cleaning and tokenizing.

The cleaner keeps ASCII letters and digits only, drops digit runs, removes
isolated single letters and stop words, and lower-cases; word order and repeats
are kept. Everything is a chain of built-in regex and array expressions.
"""

from __future__ import annotations

from functools import lru_cache

from pyspark.sql import Column
from pyspark.sql import functions as F

# Words dropped by the line tokenizer of the text-mining job.
COMMON_WORDS = ["a", "the", "an", "have", "had", "and", "you", "it", "or", "at"]

# Passes of single-letter removal. Each pass consumes the space after a removed
# letter, so it halves a run of single letters; five passes clear runs of up
# to 31 letters.
SINGLE_LETTER_PASSES = 5


@lru_cache(maxsize=4)
def default_stop_words(language: str = "english") -> tuple[str, ...]:
    """Spark's built-in stop-word list for ``language`` (181 English words)."""
    from pyspark.ml.feature import StopWordsRemover

    return tuple(StopWordsRemover.loadDefaultStopWords(language))


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_readme(text: Column | str, stop_words: list[str] | tuple[str, ...] | None = None) -> Column:
    """Clean decoded README text into space-separated lower-case words.

    1. Every run of characters other than ASCII letters and digits becomes a
       space, then every run of digits does. The two steps are done as one
       replacement of non-letter runs: runs of spaces are equivalent to a
       single space in every later step.
    2. Five passes replace ``spaces, one letter, spaces`` by one space, left to
       right without overlap (a letter at the very start or end survives).
    3. Lower-case, split on runs of spaces, drop empty pieces and stop words,
       join with single spaces.

    Null stays null.
    """
    stops = list(default_stop_words() if stop_words is None else stop_words)
    s = F.regexp_replace(_col(text), r"[^A-Za-z]+", " ")
    for _ in range(SINGLE_LETTER_PASSES):
        s = F.regexp_replace(s, r" +[A-Za-z] +", " ")
    words = F.split(F.lower(s), " +")
    kept = F.filter(words, lambda w: ~w.isin("", *stops))
    return F.array_join(kept, " ")


def clean_readme_joined(text: Column | str, stop_words: list[str] | tuple[str, ...] | None = None) -> Column:
    """Training-side cleaner: line feeds are deleted first, so words fuse across
    lines, and the text is padded with a space at both ends, so edge letters go too."""
    padded = F.concat(F.lit(" "), F.replace(_col(text), F.lit("\n"), F.lit("")), F.lit(" "))
    return clean_readme(padded, stop_words)


def drop_trailing_empty(arr: Column) -> Column:
    """Array without its trailing empty strings (leading and inner ones kept)."""
    first_filled_from_end = F.array_position(F.transform(F.reverse(arr), lambda x: x != ""), True)
    keep = F.when(first_filled_from_end == 0, F.lit(0)).otherwise(F.size(arr) - first_filled_from_end + 1)
    return F.slice(arr, 1, keep)


def split_lines(text: Column | str) -> Column:
    """Lines of a text split at LF, CR or CRLF; a final terminator adds no empty line."""
    parts = F.split(_col(text), r"\r\n|\r|\n", -1)
    return F.when(F.element_at(parts, -1) == "", F.slice(parts, 1, F.size(parts) - 1)).otherwise(parts)


def split_single_spaces(line: Column | str) -> Column:
    """Pieces of a line at every single space, trailing empty pieces dropped."""
    return drop_trailing_empty(F.split(_col(line), " ", -1))


def tokenize_without_common(line: Column | str, common: list[str] | None = None) -> Column:
    """Lower-case words split at single spaces, without ``COMMON_WORDS``.

    Inner empty strings (double spaces) stay; punctuation stays attached.
    """
    drop = list(COMMON_WORDS if common is None else common)
    return F.filter(split_single_spaces(F.lower(_col(line))), lambda w: ~w.isin(drop))


def whitespace_tokens(text: Column | str) -> Column:
    """Maximal runs of non-whitespace characters (Unicode whitespace separates)."""
    return F.filter(F.split(_col(text), r"(?U)\s+", -1), lambda t: t != "")
