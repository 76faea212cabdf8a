"""Document-level text statistics, computed with built-in functions only and without a shuffle."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeferry.llm.corpus import WORD_PATTERN, document_id, text_or_empty
from lakeferry.llm.expressions import bind, total

# Common function words of English, German, French and Spanish.
STOP_WORDS = """
    a and are as at be by for from have in is it not of on that the this to was with
    auf das dem den der des die ein eine für im ist mit nicht sich und von zu
    au dans de du en est et la le les pas pour que qui un une
    con del el es las lo los no para por se una y
""".split()

_REPEAT_WINDOW_WORDS = 3


def text_statistics(docs: DataFrame) -> DataFrame:
    """Compute the following counts for each ``doc_id``. All are 0 for null or empty text.

    ==================  ========================================================================
    n_words             runs of characters other than ASCII whitespace
    word_chars          code points in words
    n_symbols           characters in ``#*$%&|<>``
    n_dup_lines         non-blank lines that duplicate an earlier line
    n_repeat_words      words covered by a repeated word trigram, including its first occurrence
    n_lines             non-blank lines
    n_finished_lines    lines that end with terminal punctuation
    n_distinct_words    distinct words
    n_stop_words        words in `STOP_WORDS`
    n_odd_words         words that have no letters or end in two non-quote punctuation marks
    n_capitals          uppercase letters
    n_digits            ASCII digits
    ==================  ========================================================================
    """
    text = text_or_empty()
    all_words = F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)
    all_lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    # Extract uppercase letters, digits and symbols in a single pass over the text.
    all_marks = F.array_join(
        F.regexp_extract_all(text, F.lit(r"[\p{Lu}0-9#*$%&|<>]+"), 0), ""
    )

    def compute_counts(parts: Column) -> Column:
        words = parts["words"]
        lines = parts["lines"]
        marks = parts["marks"]
        odd_word_regex = r"^\P{L}*+\z|[!-&*-/:-@^_|~]{2}\z"
        terminal_regex = r"""[.!?。！？]["')»”]?[\x20\x09-\x0D]*+\z"""
        counts = {
            "n_words": F.size(words),
            "word_chars": F.length(F.array_join(words, "")),
            "n_symbols": _count_characters(marks, "#*$%&|<>"),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(words),
            "n_lines": F.size(lines),
            "n_finished_lines": F.size(
                F.filter(lines, lambda line: line.rlike(terminal_regex))
            ),
            "n_distinct_words": F.size(F.array_distinct(words)),
            "n_stop_words": F.size(F.filter(words, lambda word: word.isin(STOP_WORDS))),
            "n_odd_words": F.size(
                F.filter(words, lambda word: word.rlike(odd_word_regex))
            ),
            "n_capitals": _count_characters(marks, r"\p{Lu}"),
            "n_digits": _count_characters(marks, "0-9"),
        }
        return F.struct(
            *(count.cast("long").alias(name) for name, count in counts.items())
        )

    parts = F.struct(
        all_words.alias("words"), all_lines.alias("lines"), all_marks.alias("marks")
    )
    return docs.select(
        document_id(), F.inline_outer(F.transform(F.array(parts), compute_counts))
    )


def share(numerator: str, denominator: str) -> Column:
    """Return the ratio of two count columns, or 0 if both are 0."""
    return F.col(numerator) / F.greatest(F.col(denominator), F.lit(1))


def _count_characters(text: Column, char_class: str) -> Column:
    return F.length(F.regexp_replace(text, f"[^{char_class}]+", ""))


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by repeated n-grams.

    Sorting integers is much faster than sorting strings, so n-grams are first sorted by a hash
    with their position packed into the low 32 bits. Only hash matches are then sorted by text.
    """

    def get_ngram(start: Column) -> list[Column]:
        return [words[start + offset] for offset in range(_REPEAT_WINDOW_WORDS)]

    def pack_ngram(_: Column, start: Column) -> Column:
        return F.shiftleft(F.xxhash64(*get_ngram(start)), 32).bitwiseOR(start)

    def unpack_ngram(packed: Column) -> Column:
        start = packed.bitwiseAND(0xFFFFFFFF).cast("int")
        return F.struct(
            F.concat_ws(" ", *get_ngram(start)).alias("words"), start.alias("first")
        )

    def count_covered_words(starts: Column) -> Column:
        def count_newly_covered(start: Column, index: Column) -> Column:
            return F.least(
                start - F.get(starts, index - 1), F.lit(_REPEAT_WINDOW_WORDS)
            )

        return total(F.transform(starts, count_newly_covered))

    placeholders = F.array_repeat(F.lit(0), F.size(words) - _REPEAT_WINDOW_WORDS + 1)
    candidates = _filter_duplicates_by_key(
        F.transform(placeholders, pack_ngram), lambda packed: F.shiftright(packed, 32)
    )
    repeated = _filter_duplicates_by_key(
        F.transform(candidates, unpack_ngram), lambda ngram: ngram["words"]
    )
    return bind(F.sort_array(repeated["first"]), count_covered_words)


def _filter_duplicates_by_key(
    values: Column, key: Callable[[Column], Column]
) -> Column:
    """Return the values whose key occurs more than once. Equal keys must sort adjacently."""

    def keep_adjacent_duplicates(sorted_values: Column) -> Column:
        return F.filter(
            sorted_values,
            lambda value, index: (key(value) == key(F.get(sorted_values, index - 1)))
            | (key(value) == key(F.get(sorted_values, index + 1))),
        )

    return bind(F.sort_array(values), keep_adjacent_duplicates)
