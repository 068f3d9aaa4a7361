"""Quality rules: a table of thresholds, compiled into one projection of built-in functions."""

from __future__ import annotations

from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    col,
    concat_ws,
    flatten,
    get,
    greatest,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    rtrim,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    transform,
    when,
    xxhash64,
)

from tallyframe.functions.text import null_to_blank
from tallyframe.llm.columns import let, record, with_struct_fields

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_SYMBOL_PATTERN = "[#*$%&|<>]"
_BULLET_PATTERN = r"\A\s*[-*•‣◦▪–]\s"
_ELLIPSIS = ("...", "…")

# The most frequent function words of English, German, French and Spanish.
STOP_WORDS = frozenset("""
    a an and are as at be by for from have he in is it not of on or that the this to was with
    als auf das dem den der des die ein eine für im ist mit nicht sich und von zu
    au avec dans de du en est et la le les par pas pour que qui sur un une
    al con del el es las lo los no para por se su una y
    """.split())


@dataclass(frozen=True)
class QualityRule:
    """A document passes if its ``measure`` lies within the bounds, both included."""

    measure: str
    at_least: float | None = None
    at_most: float | None = None


DEFAULT_RULES = (
    QualityRule("n_words", at_least=50),
    QualityRule("mean_word_length", at_least=3, at_most=12),
    QualityRule("symbols_per_word", at_most=0.1),
    QualityRule("letter_word_share", at_least=0.8),
    QualityRule("capital_share", at_most=0.3),
    QualityRule("stop_word_share", at_least=0.06),
    QualityRule("repeat_word_share", at_most=0.5),
    QualityRule("dup_line_share", at_most=0.5),
    QualityRule("bullet_line_share", at_most=0.9),
    QualityRule("ellipsis_line_share", at_most=0.3),
)


def _filter_duplicates_by_key(
    values: Column, key: Callable[[Column], Column]
) -> Column:
    """The values, sorted, whose key is that of the one before or after them."""

    def in_runs(ordered: Column) -> Column:
        def has_twin(value: Column, i: Column) -> Column:
            return key(value).isin(key(get(ordered, i - 1)), key(get(ordered, i + 1)))

        return F.filter(ordered, has_twin)

    return let(sort_array(values), in_runs)


def _count_repeated_trigram_words(words: Column) -> Column:
    """How many words lie in a three-word window that occurs more than once.

    Sorting brings equal windows together, so the cost is n log n however long the text is. All are
    sorted as one number, their hash and their place. The few that share a hash are then sorted by
    their text, which keeps the count exact.
    """

    def three(at: Column) -> list[Column]:
        return [words[at], words[at + 1], words[at + 2]]

    def spelled_out(number: Column) -> Column:
        at = number.bitwiseAND(2**31 - 1).cast("int")
        return record(text=concat_ws(" ", *three(at)), at=at)

    starts = sequence(lit(0), size(words) - 3)
    numbers = transform(starts, lambda at: shiftleft(xxhash64(*three(at)), 32) + at)
    suspects = _filter_duplicates_by_key(numbers, lambda number: shiftright(number, 32))
    repeated = _filter_duplicates_by_key(
        transform(suspects, spelled_out), lambda each: each["text"]
    )
    places = flatten(transform(repeated["at"], lambda at: array(at, at + 1, at + 2)))
    return when(size(words) > 3, size(array_distinct(places))).otherwise(0)


def _text_counts(text: Column, stop_words: Collection[str]) -> Column:
    """A struct of everything that is counted in a text."""

    def count(parts: Column) -> Column:
        words, lines = parts["words"], parts["lines"]
        counts = {
            "n_words": size(words),
            "word_chars": length(array_join(words, "")),
            "n_symbols": regexp_count(text, lit(_SYMBOL_PATTERN)),
            "n_capitals": regexp_count(text, lit(r"\p{Lu}")),
            "n_letter_words": regexp_count(text, lit(r"\p{L}[^\x20\x09-\x0D]*")),
            "n_stop_words": size(
                F.filter(words, lambda word: word.isin(sorted(spellings)))
            ),
            "n_repeat_words": _count_repeated_trigram_words(words),
            "n_lines": size(lines),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_bullet_lines": size(
                F.filter(lines, lambda line: line.rlike(_BULLET_PATTERN))
            ),
            "n_ellipsis_lines": size(F.filter(lines, trails_off)),
        }
        return record(**{name: value.cast("long") for name, value in counts.items()})

    def trails_off(line: Column) -> Column:
        dots, sign = (rtrim(line, lit(" \t\r")).endswith(end) for end in _ELLIPSIS)
        return dots | sign

    spellings = {
        case(word) for word in stop_words for case in (str.lower, str.title, str.upper)
    }
    words = regexp_extract_all(text, lit(_WORD_PATTERN), 0)
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(_WORD_PATTERN))
    return let(record(words=words, lines=lines), count)


# Each ratio, with the counts above and below its line.
_RATIOS = {
    "mean_word_length": ("word_chars", "n_words"),
    "symbols_per_word": ("n_symbols", "n_words"),
    "letter_word_share": ("n_letter_words", "n_words"),
    "capital_share": ("n_capitals", "word_chars"),
    "stop_word_share": ("n_stop_words", "n_words"),
    "repeat_word_share": ("n_repeat_words", "n_words"),
    "dup_line_share": ("n_dup_lines", "n_lines"),
    "bullet_line_share": ("n_bullet_lines", "n_lines"),
    "ellipsis_line_share": ("n_ellipsis_lines", "n_lines"),
}
_COUNTS = tuple(
    dict.fromkeys(name for pair in _RATIOS.values() for name in reversed(pair))
)
METRICS = (*_COUNTS, *_RATIOS)


def _violates_rule(rule: QualityRule, value: Column) -> Column:
    too_low = lit(False) if rule.at_least is None else value < rule.at_least
    return too_low if rule.at_most is None else too_low | (value > rule.at_most)


def _evaluate_rules(
    rules: Sequence[QualityRule], stop_words: Collection[str]
) -> Column:
    """The rules as one expression: a struct of the measures, the failed rules and the verdict."""
    if unknown := [rule.measure for rule in rules if rule.measure not in METRICS]:
        raise ValueError(f"Unknown measures {unknown}; choose from {METRICS}")

    def verdict(counts: Column) -> Column:
        measures = {name: counts[name] for name in _COUNTS} | {
            name: counts[above] / greatest(counts[below], lit(1))
            for name, (above, below) in _RATIOS.items()
        }
        broken = [
            when(_violates_rule(rule, measures[rule.measure]), rule.measure)
            for rule in rules
        ]
        failed = F.filter(
            array(*broken).cast("array<string>"), lambda name: name.isNotNull()
        )
        return record(**measures, failed_rules=failed, kept=size(failed) == 0)

    text = null_to_blank(col("text").cast("string"))
    return let(_text_counts(text, stop_words), verdict)


def apply_quality_rules(
    documents: DataFrame,
    rules: Sequence[QualityRule] = DEFAULT_RULES,
    stop_words: Collection[str] = STOP_WORDS,
) -> DataFrame:
    """Measure each whole ``text`` and hold it against the rules, with no shuffle and no Python.

    Adds, or replaces, a column for each of ``MEASURES``, ``failed_rules`` with the measures that
    are out of bounds, and ``kept``, true if there are none.

    Words are runs of anything but ASCII white space, and only lines with a word count. A line is a
    duplicate if it equals an earlier one. A word is repeated if it lies in a three-word window that
    occurs twice or more. A null text counts as empty, and a ratio to nothing is 0. Each row is
    judged alone, so repeated rows get the same verdict. No rows give no rows.
    """
    return with_struct_fields(documents, _evaluate_rules(rules, stop_words))


def filter_by_quality(
    documents: DataFrame,
    rules: Sequence[QualityRule] = DEFAULT_RULES,
    stop_words: Collection[str] = STOP_WORDS,
) -> DataFrame:
    """The documents, unchanged, that ``apply_quality_rules`` keeps."""
    return documents.where(_evaluate_rules(rules, stop_words)["kept"].eqNullSafe(True))
