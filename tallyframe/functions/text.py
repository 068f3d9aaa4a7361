"""Column expressions for cleaning, comparing and labelling text."""

from __future__ import annotations

import unicodedata
from collections.abc import Mapping, Sequence
from functools import reduce
from itertools import chain
from operator import and_, or_

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_contains,
    array_except,
    array_join,
    coalesce,
    col,
    concat,
    create_map,
    isnull,
    left,
    length,
    lit,
    lower,
    nullif,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    startswith,
    substr,
    translate,
    trim,
    upper,
    when,
)

_UNPRINTABLE_PATTERN = r"[\p{C}\p{Z}&&[^ ]]"
# Pre-check for _UNPRINTABLE_PATTERN: much cheaper to evaluate, and rarely matches.
_NON_LATIN_PATTERN = r"[^ -~\u00C0-\u024F]"
_NUMBER_WIDTH = 20

# Maps lowercase accented Latin letters to their ASCII base letter, using NFD decomposition.
_ACCENT_TO_BASE = {
    letter: base
    for letter in map(chr, chain(range(0xC0, 0x250), range(0x1E00, 0x1F00)))
    if letter.islower() and (base := unicodedata.normalize("NFD", letter)[0]).isascii()
}
_COMBINING_ACCENTS = "".join(map(chr, range(0x300, 0x370)))


def quoted(name: str) -> str:
    """Backtick-quote a column name so that dots, asterisks and spaces are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def as_column(column: Column | str) -> Column:
    """Convert an exact column name to a Column, or return a Column unchanged."""
    return col(quoted(column)) if isinstance(column, str) else column


def blank_to_null(text: Column | str) -> Column:
    """Replace empty strings with null."""
    return nullif(text, lit(""))


def null_to_blank(text: Column | str) -> Column:
    """Replace nulls with an empty string."""
    return coalesce(text, lit(""))


def first_non_empty(*columns: Column | str) -> Column:
    """Return the first value that is neither null nor empty."""
    return coalesce(*map(blank_to_null, columns))


def distinct_non_empty(values: Column | str) -> Column:
    """Remove duplicates, nulls and empty strings from an array, preserving order."""
    return array_except(values, array(lit(""), lit(None)))


def clean_text(text: Column | str) -> Column:
    """Remove non-printable characters and trim leading and trailing spaces."""
    text = as_column(text)
    printable = regexp_replace(text, _UNPRINTABLE_PATTERN, "")
    return trim(when(text.rlike(_NON_LATIN_PATTERN), printable).otherwise(text))


def fold_case_and_accents(text: Column | str) -> Column:
    """Lowercase text and strip Latin accents, in both composed and decomposed form."""
    lowercased = lower(text)
    unaccented = translate(
        lowercased,
        "".join(_ACCENT_TO_BASE) + _COMBINING_ACCENTS,
        "".join(_ACCENT_TO_BASE.values()),
    )
    is_ascii = octet_length(text) == length(text)
    return when(is_ascii, lowercased).otherwise(unaccented)


def slugify(text: Column | str, prefix: str | None = None) -> Column:
    """Build an underscore-separated slug of ASCII letters and digits; null if ``text`` has none."""
    slug = blank_to_null(
        array_join(
            regexp_extract_all(fold_case_and_accents(text), lit("[a-z0-9]+"), 0), "_"
        )
    )
    return concat(lit(f"{prefix}_"), slug) if prefix else slug


def field_label(field: Column | str, source: Column | str) -> Column:
    """Convert a field id to a label: ``lab_rapid_tests`` from source ``lab`` is "Rapid tests"."""
    prefix = concat(source, lit("_"))
    start = when(startswith(field, prefix), length(prefix) + 1).otherwise(1)
    words = translate(substr(field, start), "_", " ")
    return concat(upper(left(words, lit(1))), lower(substr(words, lit(2))))


def natural_key(text: Column | str) -> Column:
    """Build a case-insensitive natural sort key, so that "Post 9" sorts before "post 10"."""
    padding = _NUMBER_WIDTH - 1
    padded = regexp_replace(lower(text), "[0-9]+", "0" * padding + "$0")
    return regexp_replace(
        padded, f"(?<![0-9])0{{1,{padding}}}(?=[0-9]{{{_NUMBER_WIDTH}}})", ""
    )


def contains_terms(
    columns: Sequence[Column | str], terms: Sequence[str], match_all: bool = False
) -> Column:
    """Check whether any term (every term with ``match_all``) is a substring of one of the columns.

    Terms are matched literally, ignoring case and accents.
    """
    if not terms:
        return lit(True)
    normalized = [fold_case_and_accents(text) for text in columns]
    term_matches = [
        reduce(
            or_,
            [text.contains(fold_case_and_accents(lit(term))) for text in normalized],
        ).eqNullSafe(True)
        for term in terms
    ]
    return reduce(and_ if match_all else or_, term_matches)


def is_allowed(
    text: Column | str, allowlist: Column | str, denylist: Column | str
) -> Column:
    """Check whether ``text`` is in ``allowlist`` and not in ``denylist``, treating null as empty.

    A null ``allowlist`` allows any value. Neither array may contain nulls.
    """
    value = null_to_blank(text)
    return (isnull(allowlist) | array_contains(allowlist, value)) & ~array_contains(
        denylist, value
    )


def recode(
    code: Column | str,
    labels: Mapping[str, str | None],
    default: Column | str | None = None,
) -> Column:
    """Map codes to labels. Unmapped codes take the value ``default`` if given, or are unchanged.

    A code mapped to None, such as a placeholder for "unknown", becomes null.
    """
    code = as_column(code)
    lookup = create_map(*map(lit, chain.from_iterable(labels.items())))
    return when(code.isin(*labels), lookup[code]).otherwise(
        code if default is None else default
    )


def last_matching_rule(rules: Mapping[str, Column]) -> Column:
    """Return the name of the last matching rule, or null if none match."""
    return coalesce(
        *[when(condition, name) for name, condition in reversed(rules.items())]
    )


def first_matching_rule(rules: Mapping[str, Column]) -> Column:
    """Return the name of the first matching rule, or null if none match."""
    return coalesce(*[when(condition, name) for name, condition in rules.items()])


def all_matching_rules(rules: Mapping[str, Column]) -> Column:
    """Return an array of the names of all matching rules, in rule order."""
    return distinct_non_empty(
        array(*[when(condition, name) for name, condition in rules.items()])
    )
