"""Date parsing and conversion helpers."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    concat_ws,
    date_from_unix_date,
    floor,
    lit,
    unix_seconds,
    when,
)

from tallyframe.functions.text import as_column

ISO_DATE = "yyyy-MM-dd"

_DATE_TOKEN_PATTERN = re.compile("yyyy|yy|MM|dd")


def parse_date(
    text: Column | str, *formats: str, centuries: Sequence[int] = ()
) -> Column:
    """Parse ``text`` as a date using the first format that matches exactly, or return null.

    A format consists of ``yyyy`` or ``yy``, optionally ``MM`` and ``dd``, and literal characters;
    the default is ``yyyy-MM-dd``. A missing month or day defaults to 1. ``centuries``, such as
    ``[19, 20]``, lists the allowed year prefixes, and its first entry is used to expand ``yy``.
    The result is independent of the session time zone and parser settings.
    """
    text = as_column(text)
    return coalesce(
        *[_parse_with_format(text, fmt, centuries) for fmt in formats or [ISO_DATE]]
    )


def _parse_with_format(text: Column, fmt: str, centuries: Sequence[int]) -> Column:
    year_lookahead = f"(?={'|'.join(map(str, centuries))})" if centuries else "(?!0000)"

    def token_to_regex(token: re.Match) -> str:
        return f"{year_lookahead}[0-9]{{4}}" if token[0] == "yyyy" else "[0-9]{2}"

    matches_format = text.rlike(
        rf"\A{_DATE_TOKEN_PATTERN.sub(token_to_regex, re.escape(fmt))}\z"
    )
    iso_text = text if fmt == ISO_DATE else _to_iso_string(text, fmt, centuries)
    return when(matches_format, iso_text.try_cast("date"))


def _to_iso_string(text: Column, fmt: str, centuries: Sequence[int]) -> Column:
    parts = {
        token[0]: text.substr(token.start() + 1, len(token[0]))
        for token in _DATE_TOKEN_PATTERN.finditer(fmt)
    }
    if "yy" in parts and centuries:
        parts["yyyy"] = concat(lit(str(centuries[0])), parts["yy"])
    if "yyyy" not in parts:
        raise ValueError(f"The date layout {fmt!r} needs yyyy, or yy and a century")
    default = lit("01")
    return concat_ws(
        "-", parts["yyyy"], parts.get("MM", default), parts.get("dd", default)
    )


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    return date_from_unix_date(floor(unix_seconds(timestamp) / 86_400).cast("int"))
