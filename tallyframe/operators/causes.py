"""Build a cause-of-death lookup across both code revisions and count deaths by cause."""

from __future__ import annotations

from collections.abc import Sequence
from string import ascii_uppercase, digits

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_position,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count_if,
    flatten,
    format_string,
    get,
    isnotnull,
    lit,
    nvl,
    posexplode,
    regexp_replace,
    replace,
    size,
    sort_array,
    split,
    struct,
    substr,
    substring,
    transform,
    translate,
    trim,
    upper,
    when,
    zip_with,
)

from tallyframe.functions.text import first_non_empty, null_to_blank
from tallyframe.operators.codes import (
    forward_fill_heading,
    entry_label,
    is_range,
    join_ranges,
)
from tallyframe.operators.joins import (
    as_lookup,
    first_per_key,
    look_up,
    with_lookup_values,
)
from tallyframe.operators.linelists import count_categories
from tallyframe.operators.rows import stack, with_columns_evaluated_once
from tallyframe.session import checkpoint

CURRENT_LIST, OLD_LIST = "cause", "cause_old"
# Maximum number of codes on a certificate's main lines and on its other-causes line.
MAIN_LINE_CODES, OTHER_LINE_CODES = 4, 6
# Maps each certificate line to its candidate source columns and maximum number of codes.
CERTIFICATE_LINES = {
    "a": (("linhaa", "causabas"), MAIN_LINE_CODES),
    "b": (("linhab",), MAIN_LINE_CODES),
    "other": (("linhaii",), OTHER_LINE_CODES),
}
# Maximum number of enclosing code ranges reported per cause.
CATEGORIES_PER_CAUSE = 4


def _category(code: Column | str) -> Column:
    """Return the three-character prefix used to match a code to parents and ranges."""
    return substring(code, 1, 3)


def _generate_categories(spark: SparkSession, initials: str) -> DataFrame:
    """Generate every ``code`` made of a character from ``initials`` followed by two digits."""
    initial = substr(lit(initials), (col("id") / 100).cast("int") + 1, lit(1))
    code = format_string("%s%02d", initial, col("id") % 100)
    return spark.range(0, len(initials) * 100, numPartitions=1).select(
        code.alias("code")
    )


def cause_entries(code_lists: DataFrame) -> DataFrame:
    """Deduplicate both cause lists. ``code`` has dots stripped; ``written`` keeps the original."""
    entries = (
        code_lists.where(
            col("list_name").isin(CURRENT_LIST, OLD_LIST) & isnotnull("code")
        )
        .withColumnRenamed("code", "written")
        .withColumn("code", translate("written", ".", ""))
    )
    return first_per_key(entries, ["list_name", "code"], "entry_no")


def _range_entries(entries: DataFrame) -> DataFrame:
    return entries.where(is_range()).select(
        "list_name",
        col("code").alias("range"),
        struct("entry_no", entry_label("written").alias("label")).alias("range_entry"),
    )


def _build_code_titles(entries: DataFrame) -> DataFrame:
    """Label parent and leaf codes, adding the parent title where it disambiguates a leaf title."""
    raw_code = col("written")
    is_old = col("list_name") == OLD_LIST
    is_parent = when(is_old, raw_code.contains("X")).otherwise(~raw_code.contains("."))
    title = trim(null_to_blank("title"))
    codes = entries.where(~is_range()).withColumns(
        {
            "parent": forward_fill_heading(entry_label("written"), is_parent),
            "_parent_title": forward_fill_heading(title, is_parent),
            "_title": when(~is_parent, title),
        }
    )

    def count_leaves_by(*columns: str) -> Column:
        return F.count("_title").over(Window.partitionBy("list_name", *columns))

    needs_parent = (count_leaves_by("_title") > 1) & (
        count_leaves_by("_title", "_parent_title") == 1
    )
    label = concat_ws(
        ": ", "written", when(needs_parent, col("_parent_title")), "_title"
    )
    return codes.select(
        "list_name",
        "code",
        "parent",
        when(col("_title").isNotNull(), label).alias("title"),
    )


def cause_lookup(entries: DataFrame) -> DataFrame:
    """Map each code in ``cause_entries`` to its ``parent``, ``title`` and nested ``categories``.

    The current list also gets a placeholder row for each category covered only by a range.
    """
    ranges = _range_entries(entries)
    explicit = entries.where((col("list_name") == CURRENT_LIST) & ~is_range())
    implied = (
        _generate_categories(entries.sparkSession, ascii_uppercase)
        .join(explicit.select(_category("code").alias("code")), "code", "left_anti")
        .withColumns({"list_name": lit(CURRENT_LIST), "_implied": lit(True)})
    )
    codes = _build_code_titles(entries).unionByName(implied, allowMissingColumns=True)
    return (
        join_ranges(codes, _category("code"), ranges, ["list_name"], "left")
        .where(col("_implied").isNull() | col("range").isNotNull())
        .groupBy("list_name", "code", "parent", "title")
        .agg(sort_array(collect_list("range_entry"))["label"].alias("categories"))
    )


def _pieces(text: Column, max_codes: int) -> Column:
    """Split a value such as "*A001*B20X" into at most ``max_codes`` tokens."""
    # The first asterisk is not a delimiter. It is almost always leading, which avoids the regex.
    without_first_star = regexp_replace(text, r"\A([^*]*)\*", "$1")
    stripped = when(text.startswith("*"), substr(text, lit(2))).otherwise(
        without_first_star
    )
    return F.slice(split(upper(replace(stripped, lit("."))), r"\*"), 1, max_codes)


def _tokenize_line(name: str) -> Column:
    columns, max_codes = CERTIFICATE_LINES[name]
    return _pieces(first_non_empty(*columns), max_codes)


def _token_at(position: int) -> Column:
    return trim(get("pieces", position))


def resolve_causes(certificates: DataFrame, code_lists: DataFrame) -> DataFrame:
    """Count ``mentions``, and ``deaths`` with at least one, per certificate line and known code.

    Unknown codes fall back to their category (``match_rule`` "parent"), then to "unmatched".
    """
    entries = (
        cause_entries(code_lists).where(~is_range()).select("code", "title", "entry_no")
    )
    lookup = checkpoint(first_per_key(entries, ["code"], "entry_no"))
    lines = certificates.select(
        stack(
            *[
                {"cause_line": lit(line), "pieces": _tokenize_line(line)}
                for line in CERTIFICATE_LINES
            ]
        )
    )
    matched = _with_matches(lines.dropna(), lookup.select("code", "code"))
    mentions = matched.select(
        "*", posexplode("matches").alias("position", "match")
    ).dropna()
    is_first_on_line = array_position("matches", col("match")) == col("position") + 1
    rule, code = (get(split("match", ":", 2), part) for part in (0, 1))
    return (
        mentions.groupBy("cause_line", "match")
        .agg(F.count("*").alias("mentions"), count_if(is_first_on_line).alias("deaths"))
        .withColumns({"match_rule": rule, "code": code})
        .join(lookup.select("code", trim("title").alias("title")), "code", "left")
        .select("cause_line", "match_rule", "code", "title", "mentions", "deaths")
    )


def _with_lookup_entries(
    df: DataFrame, lookup: DataFrame, tokens: Column, max_codes: int
) -> DataFrame:
    """Add non-blank tokens as ``codes``, with lookup results in ``exact`` and ``parents``."""
    df = with_columns_evaluated_once(df, codes=_drop_blank_tokens(tokens))
    df = df.withColumn("_keys", concat("codes", transform("codes", _category)))
    count = size("codes")
    return with_lookup_values(df, lookup, "_keys", 2 * max_codes, "_found").withColumns(
        {
            "exact": F.slice("_found", 1, count),
            "parents": F.slice("_found", count + 1, count),
        }
    )


def _drop_blank_tokens(tokens: Column) -> Column:
    trimmed = transform(coalesce(tokens, array()), lambda token: trim(token))
    return F.filter(trimmed, lambda code: code != "")


def _with_matches(lines: DataFrame, lookup: DataFrame) -> DataFrame:
    """Build the ``matches`` array: "exact:CODE", "parent:CODE" or "unmatched" for each token."""

    def format_match(exact: Column, parent: Column) -> Column:
        candidates = concat(lit("exact:"), exact), concat(lit("parent:"), parent)
        return coalesce(*candidates, lit("unmatched"))

    joined = _with_lookup_entries(lines, lookup, col("pieces"), OTHER_LINE_CODES)
    return joined.select(
        "cause_line", stack({"matches": zip_with("exact", "parents", format_match)})
    )


def with_causes(certificates: DataFrame, lookup: DataFrame) -> DataFrame:
    """Add the arrays ``<line>_titles``, ``_parents`` and ``_categories`` from a ``cause_lookup``.

    Unknown codes fall back to their category, or else go in ``unmatched_codes``. The current
    revision takes precedence if both have a code. Certificates are never exploded or shuffled.
    """
    categories = F.slice("categories", 1, CATEGORIES_PER_CAUSE).alias("categories")
    latest_entries = first_per_key(lookup, ["code"], col("list_name") != CURRENT_LIST)
    code_lookup = latest_entries.select("code", struct("title", "parent", categories))
    df = with_columns_evaluated_once(
        certificates,
        _lines=array(
            *[_drop_blank_tokens(_tokenize_line(n)) for n in CERTIFICATE_LINES]
        ),
    )
    df = _with_lookup_entries(
        df,
        code_lookup,
        flatten("_lines"),
        sum(max_codes for _, max_codes in CERTIFICATE_LINES.values()),
    )
    df = with_columns_evaluated_once(
        df, _causes=zip_with("exact", "parents", lambda a, b: nvl(a, b))
    )
    array_columns, start = {}, lit(1)
    for line_index, line in enumerate(CERTIFICATE_LINES):
        count = size(col("_lines")[line_index])
        causes = F.slice("_causes", start, count)
        start = start + count
        array_columns[f"{line}_titles"] = array_compact(causes["title"])
        array_columns[f"{line}_parents"] = array_compact(causes["parent"])
        array_columns[f"{line}_categories"] = flatten(
            array_compact(causes["categories"])
        )
    array_columns["unmatched_codes"] = F.filter(
        "codes", lambda _, i: col("_causes")[i].isNull()
    )
    return df.withColumns(array_columns).select(*certificates.columns, *array_columns)


def count_deaths_by_chapter(
    certificates: DataFrame, code_lists: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Count ``deaths`` once per ``chapter`` (outermost range) on the certificate's first line."""
    categories = _generate_categories(
        certificates.sparkSession, digits + ascii_uppercase
    )
    chapters = (
        join_ranges(categories, col("code"), _range_entries(cause_entries(code_lists)))
        .groupBy("code")
        .agg(F.min("range_entry")["label"].alias("chapter"))
    )
    keys = {
        f"_chapter{position}": _category(_token_at(position))
        for position in range(MAIN_LINE_CODES)
    }
    with_chapters = look_up(
        with_columns_evaluated_once(certificates, pieces=_tokenize_line("a")),
        as_lookup(chapters),
        keys,
    )
    return count_categories(with_chapters, by, list(keys)).toDF(
        *by, "chapter", "deaths"
    )
