"""Parse and validate long- or wide-format text feeds into facts."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    explode,
    explode_outer,
    lit,
    regexp_replace,
    struct,
    trim,
    when,
)

from tallyframe.functions.dates import parse_date
from tallyframe.functions.numbers import parse_number
from tallyframe.functions.text import (
    as_column,
    blank_to_null,
    clean_text,
    field_label,
    distinct_non_empty,
    first_matching_rule,
    slugify,
)
from tallyframe.model import FACT_KEY, LOCATION_LEVELS
from tallyframe.operators.rejects import accepted, with_raw_record
from tallyframe.operators.rows import repeat_rows, with_columns_evaluated_once

# Prefix that marks a field column; the rest of the column name is the field name.
WILDCARD = "*field_"
# Supported date formats, in the order they are tried.
DATE_FORMATS = ("yyyy-MM-dd", "yyyy/MM/dd", "MM/dd/yyyy", "yyyy-MM", "yyyy")

ColumnHook = Callable[[Column], Column]


@dataclass(frozen=True, kw_only=True)
class FeedConfig:
    """Configuration for parsing a feed. Hooks are applied in the order listed here.

    Attributes:
        source: Source name for the facts. If None, it is read from the ``source`` column.
        prefix: Prefix for every field id.
        field_columns: Columns to unpivot in a wide feed. Defaults to the wildcard columns. A feed
            without any is treated as long format, with ``field`` and ``val`` columns.
        joined: Columns to add by concatenating other columns' non-empty values with ``separator``.
        constants: Literal columns to add.
        row_hooks: Arbitrary DataFrame transformations applied to the whole feed.
        column_hooks: Transformations applied to individual columns.
        rename: Mapping from old to new column names.
        multi_valued: Array dimensions built from the non-empty values of several columns.
        cleaners: Per-dimension overrides of the default cleaning function.
        value_noise: Case-insensitive regex to strip from values.
        count_categories: Count a non-numeric value as 1 under the field "field - value".
        tracer_field: Marker field set to 1 for every key and date that has a fact.
        roll_up: Whether to sum facts with the same dimensions, date and field.
    """

    source: str | None
    prefix: str | None = None
    dimensions: Sequence[str] = LOCATION_LEVELS
    date_column: str = "date"
    date_layouts: Sequence[str] = DATE_FORMATS
    field_columns: Sequence[str] = ()
    joined: Mapping[str, Sequence[str]] = field(default_factory=dict)
    separator: str = " - "
    constants: Mapping[str, str] = field(default_factory=dict)
    row_hooks: Sequence[Callable[[DataFrame], DataFrame]] = ()
    column_hooks: Mapping[str, ColumnHook] = field(default_factory=dict)
    rename: Mapping[str, str] = field(default_factory=dict)
    multi_valued: Mapping[str, Sequence[str]] = field(default_factory=dict)
    cleaners: Mapping[str, ColumnHook] = field(default_factory=dict)
    value_noise: str | None = None
    count_categories: bool = False
    exclude_zeros: bool = False
    tracer_field: str | None = None
    roll_up: bool = True

    @property
    def key(self) -> list[str]:
        """All dimension column names, including multi-valued dimensions."""
        return [*self.dimensions, *self.multi_valued]

    def clean(self, dimension: str) -> Column:
        """Return the cleaned dimension value, or null if it is blank after cleaning."""
        return blank_to_null(
            self.cleaners.get(dimension, clean_text)(as_column(dimension))
        )


def prepare(df: DataFrame, feed: FeedConfig) -> DataFrame:
    """Apply the feed's hooks and renames."""
    concatenated = {
        name: concat_ws(
            feed.separator, *[blank_to_null(trim(as_column(c))) for c in columns]
        )
        for name, columns in feed.joined.items()
    }
    df = df.withColumns(
        concatenated | {name: lit(text) for name, text in feed.constants.items()}
    )
    for hook in feed.row_hooks:
        df = hook(df)
    transformed_columns = {
        name: hook(as_column(name)) for name, hook in feed.column_hooks.items()
    }
    return df.withColumns(transformed_columns).withColumnsRenamed(dict(feed.rename))


def _unpivot_feed(df: DataFrame, feed: FeedConfig) -> DataFrame:
    """Unpivot a wide feed to one row per non-empty cell. An all-empty row yields one to reject."""
    field_columns = feed.field_columns or [
        name for name in df.columns if name.startswith(WILDCARD)
    ]
    if not field_columns:
        return df

    def build_cell(name: str) -> Column:
        value = as_column(name).cast("string")
        return struct(
            lit(name.removeprefix(WILDCARD)).alias("field"), value.alias("val")
        )

    non_empty_cells = F.filter(
        array(*map(build_cell, field_columns)), lambda x: trim(x["val"]) != ""
    )
    cell = coalesce("_cell", build_cell(field_columns[0]))
    exploded = df.withColumn("_cell", explode_outer(non_empty_cells))
    return exploded.withColumns({"field": cell["field"], "val": cell["val"]})


def _parse_cells(cells: DataFrame, feed: FeedConfig) -> DataFrame:
    """Parse the date, field id and value, keeping the unparsed text in ``_date`` and ``_value``."""
    value = (
        regexp_replace("val", f"(?i){feed.value_noise}", "")
        if feed.value_noise
        else "val"
    )
    unparsed = {"_date": as_column(feed.date_column), "_value": value}
    cells = cells.withColumns(
        {name: blank_to_null(trim(text)) for name, text in unparsed.items()}
    )
    field_name = col("field")
    number = parse_number("_value")
    if feed.count_categories:
        category = when(number.isNull(), col("_value"))
        field_name = coalesce(concat(field_name, lit(" - "), category), field_name)
        number = coalesce(number, when(col("_value").isNotNull(), 1.0))
    return with_columns_evaluated_once(
        cells,
        real_date=parse_date("_date", *feed.date_layouts),
        field=slugify(field_name, feed.prefix),
        val=number,
    )


def validate_cells(df: DataFrame, feed: FeedConfig) -> DataFrame:
    """Parse and validate a feed, returning one candidate fact per cell with raw dimension values.

    The reject ``reason`` is the first that applies of ``empty_date``, ``bad_date``,
    ``bad_value``, ``bad_field`` and ``no_data``.
    """
    is_null_value = col("val").isNull()
    reason = first_matching_rule(
        {
            "empty_date": col("_date").isNull(),
            "bad_date": col("real_date").isNull(),
            "bad_value": is_null_value & col("_value").isNotNull(),
            "bad_field": col("field").isNull(),
            "no_data": (
                is_null_value | (col("val") == 0)
                if feed.exclude_zeros
                else is_null_value
            ),
        }
    )
    array_dimensions = [
        distinct_non_empty(array(*[clean_text(column) for column in columns])).alias(
            name
        )
        for name, columns in feed.multi_valued.items()
    ]
    return _parse_cells(
        _unpivot_feed(prepare(with_raw_record(df), feed), feed), feed
    ).select(
        *feed.dimensions,
        *array_dimensions,
        "real_date",
        lit(feed.source).alias("source") if feed.source else "source",
        "field",
        "val",
        lit(1).alias("input_rows"),
        reason.alias("reason"),
        "raw",
    )


def with_clean_dimensions(cells: DataFrame, feed: FeedConfig) -> DataFrame:
    """Replace raw dimension values with their cleaned values."""
    return cells.withColumns(
        {dimension: feed.clean(dimension) for dimension in feed.dimensions}
    )


def aggregate_accepted_facts(cells: DataFrame, feed: FeedConfig) -> DataFrame:
    """Build facts from the cells that passed validation, each with its ``input_rows`` count."""
    key = [*feed.key, *FACT_KEY]
    facts = accepted(cells).select(*key, "val", "input_rows")
    if not feed.roll_up:
        facts = repeat_rows(facts, "input_rows")
        if feed.tracer_field:
            tracers = facts.withColumns(
                {"field": lit(feed.tracer_field), "val": lit(1.0)}
            )
            facts = facts.unionByName(tracers.distinct())
        return facts.withColumn("input_rows", lit(1).cast("long"))
    total = F.sum("val")
    if feed.tracer_field:
        facts = facts.withColumn(
            "field", explode(array("field", lit(feed.tracer_field)))
        )
        total = when(col("field") == feed.tracer_field, 1.0).otherwise(total)
    return facts.groupBy(*key).agg(
        total.alias("val"), F.sum("input_rows").alias("input_rows")
    )


def extract_facts(df: DataFrame, feed: FeedConfig) -> DataFrame:
    """Extract facts from a feed, discarding rejected rows."""
    return aggregate_accepted_facts(
        with_clean_dimensions(validate_cells(df, feed), feed), feed
    )


def distinct_locations(cells: DataFrame, feed: FeedConfig) -> DataFrame:
    """Return the distinct dimension combinations as ``raw_<name>`` and ``clean_<name>`` columns."""
    raw_locations = cells.select(*feed.dimensions).fillna("").distinct()
    return raw_locations.select(
        *[col(name).alias(f"raw_{name}") for name in feed.dimensions],
        *[feed.clean(name).alias(f"clean_{name}") for name in feed.dimensions],
    )


def distinct_fields(facts: DataFrame) -> DataFrame:
    """Return the distinct fields in the facts, each with a human-readable ``label``."""
    # With a plain ``min`` on strings, Spark would optimize out the ``distinct`` and sort all facts.
    pairs = facts.select("field", "source").distinct()
    fields = pairs.groupBy("field").agg(
        array_min(collect_list("source")).alias("source")
    )
    return fields.select("field", field_label("field", "source").alias("label"))
