"""Build query calculations from indicator catalog entries."""

from __future__ import annotations

import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import col

from tallyframe.operators.joins import last_per_key
from tallyframe.plans.calculations import (
    Average,
    AverageOverTime,
    Calculation,
    Formula,
    LastValue,
    RawMax,
    Sum,
    weighted_average,
)
from tallyframe.plans.filters import field
from tallyframe.plans.formulas import NAME_PATTERN, Expression, FormulaError

SUM = "SUM"
WEIGHTED_AVG = "WEIGHTED_AVG"
COMPOSITE = "COMPOSITE"
FORMULA = "FORMULA"

# Indicator kinds that aggregate only the facts of their own field.
BASE_KIND_CALCULATIONS: dict[str, Calculation] = {
    SUM: Sum(),
    "AVERAGE": Average(),
    "MAX": RawMax(),
    "STOCK": LastValue(Sum()),
    "TIME_AVERAGE": AverageOverTime(),
}
KINDS = (*BASE_KIND_CALCULATIONS, WEIGHTED_AVG, COMPOSITE, FORMULA)
DEFINITION_COLUMNS = ("indicator_id", "kind", "weight_field", "formula", "children")


def child_names(entry: Row) -> list[str]:
    """Return the distinct field names of a composite's children."""
    return list(
        dict.fromkeys(c["field"] for c in entry["children"] or [] if c and c["field"])
    )


def input_names(entry: Row) -> list[str]:
    """Return the direct dependencies of a formula or composite; empty for other kinds."""
    if entry["kind"] == FORMULA:
        return list(dict.fromkeys(re.findall(NAME_PATTERN, entry["formula"] or "")))
    return child_names(entry) if entry["kind"] == COMPOSITE else []


def with_custom_entries(catalog: DataFrame, custom: DataFrame) -> DataFrame:
    """Return the catalog definitions, upserting the latest custom entry for each indicator id."""
    latest = last_per_key(
        custom.select("entry_no", *DEFINITION_COLUMNS), ["indicator_id"], "entry_no"
    )
    unchanged = catalog.join(custom, "indicator_id", "left_anti")
    return unchanged.select(*DEFINITION_COLUMNS).union(
        latest.select(*DEFINITION_COLUMNS)
    )


def collect_transitive_entries(
    catalog: DataFrame, names: Iterable[str]
) -> dict[str, Row]:
    """Collect the entries for the given ids and their transitive dependencies, breadth-first."""
    entries, visited, pending = {}, set(), set(names)
    while pending:
        rows = (
            catalog.select(*DEFINITION_COLUMNS)
            .where(col("indicator_id").isin(*pending))
            .collect()
        )
        entries |= {entry["indicator_id"]: entry for entry in rows}
        visited |= pending
        pending = {name for entry in rows for name in input_names(entry)} - visited
    return entries


class Catalog:
    """Calculations by indicator id: ``catalog["positivity"].where(equals("sex", "male"))``.

    Inside a formula or composite, each indicator is aggregated according to its own kind. A name
    with no entry, or with an unknown kind, defaults to the sum of that field. Only the requested
    entry and its dependencies are fetched. To evaluate a whole catalog, see ``Indicators``.
    """

    def __init__(self, entries: DataFrame) -> None:
        self._table = entries
        self._entries: dict[str, Row] = {}
        self._built: dict[str, Calculation] = {}

    def __getitem__(self, indicator_id: str) -> Calculation:
        if indicator_id not in self._built:
            self._entries |= collect_transitive_entries(self._table, [indicator_id])
        return self._calculation(indicator_id, ())

    def _calculation(self, name: str, ancestors: tuple[str, ...]) -> Calculation:
        if name in ancestors:
            raise FormulaError(
                f"Indicators form a cycle: {' -> '.join([*ancestors, name])}"
            )
        if name not in self._built:
            self._built[name] = self._build(name, (*ancestors, name))
        return self._built[name]

    def _build(self, name: str, ancestors: tuple[str, ...]) -> Calculation:
        entry = self._entries.get(name)
        kind = entry and entry["kind"]
        if kind == FORMULA:
            text = entry["formula"] or ""
            return Formula(
                text,
                {n: self._calculation(n, ancestors) for n in Expression(text).names},
            )
        if kind == COMPOSITE:
            names = child_names(entry)
            parts = {
                f"part{i}": self._calculation(child, ancestors)
                for i, child in enumerate(names)
            }
            if list(parts.values()) == [Sum(field(child)) for child in names]:
                return Sum(field(*names))
            return Formula(" + ".join(parts), parts)
        if kind == WEIGHTED_AVG:
            return weighted_average(field(name), field(entry["weight_field"]))
        return BASE_KIND_CALCULATIONS.get(kind, Sum()).where(field(name))
