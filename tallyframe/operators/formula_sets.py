"""Evaluate any number of catalog indicators, which may reference each other, in a single scan.

Facts are pre-aggregated per field and group for every aggregate kind. Indicator definitions are
then compiled to column expressions over that small table, in batches of bounded size.
"""

from __future__ import annotations

import json
import math
from collections.abc import Callable, Iterator, Mapping, Sequence
from functools import cache, cached_property, reduce
from types import MappingProxyType

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_position,
    arrays_overlap,
    coalesce,
    col,
    collect_list,
    explode,
    from_json,
    get,
    lit,
    map_from_entries,
    map_keys,
    pmod,
    struct,
    transform,
    try_divide,
    try_element_at,
    when,
    xxhash64,
)

from tallyframe.operators.joins import make_key_filter
from tallyframe.operators.rows import stack
from tallyframe.plans.aggregates import DEPTH_COLUMN
from tallyframe.plans.catalog import (
    COMPOSITE,
    DEFINITION_COLUMNS,
    FORMULA,
    KINDS,
    BASE_KIND_CALCULATIONS,
    SUM,
    WEIGHTED_AVG,
    input_names,
    collect_transitive_entries,
)
from tallyframe.plans.filters import NO_FILTER, Filter, field
from tallyframe.plans.formulas import Expression, FormulaError, evaluation_layers, total
from tallyframe.plans.query import Groups, query
from tallyframe.session import checkpoint

BATCH_SIZE = 500

_METADATA_SCHEMA = (
    "array<struct<id: string, kind: string, position: int, fields: array<string>>>"
)


class _IndicatorBatch:
    """A batch of requested indicators and their dependencies, validated and topologically sorted.

    Each name is either in ``skipped`` with a reason, or in ``fields`` with the raw fields it uses.
    """

    def __init__(self, requested: Sequence[str], entries: Mapping[str, Row]) -> None:
        self.requested = sorted(requested)
        self._entries = entries
        self.skipped: dict[str, str] = {}
        self.fields: dict[str, set[str]] = {}
        self._formulas: dict[str, Expression] = {}

        self._inputs, pending = {}, list(requested)
        while pending:
            if (name := pending.pop()) not in self._inputs:
                self._inputs[name] = (
                    input_names(entries[name]) if name in entries else []
                )
                pending += self._inputs[name]
        self._layers = evaluation_layers(self._inputs)
        for layer in self._layers:
            for name in layer:
                self._resolve(name)
        for name in self._inputs.keys() - self.fields.keys():
            self.skipped.setdefault(name, "Lies on a cycle or depends on one")

    def kind(self, name: str) -> str:
        """Return the indicator's kind, defaulting to sum for a missing entry or unknown kind."""
        kind = name in self._entries and self._entries[name]["kind"]
        return kind if kind in KINDS else SUM

    def _resolve(self, name: str) -> None:
        """Record an indicator's raw fields or mark it skipped. Inputs must be resolved first."""
        kind, inputs = self.kind(name), self._inputs[name]
        if kind == FORMULA:
            try:
                self._formulas[name] = Expression(self._entries[name]["formula"] or "")
            except FormulaError as error:
                self.skipped[name] = str(error)
                return
        if skipped_inputs := [dep for dep in inputs if dep in self.skipped]:
            self.skipped[name] = (
                f"Depends on the skipped indicator {skipped_inputs[0]!r}"
            )
        elif kind in (FORMULA, COMPOSITE):
            self.fields[name] = set().union(*[self.fields[dep] for dep in inputs])
        else:
            weight_field = kind == WEIGHTED_AVG and self._entries[name]["weight_field"]
            self.fields[name] = {name, weight_field or name}

    def evaluate(self, df: DataFrame, only: Column | None) -> DataFrame:
        """Expand each row into one row per indicator that has data in its ``_fields`` map.

        Only derived indicators need their own column; the rest are looked up in the map by id.
        """
        derived = [
            name
            for name in self.fields
            if self.kind(name) not in BASE_KIND_CALCULATIONS
        ]
        positions = {name: i for i, name in enumerate(derived)}
        keys = df.drop("_fields").columns

        @cache
        def get_value(name: str) -> Column:
            if name in positions:
                return col(f"_value{positions[name]}")
            return _field_value(lit(name), self.kind(name))

        # Add columns layer by layer; inlining shared inputs would grow exponentially with depth.
        for layer in self._layers:
            if derived_in_layer := [name for name in layer if name in positions]:
                df = df.withColumns(
                    {
                        f"_value{positions[n]}": self._value(n, get_value)
                        for n in derived_in_layer
                    }
                )
        metadata = [
            {
                "id": n,
                "kind": self.kind(n),
                "position": positions.get(n),
                "fields": sorted(fields),
            }
            for n in self.requested
            if (fields := self.fields.get(n))
        ]
        indicators = from_json(lit(json.dumps(metadata)), _METADATA_SCHEMA)
        indicator = col("_own")
        if only is not None:
            indicators = _select_by_ids(indicators, only)
        derived_values = (
            array(*map(get_value, derived)).cast("array<double>").alias("_values")
        )
        base_values = [
            when(indicator["kind"] == kind, _field_value(indicator["id"], kind))
            for kind in df.schema["_fields"].dataType.valueType.names
        ]
        value = coalesce(get("_values", indicator["position"]), *base_values).alias(
            "_value"
        )
        return (
            df.select(*keys, "_fields", derived_values)
            .withColumn("_own", explode(indicators))
            .where(arrays_overlap(indicator["fields"], map_keys("_fields")))
            .select(indicator["id"].alias("indicator_id"), *keys, value)
        )

    def _value(self, name: str, get_value: Callable[[str], Column]) -> Column:
        kind = self.kind(name)
        if kind == FORMULA:
            return self._formulas[name].column(get_value)
        if kind == COMPOSITE:
            return total(map(get_value, self._inputs[name]))
        weight_field = lit(self._entries[name]["weight_field"] or None).cast("string")
        return try_divide(_field_value(lit(name), SUM), _field_value(weight_field, SUM))


def _select_by_ids(entries: Column, ids: Column) -> Column:
    """Select array entries by id. ``F.filter`` would re-evaluate ``ids`` for every entry."""
    positions = transform(
        array_distinct(ids), lambda name: array_position(entries["id"], name)
    )
    return array_compact(
        transform(positions, lambda pos: get(entries, pos.cast("int") - 1))
    )


def _field_value(name: Column, kind: str) -> Column:
    value = try_element_at("_fields", name)[kind]
    return (
        coalesce(value, lit(0.0))
        if BASE_KIND_CALCULATIONS[kind].zero_in_formulas
        else value
    )


class Indicators:
    """Evaluator for the ids in the single-column ``requested``, or the whole catalog by default.

    Each input is aggregated by its own kind at any depth, and a name with no catalog entry is
    summed as a raw field. With no facts, sums and stocks default to 0 and other kinds to null.
    Division by zero returns null, and nulls propagate. An indicator is skipped if its formula is
    malformed, it is part of a dependency cycle, or it depends on a skipped indicator.
    """

    def __init__(
        self,
        catalog: DataFrame,
        requested: DataFrame | None = None,
        batch_size: int = BATCH_SIZE,
    ) -> None:
        self._catalog = catalog.select(*DEFINITION_COLUMNS)
        self._batch_size = batch_size
        ids = catalog.select("indicator_id") if requested is None else requested
        self._ids = ids.toDF("indicator_id").dropna().distinct()
        # Collect the whole catalog if it fits in one batch, saving a job per dependency level.
        entries = self._catalog.head(batch_size + 1)
        id_rows = entries if requested is None else self._ids.head(batch_size + 1)
        self._only_batch = None
        if max(len(id_rows), len(entries)) <= batch_size:
            requested_ids = {name for name, *_ in id_rows} - {None}
            self._only_batch = _IndicatorBatch(
                list(requested_ids), {entry[0]: entry for entry in entries}
            )

    def _batches(self) -> Iterator[_IndicatorBatch]:
        ids = checkpoint(self._ids)
        catalog = checkpoint(self._catalog)
        num_batches = max(1, math.ceil(ids.count() / self._batch_size))
        for batch_index in range(num_batches):
            batch_ids = ids.where(
                pmod(xxhash64("indicator_id"), lit(num_batches)) == batch_index
            )
            names = [name for (name,) in batch_ids.collect()]
            yield _IndicatorBatch(names, collect_transitive_entries(catalog, names))

    def _of_each_batch(
        self, build_df: Callable[[_IndicatorBatch], DataFrame]
    ) -> DataFrame:
        if self._only_batch:
            return build_df(self._only_batch)
        return reduce(
            DataFrame.union, (checkpoint(build_df(batch)) for batch in self._batches())
        )

    def _listing(
        self, name: str, get_values: Callable[[_IndicatorBatch, str], Sequence[str]]
    ) -> DataFrame:
        def build_df(batch: _IndicatorBatch) -> DataFrame:
            pairs = [
                (indicator, value)
                for indicator in batch.requested
                for value in get_values(batch, indicator)
            ]
            struct_array = pa.array(
                pairs, pa.struct({"indicator_id": pa.string(), name: pa.string()})
            )
            return self._catalog.sparkSession.createDataFrame(
                pa.Table.from_struct_array(struct_array)
            )

        return self._of_each_batch(build_df)

    @cached_property
    def skipped(self) -> DataFrame:
        """Each ``indicator_id`` that can't be evaluated, with the ``reason``."""
        return self._listing(
            "reason", lambda batch, name: [batch.skipped.get(name)]
        ).dropna()

    @cached_property
    def fields(self) -> DataFrame:
        """Each non-skipped ``indicator_id`` with every raw ``field`` it uses, including weights."""
        return self._listing(
            "field", lambda batch, name: sorted(batch.fields.get(name, ()))
        )

    @cached_property
    def keep_facts_used(self) -> Callable[[DataFrame], DataFrame]:
        """A transform that filters facts to the fields these indicators depend on."""
        if self._only_batch:
            return field(*sorted(set().union(*self._only_batch.fields.values()))).apply
        return make_key_filter(self.fields.select("field"))

    def query(
        self,
        facts: DataFrame,
        groups: Groups = (),
        where: Filter = NO_FILTER,
        values: Mapping[str, Filter] = MappingProxyType({"val": NO_FILTER}),
        only: Column | None = None,
    ) -> DataFrame:
        """Return one row per ``indicator_id`` and group with facts for any of its raw fields.

        ``values`` maps each output column to an extra filter applied to all of the indicator's
        inputs; the column is null if none of the row's facts match. ``only`` restricts each group
        to an array of indicator ids, which may depend on the group keys.
        """
        aggregates = self._per_group(
            facts.transform(self.keep_facts_used), groups, where, values
        )
        aggregates = aggregates if self._only_batch else checkpoint(aggregates)
        results = self._of_each_batch(lambda batch: batch.evaluate(aggregates, only))
        if len(values) == 1:
            return results.drop("_column").withColumnRenamed("_value", *values)
        pivot_columns = [
            F.max(when(col("_column") == n, col("_value"))).alias(n) for n in values
        ]
        return results.groupBy(*results.drop("_column", "_value").columns).agg(
            *pivot_columns
        )

    def _per_group(
        self,
        facts: DataFrame,
        groups: Groups,
        where: Filter,
        values: Mapping[str, Filter],
    ) -> DataFrame:
        """Build ``_fields``, a map from field to aggregates by kind, per group and ``_column``."""
        batch = self._only_batch
        used_kinds = (
            {SUM, *map(batch.kind, batch.fields)} if batch else BASE_KIND_CALCULATIONS
        )
        kinds = {
            kind: value
            for kind, value in BASE_KIND_CALCULATIONS.items()
            if kind in used_kinds
        }
        aggregates = {
            f"_{kind}{i}": calculation.where(value_filter)
            for i, value_filter in enumerate(values.values())
            for kind, calculation in kinds.items()
        }
        per_field = query(facts, aggregates, ["field", *groups], where)
        if DEPTH_COLUMN in per_field.columns:
            per_field = per_field.withColumn(DEPTH_COLUMN, col(DEPTH_COLUMN) - 1)
        variants = [
            {"_column": lit(name)} | {kind: col(f"_{kind}{i}") for kind in kinds}
            for i, name in enumerate(values)
        ]
        keys = per_field.drop("field", *aggregates).columns
        field_map = map_from_entries(collect_list(struct("field", struct(*kinds))))
        return (
            per_field.select("field", *keys, stack(*variants))
            .dropna(subset=SUM)
            .groupBy(*keys, "_column")
            .agg(field_map.alias("_fields"))
        )
