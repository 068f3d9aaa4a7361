"""Jobs that compute indicators from the catalog or keep the catalog up to date."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode

from tallyframe.operators import indicators
from tallyframe.operators.formula_sets import Indicators
from tallyframe.plans.catalog import COMPOSITE, FORMULA
from tallyframe.plans.query import Groups
from tallyframe.session import checkpoint_and_measure
from tallyframe.sources.outputs import Output, Run


def sync_field_catalog(facts: DataFrame, catalog: DataFrame, folder: str) -> Output:
    """Append uncatalogued fields to ``unpublished`` and their sources to ``field_sources``.

    Existing rows are never modified. If the output exists and no field is new, nothing is written.
    """
    output = Output(facts.sparkSession, folder)
    new_fields = indicators.uncatalogued_fields(facts, catalog)
    if output.exists:
        new_fields = new_fields.join(output.read("unpublished"), "field", "left_anti")
    new_fields, count = checkpoint_and_measure(new_fields, F.count("*"))
    if output.exists and not count:
        return output
    with Run(facts.sparkSession, folder) as run:
        run.append("unpublished", new_fields)
        run.append(
            "field_sources",
            new_fields.select("field", explode("sources").alias("source")),
        )
    return run


def compute_indicators(
    facts: DataFrame, catalog: DataFrame, groups: Groups, folder: str
) -> Output:
    """Publish the ``values`` of all base and composite indicators, and report ``unknown_kinds``."""
    with Run(facts.sparkSession, folder) as run:
        run.write("unknown_kinds", indicators.unknown_kinds(catalog))
        run.write("values", indicators.aggregate_indicators(facts, catalog, groups))
    return run


def query_indicators(
    facts: DataFrame,
    indicators: Indicators,
    folder: str,
    groups: Groups = (),
    **options,
) -> Output:
    """Publish the ``values`` from ``Indicators.query``, and ``skipped`` indicators with reasons."""
    with Run(facts.sparkSession, folder) as run:
        run.write("skipped", indicators.skipped)
        run.write("values", indicators.query(facts, groups, **options))
    return run


def compute_formulas(
    facts: DataFrame, catalog: DataFrame, groups: Groups, folder: str
) -> Output:
    """Run ``query_indicators`` for all formulas, summing each raw field regardless of its kind."""
    derived = catalog.where(col("kind").isin(FORMULA, COMPOSITE))
    formula_ids = derived.where(col("kind") == FORMULA).select("indicator_id")
    return query_indicators(facts, Indicators(derived, formula_ids), folder, groups)


def emit_composites(
    facts: DataFrame, catalog: DataFrame, dimensions: Sequence[str], folder: str
) -> Output:
    """Publish the ``facts`` of all composites, and report the excluded ``incomplete_children``."""
    incomplete_children = indicators.composite_children(catalog).select(
        "indicator_id", "field", explode("missing").alias("missing_dimension")
    )
    with Run(facts.sparkSession, folder) as run:
        run.write("incomplete_children", incomplete_children)
        run.write("facts", indicators.composite_rows(facts, catalog, dimensions))
    return run
