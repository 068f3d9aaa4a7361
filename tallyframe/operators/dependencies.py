"""Dependency resolution for the derived indicators in a catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    col,
    collect_list,
    count,
    count_if,
    explode,
    isnull,
    lit,
    regexp_extract_all,
    sort_array,
    when,
)

from tallyframe.plans.catalog import COMPOSITE, FORMULA
from tallyframe.plans.formulas import NAME_PATTERN
from tallyframe.session import checkpoint_and_measure

_INFINITE_STEPS = float("inf")


def derived_indicators(catalog: DataFrame) -> DataFrame:
    """Return formula and composite indicators with an array of their direct ``inputs``."""
    formula_refs = regexp_extract_all("formula", lit(NAME_PATTERN), 0)
    inputs = when(col("kind") == FORMULA, formula_refs).otherwise(
        array_compact("children.field")
    )
    derived = catalog.where(col("kind").isin(FORMULA, COMPOSITE))
    return derived.select("indicator_id", array_distinct(inputs).alias("inputs"))


def transitive_closure(edges: DataFrame) -> DataFrame:
    """Return each reachable (``origin``, ``target``) pair with its longest path length, ``steps``.

    A path through a cycle has infinite length. Each iteration self-joins the paths found so far
    (path doubling), so the number of iterations is logarithmic in the depth of the graph.
    """
    steps = col("steps")
    convergence_metrics = array(
        count("*"),
        count_if(steps == _INFINITE_STEPS),
        F.sum(when(steps < _INFINITE_STEPS, steps)),
    )
    paths, state = checkpoint_and_measure(
        edges.withColumn("steps", lit(1.0)), convergence_metrics
    )
    while True:
        extended_paths = paths.toDF("origin", "via", "before").join(
            paths.toDF("via", "target", "after"), "via"
        )
        all_paths = paths.union(
            extended_paths.select("origin", "target", col("before") + col("after"))
        )
        max_steps = when(col("origin") == col("target"), _INFINITE_STEPS).otherwise(
            F.max(steps)
        )
        previous_state = state
        paths, state = checkpoint_and_measure(
            all_paths.groupBy("origin", "target").agg(max_steps.alias("steps")),
            convergence_metrics,
        )
        if state == previous_state:
            return paths


def indicator_dependencies(catalog: DataFrame) -> DataFrame:
    """Return each derived indicator's ``raw_fields``, ``cyclic`` flag and ``depth`` if acyclic."""
    derived = derived_indicators(catalog).toDF("origin", "inputs")
    paths = transitive_closure(
        derived.select("origin", explode("inputs").alias("target"))
    )
    derived_flags = derived.select(
        col("origin").alias("target"), lit(True).alias("derived")
    )
    is_cyclic = count_if(col("steps") == _INFINITE_STEPS) > 0
    max_derived_steps = F.max(when(col("derived"), col("steps")).otherwise(0))
    raw_fields = collect_list(when(isnull("derived"), col("target")))
    return (
        derived.join(paths.join(derived_flags, "target", "left"), "origin", "left")
        .groupBy(col("origin").alias("indicator_id"))
        .agg(
            sort_array(raw_fields).alias("raw_fields"),
            is_cyclic.alias("cyclic"),
            when(~is_cyclic, max_derived_steps + 1).cast("int").alias("depth"),
        )
    )
