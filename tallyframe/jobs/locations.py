"""Jobs that maintain the gazetteer and location mapping and apply them to base rows."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    isnotnull,
    lit,
    substring,
    trim,
    when,
)

from tallyframe.functions.text import blank_to_null
from tallyframe.jobs.common import BadInputError, quarantine
from tallyframe.model import DIMENSIONS, LOCATION_LEVELS
from tallyframe.operators import matching, names, places
from tallyframe.operators.joins import as_lookup
from tallyframe.operators.ordering import with_row_numbers
from tallyframe.operators.profiling import summarize_facts
from tallyframe.operators.rejects import accepted
from tallyframe.sources import json_rows
from tallyframe.sources.outputs import Output, Run

# An unknown municipality is coded as the two-digit state code plus four zeros. The federal
# district (53) has a single municipality, so all of its codes resolve to that one.
UNKNOWN_MUNICIPALITY = "0000"
FEDERAL_DISTRICT = "53"
FEDERAL_MUNICIPALITY = "530010"


def with_municipality_path(df: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """Trim each row's ``municipality_code``, and add its canonical path and the ``match_rule``."""
    code = col("municipality_code")
    fallback = when(code.startswith(FEDERAL_DISTRICT), FEDERAL_MUNICIPALITY).otherwise(
        concat(substring(code, 1, 2), lit(UNKNOWN_MUNICIPALITY))
    )
    return matching.match_place_codes(_with_trimmed_code(df), code, gazetteer, fallback)


def _with_trimmed_code(df: DataFrame) -> DataFrame:
    return df.withColumn("municipality_code", blank_to_null(trim("municipality_code")))


def match_municipality_codes(
    records: DataFrame, gazetteer: DataFrame, folder: str
) -> Output:
    """Publish each ``source``'s codes and paths as ``locations``; report ``unmatched`` codes."""
    grouped = _with_trimmed_code(records).groupBy("source", "municipality_code")
    resolved_df = with_municipality_path(
        grouped.agg(count("*").alias("records")), gazetteer
    )
    with Run(records.sparkSession, folder) as run:
        locations = run.save("locations", resolved_df)
        run.write(
            "unmatched",
            locations.where("match_rule = 'unmatched'").drop(*LOCATION_LEVELS),
        )
    return run


def canonicalize_base_rows(
    lines: DataFrame,
    mapping: DataFrame,
    gazetteer: DataFrame,
    folder: str,
    dimensions: Sequence[str] = DIMENSIONS,
    stop_on: Collection[str] = (),
    nested: bool = False,
    lines_per_shard: int = json_rows.LINES_PER_SHARD,
) -> Output:
    """Publish base rows with canonical locations and coordinates as ``rows`` and JSON ``shards``.

    Invalid lines go to ``rejected`` with reason ``malformed``, ``bad_date``, ``no_data`` or
    ``unmatched``. ``digest`` summarizes each field's count and dates.
    """
    coordinates = as_lookup(places.deduplicate_places(gazetteer).drop("entry_no"))
    resolved_df = matching.canonicalize(
        json_rows.parse_base_rows(lines, dimensions), mapping
    )
    validated_df = (
        places.attach_metadata(resolved_df, coordinates)
        .withColumn("reason", matching.reason_or_unmatched())
        .withColumn("line", when(isnotnull("reason"), col("line")))
        .drop("matched")
    )
    write_shards = partial(json_rows.write_json_lines, lines_per_shard=lines_per_shard)
    with Run(lines.sparkSession, folder) as run:
        df = run.save("rows", validated_df)
        quarantine(
            run, df.where(isnotnull("reason")).select(*lines.columns, "reason"), stop_on
        )
        fact_rows = json_rows.to_fact_rows(
            accepted(df), [*dimensions, "lat", "lon"], nested
        )
        run.write("shards", fact_rows, write_shards)
        run.write(
            "digest",
            summarize_facts(
                json_rows.explode_data_map(accepted(df)), ["source", "field"]
            ),
        )
    return run


def match_location_aliases(
    df: DataFrame, mapping: DataFrame, gazetteer: DataFrame, folder: str
) -> Output:
    """Match unmapped ``paths`` by alias; publish ``new_mapping_rows`` and ``unmatched`` paths."""
    resolved_df = names.match_aliases(
        matching.find_unmapped_paths(df, mapping), gazetteer
    )
    max_entry_no = coalesce(mapping.agg(F.max("entry_no")).scalar(), lit(0))
    with Run(df.sparkSession, folder) as run:
        paths = run.save("paths", resolved_df)
        run.write("unmatched", paths.where("NOT matched"))
        new_entries = (
            with_row_numbers(paths.where("matched"), LOCATION_LEVELS)
            .withColumn("entry_no", max_entry_no + col("row_no"))
            .withColumnsRenamed({level: f"clean_{level}" for level in LOCATION_LEVELS})
        )
        run.write("new_mapping_rows", new_entries.select(*mapping.columns))
    return run


def audit_location_mapping(
    mapping: DataFrame, folder: str, stop_on_conflict: bool = False
) -> Output:
    """Publish an ``audit`` of every cleaned path, its ``totals`` and the ``problems`` to fix."""
    with Run(mapping.sparkSession, folder) as run:
        audit = run.save("audit", matching.audit_mapping(mapping))
        if stop_on_conflict and (
            path := audit.where("conflict").select(*LOCATION_LEVELS).first()
        ):
            raise BadInputError(
                f"The mapping has conflicting matches for {tuple(path)}"
            )
        run.write("totals", audit.groupBy("match_level", "success").count())
        run.write("problems", audit.where("conflict OR NOT success"))
    return run


def build_location_metadata(
    gazetteer: DataFrame, folder: str, overwrite: bool = False
) -> Output:
    """Publish ``metadata`` for all locations, and report coordinate conflicts in ``refused``."""
    with Run(gazetteer.sparkSession, folder) as run:
        run.write(
            "refused", places.find_coordinate_conflicts(gazetteer, overwrite=overwrite)
        )
        run.write("metadata", places.location_metadata(gazetteer, overwrite=overwrite))
    return run


def build_location_nodes(gazetteer: DataFrame, folder: str) -> Output:
    """Publish the location hierarchy's ``nodes``, and report ``orphans`` below the top level."""
    with Run(gazetteer.sparkSession, folder) as run:
        nodes = run.save("nodes", places.location_nodes(gazetteer))
        run.write("orphans", nodes.where("type_id > 0 AND parent_id = node_id"))
    return run
