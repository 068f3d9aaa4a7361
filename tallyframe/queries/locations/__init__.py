"""Queries that build canonical locations and match source locations to them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnull, lit

from tallyframe.jobs import locations
from tallyframe.jobs.deaths import place_code
from tallyframe.model import LOCATION_LEVELS
from tallyframe.operators import matching, names, trees
from tallyframe.session import new_scratch_path
from tallyframe.sources.json_rows import explode_data_map
from tallyframe.sources.tables import read_landed_lines, read_table

SITE_TYPES = dict(enumerate(["nation", *LOCATION_LEVELS, "facility"], start=1))


def match_municipality_codes(spark: SparkSession, tables: str) -> DataFrame:
    """Map residence municipality codes in case and death records to canonical location paths."""
    cases = read_table(spark, tables, "case_reports").select(lit("cases"), "co_mun_res")
    deaths = read_table(spark, tables, "death_records").select(
        lit("deaths"), place_code("residence")
    )
    records = cases.union(deaths).toDF("source", "municipality_code")
    gazetteer = read_table(spark, tables, "gazetteer")
    output = locations.match_municipality_codes(
        records, gazetteer, new_scratch_path(spark, "place-codes")
    )
    return output.read("locations").select(
        *records.columns, "match_rule", *LOCATION_LEVELS, "records"
    )


def canonicalize_base_rows(spark: SparkSession, tables: str) -> DataFrame:
    """Flatten base rows with mapped locations into facts with canonical paths and coordinates."""
    output = locations.canonicalize_base_rows(
        read_landed_lines(spark, tables, "base_rows"),
        read_table(spark, tables, "location_mapping"),
        read_table(spark, tables, "gazetteer"),
        new_scratch_path(spark, "canonical-rows"),
    )
    return explode_data_map(output.read("rows").where(isnull("reason"))).select(
        "file_path",
        "line_no",
        "field",
        "real_date",
        "source",
        *LOCATION_LEVELS,
        "sex",
        "lat",
        "lon",
        "val",
    )


def canonicalize_flat_dimensions(spark: SparkSession, tables: str) -> DataFrame:
    """Return the raw, cleaned and canonical forms of each sex and age group value in the feed."""
    feed_rows = read_table(spark, tables, "feed_rows")
    code_lists = read_table(spark, tables, "code_lists")
    return matching.flat_dimension_values(feed_rows, code_lists, ["sex", "age_group"])


def match_location_aliases(spark: SparkSession, tables: str) -> DataFrame:
    """Resolve the feed's unmapped locations by name or alias where possible."""
    output = locations.match_location_aliases(
        read_table(spark, tables, "feed_rows"),
        read_table(spark, tables, "location_mapping"),
        read_table(spark, tables, "gazetteer"),
        new_scratch_path(spark, "aliases"),
    )
    return output.read("paths")


def suggest_location_matches(spark: SparkSession, tables: str) -> DataFrame:
    """Suggest the five most similar canonical municipalities for each unmatched feed location."""
    mapping = read_table(spark, tables, "location_mapping")
    unmapped_paths = matching.find_unmapped_paths(
        read_table(spark, tables, "feed_rows"), mapping
    )
    return names.suggest_matches(
        unmapped_paths, read_table(spark, tables, "gazetteer"), "municipality"
    )


def audit_location_mapping(spark: SparkSession, tables: str) -> DataFrame:
    """Return one match per cleaned path in the manual mapping, flagging conflicts and failures."""
    mapping = read_table(spark, tables, "location_mapping")
    return locations.audit_location_mapping(
        mapping, new_scratch_path(spark, "audit")
    ).read("audit")


def build_location_metadata(spark: SparkSession, tables: str) -> DataFrame:
    """Build a table of IDs and coordinates for each location and its ancestors."""
    gazetteer = read_table(spark, tables, "gazetteer")
    output = locations.build_location_metadata(
        gazetteer, new_scratch_path(spark, "places")
    )
    return output.read("metadata")


def build_location_nodes(spark: SparkSession, tables: str) -> DataFrame:
    """Build an adjacency list linking each location to its parent."""
    gazetteer = read_table(spark, tables, "gazetteer")
    return locations.build_location_nodes(
        gazetteer, new_scratch_path(spark, "nodes")
    ).read("nodes")


def flatten_site_tree(spark: SparkSession, tables: str) -> DataFrame:
    """Flatten the site registry, adding each node's ancestor names from nation to facility."""
    nodes = trees.parse_nodes(read_landed_lines(spark, tables, "site_nodes"))
    return trees.flatten_tree(nodes, SITE_TYPES)
