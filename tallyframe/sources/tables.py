"""Read a deployment's Parquet tables. Explicit schemas avoid a schema inference job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallyframe.model import LOCATION_LEVELS
from tallyframe.sources.versions import file_size

# Typical size of a Parquet row group, the smallest unit that a task can read.
_ROW_GROUP_BYTES = 128 * 2**20


def text_columns(*names: str) -> str:
    """Return a DDL schema fragment that declares the given columns as strings."""
    return ", ".join(f"`{name}` string" for name in names)


_PATH = text_columns(*LOCATION_LEVELS)

SCHEMAS = {
    "indicator_facts": f"""
        real_date date, source string, field string, val double, {_PATH}, facility string,
        age_group string, sex string, risk_factors array<string>, patient_id bigint,
        risk_blob string, loaded_at timestamp""",
    "file_lines": "file_path string, line_no bigint, folder string, line string",
    "gazetteer": f"""
        entry_no bigint, {_PATH}, lat double, lon double, aliases array<string>,
        code_short string, code_long string""",
    "location_mapping": "entry_no bigint, "
    + text_columns(
        *(
            f"{prefix}_{level}"
            for prefix in ("clean", "canonical")
            for level in LOCATION_LEVELS
        )
    ),
    "code_lists": "entry_no bigint, list_name string, code string, title string",
    "indicator_catalog": """
        indicator_id string, label string, group_name string, kind string, weight_field string,
        formula string, children array<struct<field: string, age_group: string, sex: string>>,
        required_dimensions array<string>""",
    "custom_indicators": """
        entry_no bigint, indicator_id string, label string, kind string, weight_field string,
        formula string, children array<struct<field: string, age_group: string, sex: string>>""",
    "alert_definitions": """
        alert_id bigint, user_id bigint, title string, time_granularity string,
        dimension_name string, left_field string, right_field string,
        checks array<struct<kind: string, operation: string, threshold: double>>,
        filters array<struct<dimension: string, members: array<string>, invert: boolean>>""",
    "alert_notifications": """
        notification_id bigint, alert_id bigint, dimension_value string, query_interval string,
        generation_date string, reported_val string, compared_val string""",
    "access_policies": """
        policy_id bigint, user_id bigint,
        filters array<struct<dimension: string, include_values: array<string>,
                             exclude_values: array<string>, all_values: boolean>>""",
}


def table_path(folder: str, name: str) -> str:
    """Return the path of the named table in ``folder``."""
    return f"{folder}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a table by name. Raw deliveries use schema inference to expose missing columns."""
    reader = spark.read.schema(SCHEMAS[name]) if name in SCHEMAS else spark.read
    return reader.parquet(table_path(folder, name))


def read_table_repartitioned(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a table for expensive per-row work, repartitioning it if it is a single small file."""
    df = read_table(spark, folder, name)
    size = file_size(spark, table_path(folder, name))
    is_small_file = size is not None and size <= _ROW_GROUP_BYTES
    return (
        df.repartition(spark.sparkContext.defaultParallelism) if is_small_file else df
    )


def read_facts(spark: SparkSession, folder: str) -> DataFrame:
    """Read the fact table."""
    return read_table(spark, folder, "indicator_facts")


def read_landed_lines(
    spark: SparkSession, folder: str, landing_folder: str
) -> DataFrame:
    """Read the numbered lines of the text files in one landing zone folder."""
    lines = read_table(spark, folder, "file_lines")
    return lines.where(col("folder") == landing_folder).drop("folder")
