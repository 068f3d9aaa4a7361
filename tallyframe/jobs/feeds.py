"""Jobs that ingest long- and wide-format feeds."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, create_map, lit

from tallyframe.jobs.common import quarantine, write_base_rows
from tallyframe.model import LOCATION_LEVELS
from tallyframe.operators.feeds import (
    FeedConfig,
    aggregate_accepted_facts,
    validate_cells,
    distinct_locations,
    with_clean_dimensions,
)
from tallyframe.operators.rejects import aggregate_and_stage, rejected
from tallyframe.sources.outputs import Output, Run

# The national feed is in long format; values may contain thousands separators and percent signs.
NATIONAL_FEED = FeedConfig(
    source="feed", prefix="feed", date_column="report_date", value_noise="[,%]"
)
NATIONAL_FEED_COLUMNS = (
    *LOCATION_LEVELS,
    "sex",
    "age_group",
    "report_date",
    "field",
    "val",
)


def ingest_feed(
    df: DataFrame,
    folder: str,
    feed: FeedConfig = NATIONAL_FEED,
    stop_on: Collection[str] = (),
) -> Output:
    """Publish a feed as ``facts`` and ``base_rows``, with cleaned location names.

    Also writes the ``rejected`` rows, the distinct ``fields``, and the raw and cleaned
    ``locations`` that still need matching to canonical ones.
    """
    cells = aggregate_and_stage(
        validate_cells(df, feed), {"val": F.sum} if feed.roll_up else {}
    )
    with Run(df.sparkSession, folder) as run:
        quarantine(run, rejected(cells), stop_on)
        run.write("locations", distinct_locations(cells, feed))
        facts = run.save(
            "facts", aggregate_accepted_facts(with_clean_dimensions(cells, feed), feed)
        )
        if not feed.roll_up:
            facts = facts.withColumn("data", create_map("field", "val")).drop(
                "field", "val"
            )
        write_base_rows(run, facts, feed.key)
    return run


def report_rejects(
    df: DataFrame,
    folder: str,
    feed: FeedConfig = NATIONAL_FEED,
    stop_on: Collection[str] = (),
    file_column: str = "file_name",
) -> Output:
    """Publish per-file counts and shares of validation ``outcomes``, and the ``rejected`` rows."""
    cells = aggregate_and_stage(
        validate_cells(df, feed).select(f"raw.{file_column}", "reason", "raw"), {}
    )
    outcome = coalesce("reason", lit("accepted")).alias("outcome")
    counts = cells.groupBy(file_column, outcome).agg(
        F.sum("input_rows").alias("row_count")
    )
    share = col("row_count") / F.sum("row_count").over(Window.partitionBy(file_column))
    with Run(df.sparkSession, folder) as run:
        quarantine(run, rejected(cells), stop_on)
        run.write("outcomes", counts.withColumn("share", share))
    return run
