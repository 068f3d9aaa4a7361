"""Jobs that derive new facts from one or more sources."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame

from tallyframe.jobs.common import BadInputError
from tallyframe.model import LOCATION_LEVELS
from tallyframe.operators import datasets, timeseries
from tallyframe.session import checkpoint
from tallyframe.sources.delimited import write_csv
from tallyframe.sources.outputs import Output, Run


def resample_source(
    facts: DataFrame,
    folder: str,
    fields: Sequence[str],
    dimensions: Sequence[str],
    last_date: date,
    closing_dates: DataFrame | None = None,
) -> Output:
    """Publish a source's ``facts`` resampled daily, keeping the originals in ``reported``.

    When rerun on its own output, it resamples from the originally reported facts.
    """
    with Run(facts.sparkSession, folder) as run:
        run.write("reported", timeseries.drop_forward_filled(facts))
        run.write(
            "facts",
            timeseries.resample_daily(
                facts, fields, dimensions, last_date, closing_dates
            ),
        )
    return run


def count_line_list(
    cases: DataFrame,
    folder: str,
    dimensions: Sequence[str],
    count_field: str,
    cumulative_field: str,
) -> Output:
    """Publish daily and cumulative ``counts``, plus a long-format ``csv`` feed for ingestion."""
    with Run(cases.sparkSession, folder) as run:
        counts = run.save(
            "counts",
            timeseries.count_line_list(
                cases, dimensions, count_field, cumulative_field
            ),
        )
        run.write("csv", counts.withColumnRenamed("real_date", "date"), write_csv)
    return run


def accumulate_rows(df: DataFrame, folder: str, start: date, today: date) -> Output:
    """Publish ``rows`` repeated daily from their date, or from ``start``, through ``today``."""
    with Run(df.sparkSession, folder) as run:
        run.write("rows", timeseries.cumulative_rows(df, start, today))
    return run


def merge_sources(
    dated_df: DataFrame,
    undated_df: DataFrame,
    folder: str,
    location_cols: Sequence[str] = LOCATION_LEVELS,
    allow_shared_fields: bool = False,
) -> Output:
    """Publish the ``merged`` facts, and report ``shared_fields`` and ``places_without_dates``.

    Raises ``BadInputError`` if multiple sources report the same field, unless
    ``allow_shared_fields`` is set.
    """
    dated_df = checkpoint(
        datasets.sum_by_source(dated_df, [*location_cols, "real_date"])
    )
    undated_df = checkpoint(datasets.sum_by_source(undated_df, location_cols))
    shared_fields = datasets.shared_fields(
        dated_df.drop("real_date").unionByName(undated_df)
    )
    if not allow_shared_fields and (conflict := shared_fields.first()):
        raise BadInputError(
            f"Field {conflict['field']} is reported by {conflict['sources']}"
        )
    with Run(dated_df.sparkSession, folder) as run:
        run.write("shared_fields", shared_fields.select("field", "sources"))
        run.write(
            "places_without_dates",
            datasets.places_without_dates(dated_df, undated_df, location_cols),
        )
        run.write("merged", datasets.merge_sources(dated_df, undated_df, location_cols))
    return run
