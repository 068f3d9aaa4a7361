"""Shared steps for ingestion jobs."""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tallyframe.operators.feeds import distinct_fields
from tallyframe.sources.json_rows import (
    to_base_rows,
    explode_data_map,
    write_json_lines,
)
from tallyframe.sources.outputs import Run


class BadInputError(ValueError):
    """Raised when invalid input aborts a job. Nothing has been published."""


def quarantine(run: Run, df: DataFrame, stop_on: Collection[str] = ()) -> None:
    """Write rows to the ``rejected`` table and their counts by ``reason`` to ``rejected_counts``.

    The run fails if any rejection reason is in ``stop_on``.
    """

    def write_and_check_rejects() -> None:
        rejected_df = run.save("rejected", df)
        counts = run.save("rejected_counts", rejected_df.groupBy("reason").count())
        if stop_on and (
            fatal_row := counts.where(col("reason").isin(*stop_on)).first()
        ):
            reason, count = fatal_row
            (path,) = run.paths("rejected")
            raise BadInputError(f"{count} rows were rejected as {reason}: see {path}")

    run.meanwhile(write_and_check_rejects)


def write_base_rows(
    run: Run, df: DataFrame, dimensions: Sequence[str], suffix: str = ""
) -> None:
    """Write facts, or rows with a ``data`` map, as ``base_rows``, and list their ``fields``."""
    run.write(f"base_rows{suffix}", to_base_rows(df, dimensions), write_json_lines)
    run.write(
        f"fields{suffix}",
        distinct_fields(explode_data_map(df) if "data" in df.columns else df),
    )
