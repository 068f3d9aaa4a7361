"""Summarize the data a run ingested and compare it with the previous run."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull, lit, rand
from pyspark.sql.types import NumericType

from tallyframe.model import LOCATION_LEVELS
from tallyframe.operators.datasets import new_rows
from tallyframe.operators.profiling import summarize_run
from tallyframe.sources.delimited import flatten_for_csv, write_csv
from tallyframe.sources.json_rows import parse_base_rows, explode_data_map
from tallyframe.sources.outputs import Output, Run


def record_run(
    lines: DataFrame, mapping: DataFrame, folder: str, run_time: datetime
) -> DataFrame:
    """Append a summary of the base rows to ``history`` and return it. Idempotent per run."""
    spark = lines.sparkSession
    is_current_run = col("run_time") == run_time
    history = Output(spark, folder)
    if not history.exists or history.read("history").where(is_current_run).isEmpty():
        valid_rows = parse_base_rows(lines, LOCATION_LEVELS).where(
            isnull("reason") & col("source").isNotNull()
        )
        summary = summarize_run(explode_data_map(valid_rows), mapping)
        with Run(spark, folder) as history:
            history.append("history", summary.withColumn("run_time", lit(run_time)))
    return history.read("history").where(is_current_run).drop("run_time")


def compare_runs(
    previous: DataFrame,
    current: DataFrame,
    folder: str,
    sample_size: int = 100,
    seed: int = 0,
) -> Output:
    """Publish ``new_rows``, their ``summary`` statistics and a random CSV ``sample``.

    If there is no previous run, every row is new, so the summary and sample are skipped.
    """
    with Run(current.sparkSession, folder) as run:
        added = run.save("new_rows", new_rows(previous, current))
        if not previous.isEmpty():
            numeric_columns = [
                field.name
                for field in added.schema
                if isinstance(field.dataType, NumericType)
            ]
            run.write("summary", added.select(*numeric_columns).summary())
            sample = (
                added.withColumn("_draw", rand(seed))
                .orderBy("_draw")
                .limit(sample_size)
            )
            run.write("sample", flatten_for_csv(sample.drop("_draw")), write_csv)
    return run
