"""Jobs that ingest CSV deliveries: report per file, quarantine bad records and merge the rest."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_if, isnotnull, size

from tallyframe.jobs.common import quarantine
from tallyframe.session import stage
from tallyframe.sources.delimited import is_csv, read_csv, read_delivery, write_csv
from tallyframe.sources.deliveries import Delivery
from tallyframe.sources.outputs import Output, Run

MERGED_DELIMITER = ";"


def _validate_and_report(
    run: Run, delivery: Delivery, columns: Sequence[str], stop_on: Collection[str]
) -> DataFrame:
    """Write the ``files`` report and the ``rejected`` records, and return the valid records."""
    records = stage(delivery.read(columns))
    is_rejected = isnotnull("reason")
    quarantine(
        run, records.where(is_rejected).select("file_path", "raw", "reason"), stop_on
    )
    counts = records.groupBy("file_path").agg(
        count("*").alias("records"),
        count_if(is_rejected).alias("rejected"),
        count_if(~is_rejected & (size("surplus_cells") > 0)).alias("with_surplus"),
    )
    run.write("files", delivery.files.join(counts, "file_path", "left").fillna(0))
    return records.where(~is_rejected)


def load_delivery(
    spark: SparkSession,
    pattern: str,
    columns: Sequence[str] | None,
    folder: str,
    stop_on: Collection[str] = (),
    **csv_options,
) -> DataFrame:
    """Read files like ``read_delivery``, but quarantine malformed CSV records instead of failing.

    For CSV input, publishes ``files`` and ``rejected`` as ``merge_deliveries`` does. Records with
    extra cells are kept and counted in ``files``. Every file must contain ``columns``; if none are
    specified, all CSV columns are read.
    """
    if not is_csv(pattern):
        return read_delivery(spark, pattern, columns, **csv_options)
    delivery = Delivery(spark, pattern, **csv_options)
    delivery.require(columns or ())
    with Run(spark, folder) as run:
        valid_df = _validate_and_report(
            run, delivery, columns or delivery.all_columns(), stop_on
        )
    return valid_df.select("row.*")


def merge_deliveries(
    spark: SparkSession,
    pattern: str | Sequence[str],
    folder: str,
    columns: Sequence[str] | None = None,
    stop_on: Collection[str] = (),
    **csv_options,
) -> Output:
    """Merge CSV files with mixed encodings, delimiters and schemas, keeping all columns by default.

    Output tables:

    - ``merged``: gzipped, semicolon-delimited UTF-8 CSV. Each record has its ``file_path``, the
      selected columns, and a ``surplus`` flag, true if cells beyond the header were dropped.
    - ``rejected``: the ``file_path``, ``raw`` bytes and ``reason`` of each malformed record.
    - ``files``: each file's ``encoding``, ``delimiter`` and ``columns``, plus counts of all
      ``records``, ``rejected`` records, and valid records with extra cells (``with_surplus``).
    """
    delivery = Delivery(spark, pattern, **csv_options)
    with Run(spark, folder) as run:
        valid_df = _validate_and_report(
            run, delivery, columns or delivery.all_columns(), stop_on
        )
        merged_df = valid_df.selectExpr(
            "file_path", "row.*", "size(surplus_cells) > 0 AS surplus"
        )
        writer = partial(write_csv, delimiter=MERGED_DELIMITER, compression="gzip")
        run.write("merged", merged_df, writer)
    return run


def read_merged(output: Output) -> DataFrame:
    """Read the ``merged`` table from ``merge_deliveries``. Each small file is read by one task."""
    paths = output.paths("merged")
    schema = output.schema("merged")
    return read_csv(
        output.spark, paths, schema, MERGED_DELIMITER, line_breaks_in_cells=True
    )
