"""Read file streams and process each micro-batch exactly once.

The streams keep their history in month-partitioned tables instead of Spark's state store. Reports
arrive months late, so no watermark could safely expire that history. Only the open days of
``closing`` are kept in the state store.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tallyframe.sources.datasource import Datasource
from tallyframe.sources.delimited import DIALECT
from tallyframe.sources.outputs import Output


def read_file_stream(
    spark: SparkSession,
    pattern: str,
    schema: str,
    file_format: str = "parquet",
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream the files that match ``pattern`` as they arrive, oldest first."""
    reader = spark.readStream.schema(schema).format(file_format)
    if file_format == "csv":
        reader = reader.options(enforceSchema=False, **DIALECT)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.load(pattern)


def start(
    stream_df: DataFrame,
    folder: str,
    process_batch: Callable[[DataFrame, int], None],
    trigger_interval: str | None,
) -> StreamingQuery:
    """Start a ``foreachBatch`` query with a trigger interval such as "10 minutes".

    Without an interval, the query processes all available data and then stops.
    """
    writer = stream_df.writeStream.foreachBatch(process_batch).option(
        "checkpointLocation", f"{folder}/progress"
    )
    return writer.trigger(
        processingTime=trigger_interval, availableNow=None if trigger_interval else True
    ).start()


def is_new_batch(table: Output | Datasource, batch_id: int) -> bool:
    """Return whether a batch is unprocessed. Its ID is committed atomically with its rows."""
    return table.notes.get("batch_id", -1) < batch_id
