"""Streaming queries that incrementally update daily sums and rolled-up facts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when
from pyspark.sql.streaming import StreamingQuery

from tallyframe.model import STORED_KEY
from tallyframe.operators.feeds import (
    FeedConfig,
    aggregate_accepted_facts,
    validate_cells,
    with_clean_dimensions,
)
from tallyframe.operators.matching import canonicalize, reason_or_unmatched
from tallyframe.operators.rejects import aggregate_and_stage, rejected
from tallyframe.operators.rollup import VALUE_MEASURES, roll_up
from tallyframe.plans.filters import ALL_TIME, Interval
from tallyframe.session import checkpoint_and_measure
from tallyframe.sources.datasource import LiveDatasource
from tallyframe.sources.outputs import Output, Run
from tallyframe.streaming.batches import is_new_batch, start

_SUM_MEASURES = {"val": F.sum, "input_rows": F.sum}
_LOAD_MEASURES = {**VALUE_MEASURES, "last_loaded_at": F.max}


def daily_sums(spark: SparkSession, folder: str) -> LiveDatasource:
    """Return the table maintained by ``ingest_feed``."""
    return LiveDatasource(spark, f"{folder}/sums", _SUM_MEASURES)


def ingest_feed(
    stream_df: DataFrame,
    mapping: DataFrame,
    folder: str,
    feed: FeedConfig,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Aggregate incoming feed rows into ``daily_sums`` by canonical location.

    Invalid and ``unmatched`` rows are appended to the ``rejected`` table in ``<folder>/quarantine``.
    """
    if feed.tracer_field or not feed.roll_up:
        raise ValueError(
            "A streamed feed is always summed, so it can't have a tracer field"
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        spark = batch_df.sparkSession
        quarantine_path = f"{folder}/quarantine"
        # The quarantine output is published last, so it acts as the batch's commit marker.
        if not is_new_batch(Output(spark, quarantine_path), batch_id):
            return
        canonical_df = canonicalize(
            with_clean_dimensions(validate_cells(batch_df, feed), feed), mapping
        )
        staged_df = aggregate_and_stage(
            canonical_df.withColumn("reason", reason_or_unmatched()), {"val": F.sum}
        )
        with Run(spark, quarantine_path, batch_id=batch_id) as run:
            run.append("rejected", rejected(staged_df))
            if is_new_batch(sums := daily_sums(spark, folder), batch_id):
                sums.merge(aggregate_accepted_facts(staged_df, feed), batch_id=batch_id)

    return start(stream_df, folder, process_batch, trigger_interval)


def upserted_datasource(spark: SparkSession, folder: str) -> LiveDatasource:
    """Return the datasource maintained by ``upsert_facts``."""
    return LiveDatasource(spark, f"{folder}/datasource", _LOAD_MEASURES)


def upsert_facts(
    facts: DataFrame,
    folder: str,
    date_range: Interval = ALL_TIME,
    key: Sequence[str] = STORED_KEY,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Upsert incoming facts, however late, into the month partitions of ``upserted_datasource``.

    The datasource's ``out_of_range`` note is a running count of facts outside ``date_range``.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        datasource = upserted_datasource(batch_df.sparkSession, folder)
        if not is_new_batch(datasource, batch_id):
            return
        out_of_range_expr = F.sum(
            when(~date_range.holds(col("real_date")), col("val_count"))
        )
        rollup_df, batch_out_of_range = checkpoint_and_measure(
            roll_up(batch_df, key, _LOAD_MEASURES), out_of_range_expr
        )
        total_out_of_range = datasource.notes.get("out_of_range", 0) + (
            batch_out_of_range or 0
        )
        datasource.merge(
            date_range.apply(rollup_df),
            batch_id=batch_id,
            out_of_range=total_out_of_range,
        )

    # Prune columns up front, since a projection inside a micro-batch isn't pushed down to the scan.
    pruned_df = facts.select(*key, "val", col("loaded_at").alias("last_loaded_at"))
    return start(pruned_df, folder, process_batch, trigger_interval)
