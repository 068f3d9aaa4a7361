"""Finalize daily aggregates of a fact stream: results are released once, and then corrected.

Aggregates for open days live in Spark's state store. The watermark follows ``loaded_at``, and a
day's state times out when the watermark reaches its closing time. The state therefore holds only
days within the grace period, and a fact with a far-future ``real_date`` cannot close any day.
"""

from __future__ import annotations

import sys
from collections.abc import Iterable, Iterator, Sequence
from datetime import UTC, datetime, timedelta

import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    col,
    collect_set,
    date_from_unix_date,
    from_json,
    least,
    lit,
    pmod,
    struct,
    to_json,
    unix_date,
    unix_millis,
    when,
)
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from tallyframe.model import MONTH_COLUMN
from tallyframe.operators.rows import blanks_to_null
from tallyframe.session import checkpoint_and_measure
from tallyframe.sources.datasource import LiveDatasource
from tallyframe.sources.outputs import Output, Run
from tallyframe.streaming.batches import is_new_batch, start

# Pickle this module by value so it doesn't need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

RELEASED = "released"
CORRECTIONS = "corrections"
PROVISIONAL = "provisional"
GRACE_PERIOD = timedelta(days=7)

_MEASURES = {"val": F.sum, "facts": F.sum}
_MILLISECOND = timedelta(milliseconds=1)
# Close to the maximum timestamp that pandas can represent.
_MAX_TIMESTAMP = datetime(2262, 1, 1, tzinfo=UTC)
# A part is a hash bucket of one day's keys, which share a state entry.
_STATE_KEY = ["day", "closes_at", "part"]
_OUTPUT_SCHEMA = "day int, part int, kind string, key string, val double, facts long"
_STATE_SCHEMA = "keys array<string>, vals array<double>, facts array<long>"


def _preaggregate_batches(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Sum each Arrow batch, as Spark does no partial aggregation before custom stateful logic."""
    for batch in batches:
        keys = batch.drop_columns(list(_MEASURES)).column_names
        sums = (
            pa.table(batch)
            .group_by(keys, False)
            .aggregate([(n, "sum") for n in _MEASURES])
        )
        yield from sums.rename_columns([*keys, *_MEASURES]).to_batches()


def _update_day_state(
    part: tuple[int, int, int], arrivals: Iterable[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    """Process new partial sums or a timeout for one bucket of a day, and emit its aggregates."""
    day, closes_at, bucket = map(int, part)
    is_open = state.getCurrentWatermarkMs() < closes_at
    on_time = (
        {key: (val, count) for key, val, count in zip(*state.get)}
        if state.exists
        else {}
    )
    late = {}
    for sums in arrivals:
        columns = (sums[name].tolist() for name in ("key", "is_on_time", *_MEASURES))
        for key, is_on_time, val, count in zip(*columns):
            totals = on_time if is_open and is_on_time else late
            running_sum, running_count = totals.get(key, (0.0, 0))
            totals[key] = running_sum + val, running_count + count

    if is_open and on_time:
        state.update((list(on_time), *map(list, zip(*on_time.values()))))
        # Timeouts fire only after the watermark passes them, but a day must close at closes_at.
        state.setTimeoutTimestamp(closes_at - 1)
    elif state.exists:
        state.remove()
    by_kind = {PROVISIONAL if is_open else RELEASED: on_time, CORRECTIONS: late}
    rows = [
        (day, bucket, kind, key, *sums)
        for kind in by_kind
        for key, sums in by_kind[kind].items()
    ]
    yield pd.DataFrame(rows, columns=["day", "part", "kind", "key", *_MEASURES])


def _aggregate_with_state(
    facts: DataFrame, key_cols: Sequence[str], grace: timedelta, num_buckets: int
) -> DataFrame:
    """Return a stream of daily aggregates, each tagged with its ``kind``."""
    day = unix_date("real_date")
    key_json = to_json(struct(*key_cols))
    closes_at = (day.cast("long") + 1) * (
        timedelta(days=1) // _MILLISECOND
    ) + grace // _MILLISECOND
    keyed_df = blanks_to_null(facts, key_cols).select(
        day.alias("day"),
        closes_at.alias("closes_at"),
        pmod(F.hash(*key_cols), lit(num_buckets)).alias("part"),
        key_json.alias("key"),
        (unix_millis("loaded_at") < closes_at).alias("is_on_time"),
        col("val").cast("double"),
        lit(1).cast("long").alias("facts"),
    )
    # Spark drops rows whose event time is behind the watermark. To keep late data, derive the
    # watermark from a branch that emits no rows, and give the sums a far-future event time.
    max_time = lit(_MAX_TIMESTAMP)
    watermark_df = facts.select(
        least("loaded_at", max_time - _MILLISECOND).alias("time")
    )
    partial_sums = keyed_df.mapInArrow(
        _preaggregate_batches, keyed_df.schema.toNullable()
    ).withColumn("time", max_time)
    aggregates = (
        watermark_df.withWatermark("time", "0 seconds")
        .where(col("time") == max_time)
        .unionByName(partial_sums, allowMissingColumns=True)
        .groupBy(*_STATE_KEY)
        .applyInPandasWithState(
            _update_day_state,
            _OUTPUT_SCHEMA,
            _STATE_SCHEMA,
            "append",
            GroupStateTimeout.EventTimeTimeout,
        )
    )
    return aggregates.withColumn(
        "key", from_json("key", facts.select(*key_cols).schema)
    ).select(
        date_from_unix_date("day").alias("real_date"),
        "key.*",
        *_MEASURES,
        "kind",
        "part",
    )


def _table(spark: SparkSession, folder: str, kind: str) -> LiveDatasource:
    return LiveDatasource(spark, f"{folder}/{kind}", _MEASURES)


def finalize_daily_aggregates(
    facts: DataFrame,
    folder: str,
    dimensions: Sequence[str],
    grace: timedelta = GRACE_PERIOD,
    num_buckets: int = 2,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Sum incoming facts by day, field and dimensions, and close each day ``grace`` after its end.

    Days end at midnight UTC. A day closes once any fact is loaded at or after its closing time.
    A fact is on time if it was loaded before that time and the day is still open when it arrives.
    Late and out-of-order facts are never dropped. Each fact is counted in exactly one of:

    - ``RELEASED``: on-time aggregates for closed days, which are immutable.
    - ``PROVISIONAL``: running on-time aggregates for open days.
    - ``CORRECTIONS``: all other facts, merged into their month partitions.

    Read the results with ``read_daily_aggregates`` or ``read_daily_totals``. Each day's keys are
    hashed into ``num_buckets`` state entries; aim for at most about 100,000 keys per bucket. The
    bucket count, grace period and dimensions must not change when the stream is resumed.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        spark = batch_df.sparkSession
        # Evaluate even a replayed batch, since that is what commits the state.
        aggregates, kinds = checkpoint_and_measure(batch_df, collect_set("kind"))
        # The provisional output is published last, so it acts as the batch's commit marker.
        provisional_output = Output(spark, f"{folder}/{PROVISIONAL}")
        if not is_new_batch(provisional_output, batch_id) or (
            provisional_output.exists and not kinds
        ):
            return

        def filter_by_kind(kind: str) -> DataFrame:
            return aggregates.where(col("kind") == kind).drop("kind")

        def merge(kind: str) -> None:
            table = _table(spark, folder, kind)
            if is_new_batch(table, batch_id) and (
                kind in kinds or not provisional_output.exists
            ):
                table.merge(filter_by_kind(kind).drop("part"), batch_id=batch_id)

        provisional_df = filter_by_kind(PROVISIONAL)
        if provisional_output.exists:
            unchanged_df = provisional_output.read(PROVISIONAL).join(
                aggregates, ["real_date", "part"], "left_anti"
            )
            provisional_df = provisional_df.unionByName(unchanged_df)
        with Run(spark, provisional_output.folder, batch_id=batch_id) as run:
            run.write(PROVISIONAL, provisional_df)
            run.meanwhile(lambda: merge(RELEASED))
            run.meanwhile(lambda: merge(CORRECTIONS))

    return start(
        _aggregate_with_state(facts, ["field", *dimensions], grace, num_buckets),
        folder,
        process_batch,
        trigger_interval,
    )


def read_daily_aggregates(spark: SparkSession, folder: str, kind: str) -> DataFrame:
    """Read one output of ``finalize_daily_aggregates``: ``val`` and ``facts`` per day and key."""
    if kind == PROVISIONAL:
        return Output(spark, f"{folder}/{kind}").read(kind).drop("part")
    return _table(spark, folder, kind).read().drop(MONTH_COLUMN)


def read_daily_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Combine all three outputs into one row per day and key. Call this between micro-batches.

    ``closed`` indicates whether ``first_val``, the sum of the ``on_time_facts``, has been released.
    ``correction`` is the sum of the ``late_facts``, and ``val`` is the total of both.
    """
    released, provisional, corrections = (
        read_daily_aggregates(spark, folder, kind).withColumn("kind", lit(kind))
        for kind in (RELEASED, PROVISIONAL, CORRECTIONS)
    )
    is_late = col("kind") == CORRECTIONS
    val = col("val")
    fact_count = col("facts")
    return (
        released.unionByName(provisional)
        .unionByName(corrections)
        .groupBy(*released.drop("kind", *_MEASURES).columns)
        .agg(
            bool_and(col("kind") != PROVISIONAL).alias("closed"),
            F.sum(when(~is_late, val)).alias("first_val"),
            F.sum(when(is_late, val)).alias("correction"),
            F.sum(when(~is_late, fact_count).otherwise(0)).alias("on_time_facts"),
            F.sum(when(is_late, fact_count).otherwise(0)).alias("late_facts"),
            F.sum(val).alias("val"),
        )
    )
