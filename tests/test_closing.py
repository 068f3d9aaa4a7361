"""Tests for finalizing daily aggregates in a stream."""

from datetime import UTC, date, datetime, timedelta
from itertools import count

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from tallyframe.sources import outputs
from tallyframe.sources.tables import SCHEMAS
from tallyframe.streaming import closing
from tallyframe.streaming.batches import read_file_stream
from tests.helpers import assert_rows, make_fact, table


def test_finalizes_days_exactly_once_without_data_loss(
    spark, tmp_path, folder, configure, monkeypatch
):
    configure("spark.sql.shuffle.partitions", "2")
    batch_ids = count()
    microsecond = timedelta(microseconds=1)

    def day_start(day):
        return datetime(2020, 1, day, tzinfo=UTC)

    def write_batch(*reports):
        rows = [
            make_fact(date(2020, 1, d), "f", val, state="", loaded_at=ts)
            for d, val, ts in reports
        ]
        table(spark, "indicator_facts", *rows).write.parquet(
            f"{tmp_path}/in/{next(batch_ids)}"
        )

    def run_stream():
        facts = read_file_stream(spark, f"{tmp_path}/in/*", SCHEMAS["indicator_facts"])
        stream = closing.finalize_daily_aggregates(
            facts, folder, ["state"], grace=timedelta(days=2)
        )
        stream.awaitTermination()
        return stream.lastProgress.stateOperators[0]

    def read_aggregates(kind):
        df = closing.read_daily_aggregates(spark, folder, kind).select(
            F.day("real_date"), "val"
        )
        return sorted(map(tuple, df.collect()))

    write_batch(
        (1, 1, day_start(2)),
        (1, 2, day_start(4) - microsecond),
        (2, 4, day_start(3)),
        (31, 8, day_start(3)),
    )
    assert run_stream().numRowsTotal == 3
    assert (
        read_aggregates(closing.RELEASED) == read_aggregates(closing.CORRECTIONS) == []
    )
    assert read_aggregates(closing.PROVISIONAL) == [(1, 3), (2, 4), (31, 8)]

    # Fail the stream after the corrections are written to force a micro-batch replay.
    write_batch((1, 16, day_start(4)), (2, 32, day_start(4)))
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(outputs, "commit_version", lambda *_: 1 / 0)
        run_stream()
    assert run_stream().numRowsTotal == 2
    assert read_aggregates(closing.RELEASED) == [(1, 3)]

    # Late data: these load times precede the previous batch's and are behind the watermark.
    write_batch((1, 64, day_start(2)), (2, 128, day_start(2)))
    assert run_stream().numRowsDroppedByWatermark == 0
    assert read_aggregates(closing.RELEASED) == [(1, 3)]
    assert_rows(
        closing.read_daily_totals(spark, folder).withColumn(
            "real_date", F.day("real_date")
        ),
        [
            (1, "f", None, True, 3, 80, 2, 2, 83),
            (2, "f", None, False, 164, None, 3, 0, 164),
            (31, "f", None, False, 8, None, 1, 0, 8),
        ],
    )
