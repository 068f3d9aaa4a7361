"""Query multiple calendars or date ranges in a single scan.

Facts are pre-aggregated by day, so only the much smaller rollup is replicated.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tallyframe.functions.calendars import DAY, Calendar
from tallyframe.operators.joins import with_group_aggregates
from tallyframe.operators.rollup import roll_up
from tallyframe.operators.rows import stack
from tallyframe.plans.filters import Interval, Or
from tallyframe.plans.query import Fields, query
from tallyframe.session import checkpoint


def explode_date_buckets(
    facts: DataFrame,
    dimensions: Sequence[str],
    bucket_specs: Sequence[Mapping[str, Column]],
    base_calendar: Calendar = DAY,
) -> DataFrame:
    """Roll up facts and emit each row once per ``real_date`` bucket spec, with that spec's columns.

    The rollup uses ``base_calendar``, so no spec may split one of that calendar's periods.
    """
    truncated = facts.withColumn("real_date", base_calendar.start(col("real_date")))
    return roll_up(truncated, ["real_date", *dimensions]).select(
        "*", stack(*bucket_specs)
    )


def query_date_ranges(
    facts: DataFrame,
    fields: Fields,
    dimensions: Sequence[str],
    ranges: Mapping[str, Interval],
) -> DataFrame:
    """Aggregate fields per date range, adding ``range_name``, ``from_date`` and ``to_date``.

    Ranges may overlap. An open bound is reported as the first or last date that has facts.
    """
    daily = checkpoint(
        roll_up(Or(ranges.values()).apply(facts), ["real_date", *dimensions])
    )
    bounded = with_group_aggregates(
        daily, [], _first=F.min("real_date"), _last=F.max("real_date")
    )
    range_specs = [
        {
            "range_name": lit(name),
            "from_date": lit(interval.start or col("_first")),
            "to_date": lit(interval.last or col("_last")),
        }
        for name, interval in ranges.items()
    ]
    in_range = bounded.select("*", stack(*range_specs)).where(
        "real_date BETWEEN from_date AND to_date"
    )
    return query(in_range, fields, ["range_name", "from_date", "to_date", *dimensions])
