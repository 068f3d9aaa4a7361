"""Build notifications from fired alerts and maintain the table that stores them as strings."""

from __future__ import annotations

from collections.abc import Collection
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    isnull,
    lit,
    regexp_replace,
    regexp_substr,
    struct,
    when,
)

from tallyframe.functions.dates import parse_date
from tallyframe.functions.numbers import parse_number, format_plain_decimal
from tallyframe.functions.text import first_matching_rule
from tallyframe.operators.alerts import VALUE_COLUMNS
from tallyframe.operators.joins import as_lookup, last_per_key
from tallyframe.operators.ordering import with_row_numbers

NOTIFICATION_KEY = ["alert_id", "dimension_value", "query_interval"]
# Soft-delete marker appended to the generation date when a notification stops firing.
STALE_SUFFIX = ".deleted"


def as_notifications(fired_alerts: DataFrame) -> DataFrame:
    """Aggregate to one row per alert, dimension value and period, counting ``checks_passed``."""
    group_columns = [
        "alert_id",
        "dimension_value",
        "period_start",
        "period_end",
        *VALUE_COLUMNS,
    ]
    return fired_alerts.groupBy(*group_columns).agg(count("*").alias("checks_passed"))


def reconcile(fired_alerts: DataFrame, stored: DataFrame, today: date) -> DataFrame:
    """Compare fired alerts with stored notifications and assign each a ``status``.

    Firing notifications are "new", "revised" or "unchanged". Those stored today that no longer
    fire are "stale". ``stored_id`` identifies the latest stored row with the same key.
    """
    generated = as_notifications(fired_alerts).select(
        "alert_id",
        "dimension_value",
        concat_ws("/", "period_start", "period_end").alias("query_interval"),
        struct(*VALUE_COLUMNS).alias("now"),
    )
    valid_stored = stored.dropna(subset=["alert_id", "query_interval"]).fillna(
        "", ["dimension_value"]
    )
    is_from_today = col("generation_date") == today.isoformat()
    # Filter to the few relevant intervals to avoid shuffling the table's full history.
    intervals = generated.select("query_interval").union(
        valid_stored.where(is_from_today).select("query_interval")
    )
    relevant_stored = valid_stored.join(
        as_lookup(intervals.distinct()), "query_interval", "left_semi"
    )
    joined = generated.join(
        last_per_key(relevant_stored, NOTIFICATION_KEY, "notification_id"),
        NOTIFICATION_KEY,
        "full",
    )

    stored_values = struct(*[parse_number(name).alias(name) for name in VALUE_COLUMNS])
    is_new = isnull("notification_id")
    is_stale = isnull("now")
    status = first_matching_rule(
        {"new": is_new, "stale": is_stale, "revised": col("now") != stored_values}
    )
    new_date = first_matching_rule(
        {f"{today}": is_new, f"{today}{STALE_SUFFIX}": is_stale}
    )
    return joined.where(~is_stale | is_from_today).select(
        *NOTIFICATION_KEY,
        coalesce(status, lit("unchanged")).alias("status"),
        *[coalesce("now", stored_values)[name].alias(name) for name in VALUE_COLUMNS],
        coalesce(new_date, "generation_date").alias("generation_date"),
        col("notification_id").alias("stored_id"),
    )


def interval_month() -> Column:
    """Return the start month of ``query_interval`` as yyyy-MM, or "unknown" if unparseable."""
    month = regexp_substr("query_interval", lit(r"\A[0-9]{4}-(0[1-9]|1[0-2])"))
    return coalesce(month, lit("unknown"))


def apply_changes(stored: DataFrame, changes: DataFrame, max_id: Column) -> DataFrame:
    """Upsert ``reconcile`` output into ``stored``. New rows get sequential IDs after ``max_id``."""
    formatted = changes.withColumns(
        {name: format_plain_decimal(name) for name in VALUE_COLUMNS}
    )
    updates = formatted.where(col("status").isin("revised", "stale")).select(
        col("stored_id").alias("notification_id"), struct("*").alias("change")
    )
    change = col("change")
    update_status_by_column = {
        "reported_val": "revised",
        "compared_val": "revised",
        "generation_date": "stale",
    }
    updated = stored.join(updates, "notification_id", "left").withColumns(
        {
            name: when(change["status"] == status, change[name]).otherwise(col(name))
            for name, status in update_status_by_column.items()
        }
    )
    id_offset = coalesce(max_id, lit(0))
    new_rows = with_row_numbers(
        formatted.where(col("status") == "new"), NOTIFICATION_KEY
    )
    inserted = new_rows.withColumn("notification_id", id_offset + col("row_no"))
    return updated.select(*stored.columns).union(inserted.select(*stored.columns))


def get_latest_notifications(
    stored: DataFrame,
    definitions: DataFrame,
    day: date | None = None,
    alert_ids: Collection[int] | None = None,
) -> DataFrame:
    """Return the active notifications generated on ``day``, with their alert's title and user.

    ``day`` defaults to the latest generation date.
    """
    if day is None:
        date_string = regexp_replace("generation_date", rf"\Q{STALE_SUFFIX}\E\z", "")
        day = (
            stored.select("generation_date")
            .distinct()
            .agg(F.max(parse_date(date_string)))
            .first()[0]
        )
    active = stored.where(col("generation_date") == (day and day.isoformat()))
    if alert_ids is not None:
        active = active.where(col("alert_id").isin(*alert_ids))
    enriched = active.join(
        definitions.select("alert_id", "title", "user_id"), "alert_id"
    )
    detail_columns = [
        "dimension_value",
        "query_interval",
        "generation_date",
        *VALUE_COLUMNS,
    ]
    return enriched.select(
        "notification_id", "alert_id", "title", "user_id", *detail_columns
    )
