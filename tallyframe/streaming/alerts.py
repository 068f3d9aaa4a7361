"""Re-evaluate alerts as new facts arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import collect_set, date_format, lit
from pyspark.sql.streaming import StreamingQuery

from tallyframe.operators.alerts import load_alerts
from tallyframe.operators.joins import last_per_key
from tallyframe.operators.notifications import as_notifications
from tallyframe.operators.rollup import as_stored_rows, estimate_key_counts, roll_up
from tallyframe.operators.rows import blanks_to_null
from tallyframe.session import checkpoint, checkpoint_and_measure
from tallyframe.sources.datasource import Datasource
from tallyframe.sources.outputs import Output, Run
from tallyframe.streaming.batches import is_new_batch, start

_NOTIFICATION_KEY = ["alert_id", "dimension_value", "period_start"]
_BUILDS_BEFORE_COMPACTION = 30


def notifications(spark: SparkSession, folder: str) -> DataFrame:
    """Read all notifications from ``watch_alerts``. ``live`` is false once one stops firing."""
    return Output(spark, f"{folder}/state").read("notifications")


def watch_alerts(
    facts: DataFrame,
    definitions: DataFrame,
    folder: str,
    trigger_interval: str | None = None,
    catalog: DataFrame | None = None,
) -> StreamingQuery:
    """After each micro-batch, evaluate all alerts on the facts so far and update notifications.

    With a ``catalog``, alerts evaluate its indicators; otherwise they sum raw fields. Only the data
    the alerts need is stored, so alerts on other fields or dimensions require a new folder.

    Batches avoid a full history scan: a small table tracks the latest dates, and only the months
    they select are read. A batch with mostly unique keys is stored unaggregated, since a rollup
    would hold nearly all of it in memory. It is aggregated during evaluation and compaction.
    """
    alerts = load_alerts(definitions, facts.schema, catalog)
    keys = ["real_date", *alerts.dimensions]

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        spark = batch_df.sparkSession
        # The state is committed last, so its batch ID marks the whole batch as processed.
        state = Output(spark, f"{folder}/state")
        if not is_new_batch(state, batch_id):
            return
        if estimate_key_counts(batch_df, keys).repeat_often:
            measures_df = checkpoint(roll_up(batch_df, keys, alerts.measures))
        else:
            measures_df = as_stored_rows(blanks_to_null(batch_df, keys)).select(
                *keys, *alerts.measures
            )
        datasource = Datasource(spark, f"{folder}/facts", alerts.measures)
        if is_new_batch(datasource, batch_id):
            datasource.append(measures_df, batch_id=batch_id)
        datasource.compact(fewest_builds=_BUILDS_BEFORE_COMPACTION)
        dates_df = measures_df.select(*keys)
        if state.exists:
            dates_df = dates_df.unionByName(state.read("latest_dates"))
        with Run(spark, state.folder, batch_id=batch_id) as run:
            periods = alerts.periods(
                run.save("latest_dates", alerts.latest_dates(dates_df))
            )
            _update_notifications(alerts.fired(datasource.read(), periods), state, run)

    return start(
        alerts.keep_facts_used(facts).select(*keys, "val"),
        folder,
        process_batch,
        trigger_interval,
    )


def _update_notifications(fired_df: DataFrame, state: Output, run: Run) -> None:
    """Upsert notifications, rewriting only the months where one is live or was live last batch."""
    month = date_format("period_start", "yyyy-MM")
    df, live_months = checkpoint_and_measure(
        as_notifications(fired_df).withColumn("live", lit(True)), collect_set(month)
    )
    if state.exists:
        previous_df = state.read(
            "notifications", [*live_months, *state.notes.get("live_months", [])]
        )
        inactive_df = previous_df.withColumn("live", lit(False))
        df = last_per_key(df.unionByName(inactive_df), _NOTIFICATION_KEY, "live")
    run.notes["live_months"] = live_months
    run.write_partitions("notifications", df, month, keep_others=True)
