"""Periodic job that evaluates alerts and maintains the notifications table."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, when

from tallyframe.operators.alerts import load_alerts
from tallyframe.operators.notifications import apply_changes, interval_month, reconcile
from tallyframe.session import checkpoint_and_measure
from tallyframe.sources.outputs import Output, Run


def check_alerts(
    facts_df: DataFrame,
    definitions_df: DataFrame,
    output_dir: str,
    catalog_df: DataFrame | None = None,
) -> Output:
    """Evaluate alerts and publish the ``fired`` checks and the ``skipped`` alerts with reasons.

    If ``catalog_df`` is given, alerts evaluate its indicators; otherwise they sum raw fields.
    """
    alerts = load_alerts(definitions_df, facts_df.schema, catalog_df)
    periods_df = alerts.periods(alerts.latest_dates(facts_df))
    with Run(facts_df.sparkSession, output_dir) as run:
        run.write(
            "skipped",
            periods_df.select("alert_id", "title", "skipped").dropna(
                subset=["skipped"]
            ),
        )
        run.write("fired", alerts.fired(facts_df, periods_df))
    return run


def import_notifications(notifications_df: DataFrame, output_dir: str) -> Output:
    """Initialize the ``notifications`` table from existing records, partitioned by month."""
    with Run(notifications_df.sparkSession, output_dir) as run:
        run.write_partitions("notifications", notifications_df, interval_month())
    return run


def reconcile_notifications(
    spark: SparkSession, fired_df: DataFrame, output_dir: str, run_date: date
) -> DataFrame:
    """Reconcile the ``notifications`` table with fired alerts; return each notification's status.

    Only month partitions that contain changed notifications are rewritten.
    """
    output = Output(spark, output_dir)
    existing_df = output.read("notifications")
    changed_months_expr = collect_set(
        when(col("status") != "unchanged", interval_month())
    )
    changes_df, changed_months = checkpoint_and_measure(
        reconcile(fired_df, existing_df, run_date), changed_months_expr
    )
    if changed_months:
        max_id = existing_df.agg(F.max("notification_id")).scalar()
        updated_df = apply_changes(
            output.read("notifications", changed_months), changes_df, max_id
        )
        with Run(spark, output_dir) as run:
            run.write_partitions(
                "notifications", updated_df, interval_month(), keep_others=True
            )
    return changes_df
