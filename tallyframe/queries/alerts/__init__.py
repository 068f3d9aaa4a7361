"""Queries for evaluating alerts and tracking their notifications."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyframe.jobs import alerts as jobs
from tallyframe.operators import notifications
from tallyframe.queries.deployment import TODAY, read_full_catalog
from tallyframe.session import new_scratch_path
from tallyframe.sources.tables import read_facts, read_table


def check_alerts(spark: SparkSession, tables: str) -> DataFrame:
    """Return the alert checks that fire for the latest period with data."""
    facts = read_facts(spark, tables)
    definitions = read_table(spark, tables, "alert_definitions")
    return jobs.check_alerts(
        facts, definitions, new_scratch_path(spark, "alerts")
    ).read("fired")


def indicator_alerts(spark: SparkSession, tables: str) -> DataFrame:
    """Return fired checks, evaluating formula, average and stock indicators from the catalog."""
    facts = read_facts(spark, tables)
    definitions = read_table(spark, tables, "alert_definitions")
    output_dir = new_scratch_path(spark, "alerts")
    catalog = read_full_catalog(spark, tables)
    return jobs.check_alerts(facts, definitions, output_dir, catalog).read("fired")


def reconcile_notifications(spark: SparkSession, tables: str) -> DataFrame:
    """Reconcile today's alerts with stored notifications as new, revised, unchanged or stale."""
    output_dir = new_scratch_path(spark, "notifications")
    jobs.import_notifications(
        read_table(spark, tables, "alert_notifications"), output_dir
    )
    return jobs.reconcile_notifications(
        spark, check_alerts(spark, tables), output_dir, TODAY
    )


def latest_notifications(spark: SparkSession, tables: str) -> DataFrame:
    """Return active notifications from the latest check, with each alert's title and owner."""
    stored_notifications = read_table(spark, tables, "alert_notifications")
    return notifications.get_latest_notifications(
        stored_notifications, read_table(spark, tables, "alert_definitions")
    )
