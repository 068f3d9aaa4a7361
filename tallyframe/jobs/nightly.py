"""Nightly refresh pipeline, from the raw feed to a published datasource."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyframe.jobs.deliveries import load_delivery
from tallyframe.jobs.feeds import NATIONAL_FEED, NATIONAL_FEED_COLUMNS, ingest_feed
from tallyframe.jobs.indexing import publish_facts
from tallyframe.model import FACT_KEY, LOCATION_LEVELS
from tallyframe.operators.feeds import FeedConfig, distinct_fields
from tallyframe.operators.matching import canonicalize
from tallyframe.operators.profiling import summarize_facts
from tallyframe.plans.filters import ALL_TIME, Interval
from tallyframe.sources.datasource import Datasource
from tallyframe.sources.outputs import Output, Run


def nightly_refresh(
    spark: SparkSession,
    feed_files: str,
    mapping: DataFrame,
    folder: str,
    run_date: date,
    dates: Interval = ALL_TIME,
    feed: FeedConfig = NATIONAL_FEED,
    columns: Sequence[str] = NATIONAL_FEED_COLUMNS,
    stop_on: Collection[str] = (),
) -> Datasource:
    """Ingest the feed, canonicalize its locations, and publish it to ``<folder>/datasource``.

    Each stage publishes its output under ``<folder>/runs/<run_date>``. A failed stage aborts the
    pipeline, and rerunning the same date resumes after the last completed stage.
    """
    run_folder = f"{folder}/runs/{run_date}"

    ingested = Output(spark, f"{run_folder}/ingest")
    if not ingested.exists:
        raw_df = load_delivery(
            spark, feed_files, columns, f"{run_folder}/receive", stop_on
        )
        ingested = ingest_feed(raw_df, ingested.folder, feed, stop_on)

    canonical = Output(spark, f"{run_folder}/canonicalize")
    if not canonical.exists:
        facts = canonicalize(ingested.read("facts"), mapping)
        with Run(spark, canonical.folder) as canonical:
            canonical.write(
                "facts", facts.where("matched").drop("matched", "input_rows")
            )
            canonical.write(
                "unmatched",
                summarize_facts(facts.where("NOT matched"), LOCATION_LEVELS),
            )

    datasource = Datasource(spark, f"{folder}/datasource")
    if not Output(spark, f"{run_folder}/publish").exists:
        facts = canonical.read("facts")
        with Run(spark, f"{run_folder}/publish") as run:
            run.write("digest", summarize_facts(facts, ["source", "field"], dates))
            run.write("fields", distinct_fields(dates.apply(facts)))
            publish_facts(facts, datasource, dates, [*FACT_KEY, *feed.key])
    return datasource
