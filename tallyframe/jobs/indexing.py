"""Jobs that build and publish datasources."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode_outer, when

from tallyframe.jobs.common import quarantine
from tallyframe.model import STORED_KEY
from tallyframe.operators.datasets import file_digest, fingerprint
from tallyframe.operators.entity_sketches import build_sketches
from tallyframe.operators.rejects import (
    accepted,
    aggregate_and_stage,
    rejected,
    with_raw_record,
)
from tallyframe.operators.rollup import VALUE_MEASURES, as_stored_rows, roll_up
from tallyframe.operators.rows import blanks_to_null
from tallyframe.plans.entities import SKETCH_SIZE, HllSketch, ThetaSketch
from tallyframe.plans.filters import ALL_TIME, Interval
from tallyframe.plans.query import Fields, Groups, query
from tallyframe.sources.datasource import Datasource
from tallyframe.sources.json_rows import parse_fact_rows
from tallyframe.sources.outputs import Output, Run, publish_notes
from tallyframe.sources.tables import SCHEMAS


def publish_facts(
    facts: DataFrame,
    datasource: Datasource,
    dates: Interval = ALL_TIME,
    key: Sequence[str] = STORED_KEY,
    force: bool = False,
    origin: str | None = None,
    content: str | None = None,
    keys_repeat: bool = False,
) -> bool:
    """Roll up the facts within ``dates`` into a new version; return whether one was published.

    Unless ``force`` is set, the build is skipped if the current version has the same input and
    settings. ``origin`` is any string that changes whenever the facts may have changed, such as a
    ``file_digest``. If it matches the previous run, the facts are not read.

    ``content`` is a precomputed fingerprint of the facts, which saves a scan. Setting
    ``keys_repeat`` also saves a scan; use it when the rollup will greatly reduce the row count.
    """
    settings = {"dates": f"{dates.start}/{dates.end}", "key": list(key)}
    prev_metadata = datasource.notes
    can_skip = not force and all(
        prev_metadata.get(name) == value for name, value in settings.items()
    )
    # Records an origin whose facts matched the current version, so no new version was published.
    verified_path = f"{datasource.folder}/verified"
    verification = {"origin": origin, "fingerprint": prev_metadata.get("fingerprint")}
    if can_skip and origin is not None:
        if (
            prev_metadata.get("origin") == origin
            or Output(datasource.spark, verified_path).notes == verification
        ):
            return False
    content = content or fingerprint(facts)
    if can_skip and prev_metadata.get("fingerprint") == content:
        if origin is not None:
            publish_notes(datasource.spark, verified_path, **verification)
        return False
    metadata = {"fingerprint": content, "origin": origin, **settings}
    if keys_repeat:
        datasource.replace(roll_up(dates.apply(facts), key), **metadata)
    else:
        datasource.replace_with_facts(dates.apply(facts), key, **metadata)
    return True


def publish_files(
    path: str, datasource: Datasource, loaded_before: datetime | None = None, **options
) -> bool:
    """Run ``publish_facts`` on Parquet files, using the file listing to detect unchanged input."""
    origin = f"{file_digest(datasource.spark, path)} before {loaded_before}"
    facts = datasource.spark.read.schema(SCHEMAS["indicator_facts"]).parquet(path)
    if loaded_before:
        facts = facts.where(col("loaded_at") < loaded_before)
    return publish_facts(facts, datasource, origin=origin, **options)


def index_fact_files(
    lines: DataFrame,
    folder: str,
    dimensions: Sequence[str],
    dates: Interval = ALL_TIME,
    stop_on: Collection[str] = (),
) -> Datasource:
    """Build ``<folder>/datasource`` from fact rows; ``rejected`` rows go to ``<folder>/report``."""
    parsed_df = parse_fact_rows(with_raw_record(lines), dimensions, dates)
    entries = explode_outer(when(col("reason").isNull(), col("data"))).alias(
        "field", "val"
    )
    facts = parsed_df.select(
        "real_date", "source", entries, *dimensions, "reason", "raw"
    )
    aggregated_df = aggregate_and_stage(
        as_stored_rows(blanks_to_null(facts, ["field"])), VALUE_MEASURES
    )
    with Run(lines.sparkSession, f"{folder}/report") as run:
        quarantine(run, rejected(aggregated_df), stop_on)
    datasource = Datasource(lines.sparkSession, f"{folder}/datasource")
    datasource.replace(accepted(aggregated_df).drop("input_rows"))
    return datasource


def store_sketches(
    facts: DataFrame, sketch: HllSketch | ThetaSketch, groups: Groups, folder: str
) -> DataFrame:
    """Publish and return one ``sketch`` per group, so coarser counts avoid rescanning the facts."""
    with Run(facts.sparkSession, folder) as run:
        run.write("sketches", query(facts, {"sketch": sketch}, groups))
    return run.read("sketches")


def store_entity_sketches(
    facts: DataFrame,
    entity: str,
    totals: Fields,
    groups: Groups,
    folder: str,
    size: int = SKETCH_SIZE,
) -> DataFrame:
    """Publish and return the ``build_sketches`` result, for querying later with any conditions."""
    with Run(facts.sparkSession, folder, entity=entity, size=size) as run:
        run.write("sketches", build_sketches(facts, entity, totals, groups, size))
    return run.read("sketches")
