"""Jobs that build one datasource from several sources, each of which can be rerun independently."""

from __future__ import annotations

from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, lit

from tallyframe.jobs import cases, deaths, feeds
from tallyframe.jobs.indexing import publish_facts
from tallyframe.jobs.locations import with_municipality_path
from tallyframe.model import LOCATION_LEVELS
from tallyframe.operators.datasets import fingerprint, union_sources
from tallyframe.operators.matching import canonicalize
from tallyframe.operators.profiling import summarize_facts
from tallyframe.operators.rows import spread_by_range
from tallyframe.operators.timeseries import resample_daily
from tallyframe.plans.filters import ALL_TIME, Interval
from tallyframe.sources.datasource import Datasource
from tallyframe.sources.json_rows import explode_data_map, write_json_lines
from tallyframe.sources.outputs import Output, Run

Converter = Callable[[str, date], DataFrame]

_FACT_KEY = ("source", "field", "real_date", *LOCATION_LEVELS)


@dataclass(frozen=True)
class Source:
    """Defines how a source's input is converted to facts with canonical locations.

    ``convert`` takes an output folder, where it publishes rejected rows, and the run date. It
    returns facts with their raw location in the ``written_place`` columns. ``locate`` adds the
    canonical location path and a ``matched`` flag.
    """

    name: str
    convert: Converter
    locate: Callable[[DataFrame], DataFrame]
    written_place: Sequence[str] = LOCATION_LEVELS


def feed_source(df: DataFrame, mapping: DataFrame) -> Source:
    """Create the national feed source, which resolves locations through the location mapping."""

    def convert(folder: str, run_date: date) -> DataFrame:
        return feeds.ingest_feed(df, folder).read("facts")

    return Source("feed", convert, lambda facts: canonicalize(facts, mapping))


def _coded_source(name: str, convert: Converter, gazetteer: DataFrame) -> Source:
    def resolve_locations(facts: DataFrame) -> DataFrame:
        resolved_df = with_municipality_path(facts, gazetteer)
        return resolved_df.withColumn("matched", col("match_rule") != "unmatched")

    return Source(name, convert, resolve_locations, ["municipality_code"])


def case_source(reports: DataFrame, gazetteer: DataFrame) -> Source:
    """Create the case source: indicators by onset date, final classifications by outcome date."""

    def convert(folder: str, run_date: date) -> DataFrame:
        output = cases.ingest_case_reports(reports, folder, outcomes_through=run_date)
        count_dfs = [
            output.read(f"counts{suffix}") for suffix in ("", cases.OUTCOME_SUFFIX)
        ]
        # Partition by location and date so that the rollup only shuffles partial aggregates.
        partition_cols = ["municipality_code", "real_date"]
        return explode_data_map(
            spread_by_range(union_sources(count_dfs), partition_cols)
        )

    return _coded_source(cases.SOURCE, convert, gazetteer)


def death_source(certificates: DataFrame, gazetteer: DataFrame) -> Source:
    """Create the source of total and hospital deaths, by place of residence and of occurrence."""

    def convert(folder: str, run_date: date) -> DataFrame:
        counts = deaths.ingest_death_records(certificates, folder).read("counts")
        id_cols = ["axis", "municipality_code", "real_date"]
        facts = counts.unpivot(id_cols, ["deaths", "hospital_deaths"], "field", "val")
        return facts.withColumn("field", concat_ws("_", "axis", "field"))

    return _coded_source("deaths", convert, gazetteer)


def census_source(
    facts: DataFrame, fill_fields: Sequence[str] = ("population",)
) -> Source:
    """Create the census source, which forward-fills ``fill_fields`` daily.

    The facts must already have canonical locations.
    """

    def convert(folder: str, run_date: date) -> DataFrame:
        return resample_daily(
            facts, fill_fields, [*LOCATION_LEVELS, "facility"], run_date
        )

    return Source("census", convert, lambda df: df.withColumn("matched", lit(True)))


def _build(source: Source, folder: str, run_date: date, write_download: bool) -> Output:
    resolved_df = source.locate(source.convert(f"{folder}/converted", run_date))
    source_df = resolved_df.withColumns(
        {"source": lit(source.name), "val": col("val").cast("double")}
    )
    with Run(resolved_df.sparkSession, folder) as run:
        run.write(
            "unmatched",
            summarize_facts(source_df.where("NOT matched"), source.written_place),
        )
        facts = run.save("facts", source_df.where("matched").select(*_FACT_KEY, "val"))
        run.write("digest", summarize_facts(facts, ["field"]))
        run.meanwhile(lambda: run.notes.update(fingerprint=fingerprint(facts)))
        if write_download:
            fact_rows = facts.withColumnRenamed("real_date", "Real_Date")
            run.write("download", fact_rows, write_json_lines)
    return run


def integrate_sources(
    spark: SparkSession,
    sources: Sequence[Source],
    folder: str,
    run_date: date,
    dates: Interval = ALL_TIME,
    downloads: Collection[str] = (),
) -> Datasource:
    """Convert the sources concurrently and publish them to ``<folder>/datasource``.

    Each source publishes its ``facts``, their ``digest`` and its ``unmatched`` locations to
    ``<folder>/runs/<run_date>/<name>``, and its rejected rows to the ``converted`` subfolder.
    Sources listed in ``downloads`` also export compressed fact rows as ``download``.

    Sources from earlier calls that are omitted here are indexed from their latest output. If any
    source fails, none of this call's outputs becomes current and nothing is indexed.
    """
    manifest = Output(spark, f"{folder}/current").notes
    with Run(spark, f"{folder}/current") as run:
        run.notes = manifest

        def build_source(source: Source) -> None:
            subfolder = f"runs/{run_date}/{source.name}"
            output = _build(
                source, f"{folder}/{subfolder}", run_date, source.name in downloads
            )
            (path,) = output.paths("facts")
            manifest[source.name] = {"facts": path.removeprefix(folder), **output.notes}

        for source in sources:
            run.meanwhile(partial(build_source, source))

    datasource = Datasource(spark, f"{folder}/datasource")
    facts = spark.read.parquet(
        *[folder + entry["facts"] for entry in manifest.values()]
    )
    combined_fingerprint = " ".join(
        manifest[name]["fingerprint"] for name in sorted(manifest)
    )
    publish_facts(
        facts,
        datasource,
        dates,
        _FACT_KEY,
        content=combined_fingerprint,
        keys_repeat=True,
    )
    return datasource
