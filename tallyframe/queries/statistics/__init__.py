"""Statistics on the distribution of values across facilities."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyframe.operators import statistics
from tallyframe.plans.calculations import Sum
from tallyframe.plans.filters import NO_FILTER, Filter, has, source
from tallyframe.plans.query import Groups, query, sums
from tallyframe.queries.deployment import MONTHLY
from tallyframe.sources.tables import read_facts


def _facility_points(
    facts: DataFrame, groups: Groups, where: Filter = NO_FILTER
) -> DataFrame:
    return query(
        facts, {"val": Sum()}, ["field", "facility", *groups], where & has("facility")
    )


def box_plot(spark: SparkSession, tables: str) -> DataFrame:
    """Compute box plot statistics of monthly routine facility totals, per field and region."""
    points = _facility_points(
        read_facts(spark, tables), ["region", MONTHLY], source("routine")
    )
    return statistics.box_plot(points, "val", ["field", "region"])


def box_plot_outliers(spark: SparkSession, tables: str) -> DataFrame:
    """Return the facility-months outside the ``box_plot`` whiskers, for manual review."""
    points = _facility_points(
        read_facts(spark, tables), ["region", MONTHLY], source("routine")
    )
    return statistics.box_plot_outliers(points, "val", ["field", "region"])


def violin_bins(spark: SparkSession, tables: str) -> DataFrame:
    """Compute violin plot bins of monthly routine facility totals, per field."""
    points = _facility_points(read_facts(spark, tables), [MONTHLY], source("routine"))
    return statistics.violin_bins(points, "val", ["field"])


def series_stats(spark: SparkSession, tables: str) -> DataFrame:
    """Compute exact summary statistics of monthly facility totals, per field."""
    points = _facility_points(read_facts(spark, tables), [MONTHLY])
    stats = statistics.series_stats(points, "val", ["field"])
    return stats.select(
        *stats.drop(*statistics.QUARTILES).columns, *statistics.QUARTILES
    )


def linear_fit(spark: SparkSession, tables: str) -> DataFrame:
    """Regress first doses on visits across facilities, per region and overall."""
    fields = sums("visits", "doses_first")
    points = query(
        read_facts(spark, tables), fields, ["region", "facility"], has("facility")
    )
    return statistics.linear_fit(points, "visits", "doses_first", ["region"])


def outlier_report(spark: SparkSession, tables: str) -> DataFrame:
    """Count outlier reports per field and facility, relative to that facility's history."""
    source_filter = source("routine", "logistics", "surveillance", "hospital")
    reports = _facility_points(read_facts(spark, tables), ["real_date"], source_filter)
    return statistics.count_outliers(reports, "val", ["field", "facility"])
