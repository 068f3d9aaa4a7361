"""Build table reports for many users in one batch, applying each user's access policies."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import asc_nulls_last, col, desc_nulls_last, expr, lit

from tallyframe.functions.text import as_column
from tallyframe.operators.ordering import SortKey, with_positions
from tallyframe.operators.policies import USER_COLUMN, query_per_user
from tallyframe.plans.aggregates import DEPTH_COLUMN
from tallyframe.plans.filters import NO_FILTER, Filter
from tallyframe.plans.groups import as_groups, group_names
from tallyframe.plans.query import Fields, Groups
from tallyframe.session import checkpoint
from tallyframe.sources.datasource import Datasource
from tallyframe.sources.delimited import ROWS_PER_FILE, flatten_for_csv, write_csv
from tallyframe.sources.outputs import Output, Run


@dataclass(frozen=True)
class TableRequest:
    """A report that aggregates ``fields`` by ``groups`` over the facts matching ``where``.

    Rows are sorted by ``order`` and then by the group keys, with strings in code point order and
    nulls last. ``total`` appends a grand total row, computed from all matching facts.
    """

    fields: Fields
    groups: Groups
    where: Filter = NO_FILTER
    order: Sequence[SortKey] = ()
    total: bool = True

    def sort_columns(self) -> list[Column]:
        """Return the sort expressions, with group keys as tiebreakers for a deterministic order."""
        keys = [*self.order, *map(SortKey, group_names(self.groups))]
        directions = (
            desc_nulls_last if key.descending else asc_nulls_last for key in keys
        )
        return [
            direction(as_column(key.column)) for key, direction in zip(keys, directions)
        ]


def build_user_tables(
    stored: DataFrame,
    policies: DataFrame,
    request: TableRequest,
    case_users: Collection[int] = (),
) -> DataFrame:
    """Return the report rows for each ``user_id``, with ``is_total`` and a 1-based ``row_no``.

    Users with no accessible facts get no rows. If a group references a protected dimension, only
    ``case_users`` get rows.
    """
    groups = [
        replace(group, total=request.total and index == 0)
        for index, group in enumerate(as_groups(request.groups))
    ]
    result = query_per_user(
        stored, policies, request.fields, groups, request.where, case_users
    )
    is_total = col(DEPTH_COLUMN) == 1 if DEPTH_COLUMN in result.columns else lit(False)
    rows = checkpoint(result.withColumn("is_total", is_total))
    ranked = with_positions(
        rows, [USER_COLUMN], ["is_total", *request.sort_columns()], lit(1)
    )
    columns = [USER_COLUMN, "is_total", *group_names(groups), "row_no", *request.fields]
    return ranked.withColumn("row_no", col("preceding") + 1).select(
        *map(as_column, columns)
    )


def _write_per_user(rows: DataFrame, path: str) -> None:
    """Write CSV partitioned by user. Long reports span files whose names sort in row order."""
    partitioned = rows.repartitionByRange(
        USER_COLUMN, expr(f"(row_no - 1) div {ROWS_PER_FILE}")
    )
    write_csv(
        partitioned.sortWithinPartitions(USER_COLUMN, "row_no"),
        path,
        folder_by=[USER_COLUMN],
    )


def export_user_reports(
    datasource: Datasource,
    policies: DataFrame,
    request: TableRequest,
    folder: str,
    case_users: Collection[int] = (),
) -> Output:
    """Publish the ``build_user_tables`` result as ``csv``, in one ``user_id=<id>`` folder per user.

    Only stored rows for the requested months and fields are read. The ``version`` metadata entry
    records which datasource version was used.
    """
    tables = build_user_tables(datasource.read(), policies, request, case_users)
    with Run(datasource.spark, folder, version=datasource.version.number) as run:
        run.write("csv", flatten_for_csv(tables), _write_per_user)
    return run
