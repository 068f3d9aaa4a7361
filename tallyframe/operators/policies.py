"""Row-level access control.

Policies are evaluated in units. A user's single-filter policies are combined into one unit, and
each multi-filter policy is its own unit. Within a unit, filters are merged per controlled
dimension, and a dimension with no filter denies all values. A user can access a fact if at least
one unit allows its values for all controlled dimensions.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    collect_set,
    count_if,
    explode,
    explode_outer,
    flatten,
    inline,
    lit,
    size,
    when,
)

from tallyframe.functions.text import is_allowed, null_to_blank
from tallyframe.operators.joins import as_lookup, null_safe_join
from tallyframe.operators.rollup import roll_up
from tallyframe.operators.rows import blanks_to_null
from tallyframe.plans.calculations import Count, Sum
from tallyframe.plans.filters import NO_FILTER, MATCH_NONE, Filter
from tallyframe.plans.groups import LookupGroup, as_groups
from tallyframe.plans.query import Fields, Groups, query
from tallyframe.session import checkpoint

USER_COLUMN = "user_id"
CONTROLLED_DIMENSIONS = ("state", "source")
PROTECTED_DIMENSIONS = ("patient_id",)


def policy_units(
    policies: DataFrame, controlled: Sequence[str] = CONTROLLED_DIMENSIONS
) -> DataFrame:
    """Return one row per policy unit, with an allowlist and a denylist per controlled dimension.

    A value must be in ``only_<name>``, unless that is null, and must not be in ``not_<name>``.
    """
    unit_id = when(size("filters") > 1, col("policy_id")).alias("unit")
    aggregations = []
    for name in controlled:
        matches_dimension = col("dimension") == name
        allows_all = count_if(matches_dimension & col("all_values")) > 0
        included, excluded = (
            array_compact(flatten(collect_set(when(matches_dimension, col(column)))))
            for column in ("include_values", "exclude_values")
        )
        excludes_only = (size(included) == 0) & (size(excluded) > 0)
        aggregations += [
            when(~allows_all & ~excludes_only, included).alias(f"only_{name}"),
            when(allows_all, array()).otherwise(excluded).alias(f"not_{name}"),
        ]
    filters = policies.select("user_id", unit_id, inline("filters"))
    return filters.groupBy("user_id", "unit").agg(*aggregations)


def _resolve_grants(
    df: DataFrame, policies: DataFrame, controlled: Sequence[str]
) -> DataFrame:
    """Return the combinations of controlled values in ``df`` that each ``user_id`` can access.

    Policies are evaluated only against distinct combinations. A unit's join keys are its
    allowlisted values for the first controlled dimension, or null if it has no allowlist.
    """
    join_key = explode(array(null_to_blank(controlled[0]), lit(None)))
    distinct_values = df.select(*controlled).distinct().withColumn("_listed", join_key)
    units = policy_units(policies, controlled)
    units = units.withColumn("_listed", explode_outer(f"only_{controlled[0]}"))
    is_authorized = reduce(
        and_, [is_allowed(name, f"only_{name}", f"not_{name}") for name in controlled]
    )
    grants = null_safe_join(distinct_values, units, ["_listed"], "inner").where(
        is_authorized
    )
    return grants.select("user_id", *controlled).distinct()


def _references_hidden_columns(
    facts: DataFrame, groups: Groups, hidden: Collection[str]
) -> bool:
    """Check whether a grouping key references a hidden column, even via an alias or expression."""
    keys = facts.select(*[group.key(facts.schema) for group in as_groups(groups)])
    references = keys._jdf.queryExecution().analyzed().references().toSeq()
    referenced_columns = {
        references.apply(i).name().lower() for i in range(references.size())
    }
    return any(name.lower() in referenced_columns for name in hidden)


def authorized_totals(
    facts: DataFrame,
    policies: DataFrame,
    group_columns: Sequence[str],
    case_users: Collection[int] = (),
    controlled: Sequence[str] = CONTROLLED_DIMENSIONS,
) -> DataFrame:
    """Compute the ``total`` and the count of ``facts`` each user can access, in a single scan.

    If ``group_columns`` includes a protected dimension, results are limited to ``case_users``.
    """
    if _references_hidden_columns(facts, group_columns, PROTECTED_DIMENSIONS):
        policies = policies.where(col("user_id").isin(*case_users))
    aggregated = checkpoint(
        roll_up(facts, list(dict.fromkeys([*controlled, *group_columns])))
    )
    authorized = null_safe_join(
        aggregated,
        _resolve_grants(aggregated, policies, controlled),
        controlled,
        "inner",
    )
    return query(
        authorized, {"total": Sum(), "facts": Count()}, ["user_id", *group_columns]
    )


def query_per_user(
    facts: DataFrame,
    policies: DataFrame,
    fields: Fields,
    groups: Groups = (),
    where: Filter = NO_FILTER,
    case_users: Collection[int] = (),
    controlled: Sequence[str] = CONTROLLED_DIMENSIONS,
) -> DataFrame:
    """Run ``query`` for all users at once, with ``user_id`` as the first grouping key.

    Facts are pre-aggregated once by the controlled dimensions before being fanned out to users.
    If a grouping key references a protected dimension, results are limited to ``case_users``.
    """
    if _references_hidden_columns(facts, groups, PROTECTED_DIMENSIONS):
        policies = policies.where(col(USER_COLUMN).isin(*case_users))
    filtered_facts = blanks_to_null(where.without_lists.apply(facts), controlled)
    user_group = LookupGroup(
        USER_COLUMN, as_lookup(_resolve_grants(filtered_facts, policies, controlled))
    )
    return query(facts, fields, [user_group, *groups], where)


@dataclass(frozen=True, eq=False)
class UserAccess:
    """A user's row-level access ``policies`` and the ``hidden`` columns they cannot group by."""

    policies: DataFrame
    hidden: Collection[str] = PROTECTED_DIMENSIONS
    controlled: Sequence[str] = CONTROLLED_DIMENSIONS

    @classmethod
    def of_user(
        cls,
        policies: DataFrame,
        user_id: int,
        can_view_cases: bool = False,
        controlled: Sequence[str] = CONTROLLED_DIMENSIONS,
    ) -> UserAccess:
        """Build the access rules for ``user_id`` from the policies of all users."""
        user_policies = policies.where(col("user_id") == user_id)
        return cls(
            user_policies, () if can_view_cases else PROTECTED_DIMENSIONS, controlled
        )

    def apply(self, facts: DataFrame) -> DataFrame:
        """Filter to the facts the user can access, regardless of how many policies they have."""
        grants = _resolve_grants(facts, self.policies, self.controlled).drop("user_id")
        return null_safe_join(facts, as_lookup(grants), self.controlled, "left_semi")

    def query(
        self,
        facts: DataFrame,
        fields: Fields,
        groups: Groups = (),
        where: Filter = NO_FILTER,
    ) -> DataFrame:
        """Run ``query`` as this user. Grouping that references a hidden column returns no rows."""
        effective_filter = (
            MATCH_NONE
            if _references_hidden_columns(facts, groups, self.hidden)
            else where
        )
        return query(self.apply(effective_filter.apply(facts)), fields, groups)
