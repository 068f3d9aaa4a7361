"""Jobs that build the cause-of-death and occupation lookup tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, exists, isnull, when

from tallyframe.jobs.common import BadInputError
from tallyframe.operators.causes import cause_entries, cause_lookup
from tallyframe.operators.codes import is_range
from tallyframe.operators.occupations import ANCESTOR_PREFIX_LENGTHS, occupation_lookup
from tallyframe.session import checkpoint
from tallyframe.sources.outputs import Output, Run


def build_cause_lookup(code_lists: DataFrame, folder: str) -> Output:
    """Publish the cause-of-death ``lookup`` after validating that it contains every code."""
    entries = checkpoint(cause_entries(code_lists))
    with Run(code_lists.sparkSession, folder) as run:
        lookup = run.save("lookup", cause_lookup(entries))
        missing_df = entries.where(~is_range()).join(
            lookup, ["list_name", "code"], "left_anti"
        )
        if row := missing_df.first():
            raise BadInputError(
                f"The lookup lacks code {row['code']} of {row['list_name']}"
            )
    return run


def build_occupation_lookup(code_lists: DataFrame, folder: str) -> Output:
    """Publish the occupation ``lookup``, and report codes with ``missing_ancestors``."""
    is_short = col("scheme") == "short"
    ancestors = when(is_short, array("major_group")).otherwise(
        array(*ANCESTOR_PREFIX_LENGTHS)
    )
    with Run(code_lists.sparkSession, folder) as run:
        lookup = run.save("lookup", occupation_lookup(code_lists))
        run.write("missing_ancestors", lookup.where(exists(ancestors, isnull)))
    return run
