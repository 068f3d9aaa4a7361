"""Join helpers for nullable and skewed keys. Table size is always checked before broadcasting."""

from __future__ import annotations

import re
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    from_json,
    get,
    lit,
    max_by,
    min_by,
    octet_length,
    pmod,
    sequence,
    struct,
    to_json,
    transform,
    xxhash64,
)
from pyspark.sql.types import ArrayType

from tallyframe.functions.text import quoted
from tallyframe.session import checkpoint_and_measure

LOOKUP_LIMIT_BYTES = 64 * 2**20
# Target number of rows per join key that a salted join sends to a single task.
ROWS_PER_SALT_BUCKET = 10_000
MAX_IN_LIST_KEYS = 1000
_CONSTANT_LIMIT_BYTES = 4 * 2**20
_BYTES_PER_BUCKET = 128


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Like ``left.join(right, keys, how)``, but a null key matches a null key."""
    if not keys:
        raise ValueError("A join needs at least one key")
    right_aliases = {key: f"_right_{key}" for key in keys}
    condition = " AND ".join(
        f"{quoted(key)} <=> {quoted(alias)}" for key, alias in right_aliases.items()
    )
    joined = left.join(right.withColumnsRenamed(right_aliases), expr(condition), how)
    if how in ("full", "right"):
        joined = joined.withColumns(
            {
                key: coalesce(quoted(key), quoted(alias))
                for key, alias in right_aliases.items()
            }
        )
    return joined.drop(*right_aliases.values())


def estimate_total_bytes() -> Column:
    """Return an aggregate expression that estimates the total size of all rows in bytes."""
    return coalesce(F.sum(octet_length(to_json(struct("*")))), lit(0))


def as_lookup(rows: DataFrame, limit_bytes: int = LOOKUP_LIMIT_BYTES) -> DataFrame:
    """Checkpoint a table expected to stay small, and broadcast it if it fits in ``limit_bytes``.

    Spark can't estimate the size of an aggregate or a join, and would shuffle the large side
    before discovering that the other side is small enough to broadcast.
    """
    checkpointed, size_bytes = checkpoint_and_measure(rows, estimate_total_bytes())
    return broadcast(checkpointed) if size_bytes <= limit_bytes else checkpointed


def fits_broadcast(checkpointed: DataFrame) -> bool:
    """Check whether a table that grows with the data fits the session's broadcast threshold."""
    setting = checkpointed.sparkSession.conf.get("spark.sql.autoBroadcastJoinThreshold")
    number, unit = re.match(r"\s*(-?\d+)([kmgt]?)", setting.lower()).groups()
    threshold_bytes = int(number) * 1024 ** ["", "k", "m", "g", "t"].index(unit)
    return checkpointed.agg(estimate_total_bytes()).first()[0] <= threshold_bytes


def join_many_to_one(
    rows: DataFrame,
    lookup: DataFrame,
    key: str,
    row_id: str,
    part_size: int = ROWS_PER_SALT_BUCKET,
) -> DataFrame:
    """Left join two checkpointed tables, where ``lookup`` is unique on the join key.

    If ``lookup`` is too large to broadcast, skewed keys are salted by a hash of ``row_id``, and
    the matching lookup row is replicated to every salt bucket.
    """
    if fits_broadcast(lookup):
        return rows.join(broadcast(lookup), key, "left")
    bucket_counts = rows.groupBy(key).agg(ceil(count("*") / part_size).alias("_parts"))
    skewed_keys = as_lookup(bucket_counts.where("_parts > 1"))
    rows, lookup = (
        null_safe_join(side, skewed_keys, [key]).fillna(1, "_parts")
        for side in (rows, lookup)
    )
    salted = rows.withColumn("_part", pmod(xxhash64(row_id), "_parts")).drop("_parts")
    replicated = lookup.withColumn(
        "_part", explode(sequence(lit(0), col("_parts") - 1))
    )
    return salted.join(replicated.drop("_parts"), [key, "_part"], "left").drop("_part")


def make_key_filter(keys: DataFrame) -> Callable[[DataFrame], DataFrame]:
    """Return a transform that keeps rows matching single-column ``keys`` on the same-named column.

    A small key set uses an ``isin`` filter for predicate pushdown. A larger one uses a semi join.
    """
    (name,), distinct_keys = keys.columns, keys.dropna().distinct()
    key_values = [key for (key,) in distinct_keys.limit(MAX_IN_LIST_KEYS + 1).collect()]
    if len(key_values) <= MAX_IN_LIST_KEYS:
        return lambda rows: rows.where(col(name).isin(sorted(key_values)))
    lookup = as_lookup(distinct_keys)
    return lambda rows: rows.join(lookup, name, "left_semi")


def first_per_key(
    rows: DataFrame, keys: Sequence[str], order: Column | str
) -> DataFrame:
    """Return the row with the lowest ``order`` for each key, using partial aggregation."""
    return _pick(rows, keys, min_by, order)


def last_per_key(
    rows: DataFrame, keys: Sequence[str], order: Column | str
) -> DataFrame:
    """Return the row with the highest ``order`` for each key, using partial aggregation."""
    return _pick(rows, keys, max_by, order)


def _pick(
    rows: DataFrame,
    keys: Sequence[str],
    agg_func: Callable[..., Column],
    order: Column | str,
) -> DataFrame:
    payload = struct(*[name for name in rows.columns if name not in keys])
    return (
        rows.groupBy(*keys)
        .agg(agg_func(payload, order).alias("_row"))
        .select(*keys, "_row.*")
    )


def with_group_aggregates(
    rows: DataFrame, by: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Add group-level aggregates to each row, or global aggregates if ``by`` is empty.

    A window would send a whole group to one task; this aggregates in parallel and joins back.
    It reads ``rows`` twice, so checkpoint an expensive input first.
    """
    agg_exprs = [value.alias(name) for name, value in aggregates.items()]
    if by:
        return null_safe_join(rows, as_lookup(rows.groupBy(*by).agg(*agg_exprs)), by)
    global_aggs = rows.agg(struct(*agg_exprs)).scalar()
    return rows.withColumn("_overall", global_aggs).select(
        *map(quoted, rows.columns), "_overall.*"
    )


def look_up(
    rows: DataFrame, lookup: DataFrame, keys: Mapping[str, Column]
) -> DataFrame:
    """Add a column for each of ``keys`` with its value from a two-column (key, value) lookup.

    Uses one join per key, because exploding the keys would require a shuffle to reassemble
    each row.
    """
    for name, key in keys.items():
        rows = rows.join(lookup.toDF("_key", name), key == col("_key"), "left").drop(
            "_key"
        )
    return rows


def with_lookup_values(
    rows: DataFrame, lookup: DataFrame, keys: str, most: int, name: str
) -> DataFrame:
    """Add array ``name`` with the lookup value, or null, for each of up to ``most`` ``keys``.

    ``lookup`` has a unique string key and a value. A small lookup, such as a code list, is inlined
    as a literal array of hash buckets to avoid a join. A larger one is joined once per position.
    """
    lookup, size_bytes = checkpoint_and_measure(
        lookup.toDF("key", "value"), estimate_total_bytes()
    )
    if size_bytes > _CONSTANT_LIMIT_BYTES:
        key_exprs = {
            f"_found{position}": get(keys, position) for position in range(most)
        }
        joined = look_up(rows, as_lookup(lookup), key_exprs)
        return joined.withColumn(name, array(*key_exprs)).drop(*key_exprs)

    num_buckets = 1 + size_bytes // _BYTES_PER_BUCKET

    def get_bucket(key: Column | str) -> Column:
        return pmod(F.hash(key), lit(num_buckets))

    bucketed = lookup.groupBy(get_bucket("key")).agg(to_json(collect_list(struct("*"))))
    entries_by_bucket = dict(bucketed.collect())
    buckets_json = ",".join(entries_by_bucket.get(i, "[]") for i in range(num_buckets))
    buckets = from_json(lit(f"[{buckets_json}]"), ArrayType(ArrayType(lookup.schema)))

    def get_value(key: Column) -> Column:
        return get(
            F.filter(buckets[get_bucket(key)], lambda entry: entry["key"] == key), 0
        )["value"]

    return rows.select("*", explode(array(transform(keys, get_value))).alias(name))
