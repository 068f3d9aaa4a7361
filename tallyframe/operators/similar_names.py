"""Exact top-k name matching by edit distance, using an inverted bigram index.

A name of n characters, padded at both ends, has n + 1 bigrams, and one edit changes at most two of
them (Ukkonen, "Approximate string-matching with q-grams and maximal matches", 1992). The bigrams
that two names share therefore give a lower bound on their distance, as do the characters found in
only one of them. Distances are computed only for candidates that these bounds cannot prune.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    bit_count,
    bitwise_not,
    call_function,
    ceil,
    coalesce,
    col,
    collect_set,
    concat,
    count_if,
    desc,
    greatest,
    inline,
    levenshtein,
    lit,
    row_number,
    sequence,
    size,
    struct,
    substring,
    transform,
    zip_with,
)

from tallyframe.operators.joins import as_lookup
from tallyframe.session import checkpoint

_QUERY_KEY = ["block", "name"]
# Scoring more candidates in the first pass raises the pruning threshold for the rest.
_INITIAL_CANDIDATES_PER_RANK = 8


def _occurrence_indices(items: Column) -> Column:
    """Count the earlier occurrences of each item, so that a multiset can be treated as a set."""
    return transform(
        items,
        lambda item, index: size(
            F.filter(F.slice(items, 1, index), lambda x: x == item)
        ),
    )


def _with_name_features(df: DataFrame, name_col: str) -> DataFrame:
    """Add bigrams (``pairs``), ``<name_col>_length`` and the 64-bit mask ``<name_col>_letters``.

    Bit collisions between characters only loosen the bound. The first two occurrences of a to z
    each map to a distinct bit.
    """
    length = F.length(name_col)
    padded = concat(lit("\0"), col(name_col), lit("\0"))
    bigrams = transform(
        sequence(lit(1), length + 1), lambda pos: substring(padded, pos, 2)
    )
    char_codes = transform(F.slice("pairs", 2, length), lambda bigram: F.ascii(bigram))
    bit_positions = zip_with(
        char_codes,
        _occurrence_indices(char_codes),
        lambda code, occurrence: (code + 26 * occurrence) % 64,
    )

    def set_bit(mask: Column, position: Column) -> Column:
        return mask.bitwiseOR(call_function("shiftleft", lit(1).cast("long"), position))

    return df.withColumn("pairs", bigrams).withColumns(
        {
            f"{name_col}_length": length,
            f"{name_col}_letters": aggregate(
                bit_positions, lit(0).cast("long"), set_bit
            ),
            "pairs": zip_with(
                "pairs", _occurrence_indices(col("pairs")), lambda a, b: concat(a, b)
            ),
        }
    )


def _similarity_score(distance: Column, length: Column) -> Column:
    return 1 - distance / greatest("name_length", length)


def _edit_distance_lower_bound(shared_bigrams: Column, length: Column) -> Column:
    unmatched_bigrams = greatest("name_length", length) + 1 - shared_bigrams
    return greatest(ceil(unmatched_bigrams / 2), F.abs(col("name_length") - length))


def _probe_index(names: DataFrame, index_df: DataFrame, lengths: Column) -> DataFrame:
    """Find the candidates that share a bigram with a name or whose length is in ``lengths``.

    The ``hope`` column is an upper bound on each candidate's similarity score.
    """
    query_cols = [*_QUERY_KEY, "name_length", "name_letters", "to_beat"]
    num_partitions = int(names.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # Repartition by name before the fan-out, so matches are counted and ranked without a shuffle.
    probes_df = names.repartition(num_partitions, *_QUERY_KEY).select(
        *query_cols, _keys(lengths)
    )
    matches_df = probes_df.join(index_df, ["block", "pair", "of_length"])
    overlap_df = matches_df.groupBy(*matches_df.drop("pair", "of_length").columns).agg(
        count_if(col("pair") != "").alias("shared")
    )
    name_mask, candidate_mask, length = map(
        col, ("name_letters", "candidate_letters", "candidate_length")
    )
    missing_counts = [
        bit_count(a.bitwiseAND(bitwise_not(b)))
        for a, b in ((name_mask, candidate_mask), (candidate_mask, name_mask))
    ]
    min_distance = greatest(
        _edit_distance_lower_bound(col("shared"), length), *missing_counts
    )
    return overlap_df.withColumn("hope", _similarity_score(min_distance, length))


def _keys(lengths: Column) -> Column:
    """Generate index keys: one row per bigram in ``pairs``, and one per length bucket."""
    bigram_keys = transform("pairs", lambda bigram: struct(bigram, lit(0)))
    length_keys = transform(lengths, lambda length: struct(lit(""), length))
    key_schema = "array<struct<pair: string, of_length: int>>"
    return inline(concat(bigram_keys.cast(key_schema), length_keys.cast(key_schema)))


def _ranked(pairs_df: DataFrame, *sort_cols: Column) -> DataFrame:
    window = Window.partitionBy(*_QUERY_KEY).orderBy(*sort_cols, "candidate_no")
    return pairs_df.withColumn("rank_no", row_number().over(window))


def score_candidate_pairs(
    names: DataFrame, candidates: DataFrame, count: int
) -> DataFrame:
    """Score the name-candidate pairs needed to find each name's exact top ``count`` matches.

    The first pass scores the candidates with the highest upper bounds and the most shared bigrams.
    The score at rank ``count`` then becomes the threshold for pruning the rest, and determines the
    lengths at which a candidate with no shared bigrams could still qualify.
    """
    candidate_lengths = array("candidate_length")
    index_df = as_lookup(
        _with_name_features(candidates, "candidate")
        .select("*", _keys(candidate_lengths))
        .drop("pairs")
    )
    names = checkpoint(_with_name_features(names, "name"))
    score = _similarity_score(
        levenshtein("name", "candidate"), col("candidate_length")
    ).alias("score")
    is_first_pass = (col("shared") > 0) & (
        col("rank_no") <= _INITIAL_CANDIDATES_PER_RANK * count
    )

    def rank_candidates(queries_df: DataFrame, lengths: Column) -> DataFrame:
        priority = col("hope") + col("shared") / greatest(
            "name_length", "candidate_length"
        )
        return _ranked(
            _probe_index(queries_df, index_df, lengths),
            col("shared") == 0,
            priority.desc(),
        )

    ranked_df = rank_candidates(
        names.withColumn("to_beat", lit(0.0)), array().cast("array<int>")
    )
    first_pass_df = checkpoint(
        ranked_df.where(is_first_pass).select("name", *candidates.columns, score)
    )

    thresholds_df = _ranked(first_pass_df, desc("score")).where(col("rank_no") == count)
    bounded_df = names.join(
        thresholds_df.select(*_QUERY_KEY, "score"), _QUERY_KEY, "left"
    ).withColumns(
        {
            "to_beat": coalesce("score", lit(0.0)),
            "lengths": index_df.agg(collect_set("candidate_length")).scalar(),
        }
    )
    lengths = F.filter(
        "lengths",
        lambda n: _similarity_score(_edit_distance_lower_bound(lit(0), n), n)
        >= col("to_beat"),
    )
    second_pass_df = rank_candidates(bounded_df, lengths).where(
        ~is_first_pass & (col("hope") >= col("to_beat"))
    )
    return first_pass_df.union(
        second_pass_df.select("name", *candidates.columns, score)
    )


def find_closest_names(
    names: DataFrame, candidates: DataFrame, count: int
) -> DataFrame:
    """Return the top ``count`` candidates in the same ``block`` for each distinct ``name``.

    Candidates have a ``candidate`` string, a ``candidate_no`` tiebreaker (lowest first) and any
    other columns. Strings must be non-empty. ``score`` is 1 minus the edit distance divided by the
    longer length, in code points, and ``rank_no`` starts at 1.
    """
    ranked_df = _ranked(score_candidate_pairs(names, candidates, count), desc("score"))
    return ranked_df.where(col("rank_no") <= count)
