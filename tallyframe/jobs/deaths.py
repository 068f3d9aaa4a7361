"""Jobs for death certificates in the legacy (pre-1996) and current schemas."""

from __future__ import annotations

from collections.abc import Collection, Mapping
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    expr,
    isnotnull,
    isnull,
    left,
    lit,
    right,
    size,
    when,
)

from tallyframe.functions.ages import (
    AgeRange,
    age_band,
    coded_age_hours,
    coded_age_years,
)
from tallyframe.functions.dates import parse_date
from tallyframe.functions.text import (
    all_matching_rules,
    blank_to_null,
    first_non_empty,
    recode,
)
from tallyframe.jobs.common import BadInputError, quarantine, write_base_rows
from tallyframe.jobs.locations import with_municipality_path
from tallyframe.model import LOCATION_LEVELS
from tallyframe.operators.causes import (
    CERTIFICATE_LINES,
    cause_entries,
    cause_lookup,
    with_causes,
)
from tallyframe.operators.datasets import union_sources
from tallyframe.operators.linelists import pack_fields
from tallyframe.operators.occupations import match_occupations, occupation_lookup
from tallyframe.operators.rejects import (
    accepted,
    aggregate_and_stage,
    rejected,
    with_raw_record,
)
from tallyframe.operators.rows import stack, with_columns_evaluated_once
from tallyframe.session import stage
from tallyframe.sources.outputs import Output, Run

# Columns of the current schema (since 1996), the legacy schema, and those shared by both.
LAYOUTS = (
    ("dtobito", "codmunres", "codmunocor", "ocup", "linhaa", "linhab", "linhaii"),
    ("dataobito", "munires", "muniocor", "ocupacao", "causabas"),
)
SHARED_COLUMNS = ("idade", "sexo", "lococor", "idademae")
# Municipality code columns, as (current schema, legacy schema).
PLACE_COLUMNS = {
    "residence": ("codmunres", "munires"),
    "occurrence": ("codmunocor", "muniocor"),
}
# Certificate codes for sex, death in hospital, and unknown maternal age.
SEXES = {"0": "ignored", "1": "male", "2": "female"}
HOSPITAL = "1"
UNKNOWN_AGES = {"00": None, "99": None}
CENTURIES = (19, 20)

FIELDS = ("deaths", "hospital_deaths", "mother_age_sum")


def union_layouts(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames in either certificate schema, filling missing columns with null."""
    certificates = union_sources(dfs)
    missing_cols = [
        name
        for name in chain(*LAYOUTS, SHARED_COLUMNS)
        if name not in certificates.columns
    ]
    return certificates.withColumns(
        dict.fromkeys(missing_cols, lit(None).cast("string"))
    )


def place_code(axis: str) -> Column:
    """Return the municipality code for ``axis``, either ``residence`` or ``occurrence``."""
    return first_non_empty(*PLACE_COLUMNS[axis])


def date_of_death() -> Column:
    """Parse the date of death at the finest available precision: day, month or year."""
    current_col = col("dtobito")
    legacy_col = col("dataobito")
    text_by_format = {
        "ddMMyyyy": current_col,
        "MMyyyy": right(current_col, lit(6)),
        "yyyy": right(current_col, lit(4)),
        "yyMMdd": legacy_col,
        "yyMM": left(legacy_col, lit(4)),
        "yy": left(legacy_col, lit(2)),
    }
    return coalesce(
        *[
            parse_date(text, fmt, centuries=CENTURIES)
            for fmt, text in text_by_format.items()
        ]
    )


def _with_date_and_demographics(certificates: DataFrame) -> DataFrame:
    """Add ``real_date``, ``age_group`` and ``sex``, and a rejection ``reason`` for bad dates."""
    deaths = with_columns_evaluated_once(
        with_columns_evaluated_once(
            with_raw_record(certificates), real_date=date_of_death()
        ),
        years=coded_age_years("idade"),
        sex=blank_to_null(recode("sexo", SEXES)),
    )
    age_group = coalesce(age_band(col("years")), lit("unknown"))
    reason = when(isnull("real_date"), "bad_date")
    return deaths.withColumns({"age_group": age_group, "reason": reason})


def _validate_certificates(certificates: DataFrame) -> DataFrame:
    """Validate certificates and compute their ``FIELDS``.

    A valid certificate yields one row per axis; a rejected one yields a single row.
    """
    mother_age = when(
        col("idademae").rlike(r"\A[0-9]{2}\z"), recode("idademae", UNKNOWN_AGES)
    )
    deaths = with_columns_evaluated_once(
        _with_date_and_demographics(certificates), mother_age_sum=mother_age.cast("int")
    )
    axis_columns = [
        {"axis": lit(axis), "municipality_code": place_code(axis)}
        for axis in PLACE_COLUMNS
    ]
    return deaths.select(
        stack(*axis_columns),
        "real_date",
        "age_group",
        "sex",
        lit(1).alias("deaths"),
        col("lococor").eqNullSafe(HOSPITAL).cast("int").alias("hospital_deaths"),
        "mother_age_sum",
        "reason",
        "raw",
    ).where("reason IS NULL OR axis = 'residence'")


def ingest_death_records(
    certificates: DataFrame, folder: str, stop_on: Collection[str] = ()
) -> Output:
    """Publish daily ``counts`` on two axes: by place of ``residence`` and of ``occurrence``.

    Each axis has its own ``base_rows_<axis>``, ``fields_<axis>`` and ``locations_<axis>`` tables.
    Certificates without a valid date go to ``rejected``. Empty input raises ``BadInputError``.
    """
    if certificates.isEmpty():
        raise BadInputError("There are no death certificates")
    aggregated_df = aggregate_and_stage(
        _validate_certificates(certificates), dict.fromkeys(FIELDS, F.sum)
    )
    counts = accepted(aggregated_df).drop("input_rows")
    with Run(certificates.sparkSession, folder) as run:
        quarantine(run, rejected(aggregated_df), stop_on)
        run.write("counts", counts)
        for axis in PLACE_COLUMNS:
            axis_df = pack_fields(counts.where(col("axis") == axis), FIELDS)
            axis_df = axis_df.withColumn("source", lit(f"deaths_by_{axis}"))
            write_base_rows(
                run, axis_df, ["municipality_code", "age_group", "sex"], f"_{axis}"
            )
            run.write(
                f"locations_{axis}", axis_df.select("municipality_code").distinct()
            )
    return run


def enrich_death_records(
    certificates: DataFrame,
    code_lists: DataFrame,
    gazetteer: DataFrame,
    folder: str,
    stop_on: Collection[str] = (),
) -> Output:
    """Publish ``records``: one row per certificate, with residence, occupation and cause arrays.

    Certificates without a valid date go to ``rejected``. ``unmatched_codes`` counts the cause,
    occupation and municipality codes missing from the lookup tables.
    """
    df = _with_date_and_demographics(certificates).withColumns(
        {
            "municipality_code": place_code("residence"),
            "job_code": first_non_empty("ocup", "ocupacao"),
        }
    )
    df = with_municipality_path(df, gazetteer).withColumnRenamed(
        "match_rule", "place_rule"
    )
    df = match_occupations(df, "job_code", occupation_lookup(code_lists))
    df = with_causes(df, cause_lookup(cause_entries(code_lists)))
    unmatched_map = expr(
        """map('cause', unmatched_codes,
               'occupation', if(match_rule = 'unknown', array(job_code), NULL),
               'municipality', if(place_rule = 'unmatched', array(municipality_code), NULL))"""
    )
    enriched_df = df.select(
        *("record_id", "real_date", "age_group", "sex", *LOCATION_LEVELS, "occupation"),
        *[
            f"{line}_{part}"
            for line in CERTIFICATE_LINES
            for part in ("titles", "parents", "categories")
        ],
        size("unmatched_codes").alias("unmatched_causes"),
        unmatched_map.alias("unmatched"),
        "reason",
        when(isnotnull("reason"), col("raw")).alias("raw"),
    )
    with Run(certificates.sparkSession, folder) as run:
        enriched_df = stage(enriched_df)
        quarantine(
            run, enriched_df.dropna(subset="reason").select("raw.*", "reason"), stop_on
        )
        run.write("records", accepted(enriched_df).drop("unmatched"))
        codes_by_kind = accepted(enriched_df).select(
            explode("unmatched").alias("kind", "codes")
        )
        unmatched_codes = codes_by_kind.select("kind", explode("codes").alias("code"))
        run.write("unmatched_codes", unmatched_codes.groupBy("kind", "code").count())
    return run


def deaths_by_occupation(
    certificates: DataFrame, code_lists: DataFrame, folder: str
) -> Output:
    """Publish ``deaths`` by occupation and sex code, and report ``unknown_codes``."""
    code = first_non_empty("ocup", "ocupacao").alias("code")
    code_counts = certificates.groupBy(
        code, blank_to_null("sexo").alias("sex_code")
    ).count()
    deaths = F.sum("count").alias("deaths")
    with Run(certificates.sparkSession, folder) as run:
        matched_df = run.save(
            "codes",
            match_occupations(code_counts, "code", occupation_lookup(code_lists)),
        )
        run.write(
            "deaths",
            matched_df.groupBy("match_rule", "occupation", "sex_code").agg(deaths),
        )
        run.write(
            "unknown_codes",
            matched_df.where("match_rule = 'unknown'").groupBy("code").agg(deaths),
        )
    return run


def deaths_by_age_range(
    certificates: DataFrame, ranges: Mapping[str, AgeRange]
) -> DataFrame:
    """Return ``deaths`` and mean age (``mean_hours``) by range and sex code; ranges may overlap."""
    age_counts = certificates.groupBy(
        "idade", blank_to_null("sexo").alias("sex_code")
    ).count()
    hours, count = col("hours"), col("count")
    matching_ranges = all_matching_rules(
        {name: age_range.holds(hours) for name, age_range in ranges.items()}
    )
    return (
        age_counts.withColumn("hours", coded_age_hours("idade"))
        .withColumn("age_range", explode(matching_ranges))
        .groupBy("age_range", "sex_code")
        .agg(
            F.sum(count).alias("deaths"),
            (F.sum(hours * count) / F.sum(count)).alias("mean_hours"),
        )
    )
