"""Data quality audits of raw and staged records, including issues that staging masks."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sirenlake.functions.clock import seconds_between
from sirenlake.functions.incidents import has_accepted_borough, has_known_borough
from sirenlake.functions.numeric import sum_if
from sirenlake.functions.parsing import (
    parse_int,
    parse_time,
    standard_spelling,
    trim_padding,
)
from sirenlake.jobs import job
from sirenlake.operators import checks
from sirenlake.operators.joins import join_group_aggregate
from sirenlake.operators.latest import get_top_row_per_key
from sirenlake.operators.sessions import split_overlapping_blocks
from sirenlake.plans.enrichment import stack_code_lists, count_code_usage
from sirenlake.plans.staging import (
    RECENCY_COLUMNS,
    VERSION_RANKING,
    clean,
    cleaned,
    read_incidents,
    stage,
)
from sirenlake.schema import (
    ACCEPTED_BOROUGHS,
    ASSIGNED_AT,
    DISTRICT_COLUMNS,
    DURATION_COLUMNS,
    INCIDENT_ID,
    ON_SCENE_AT,
    OPENED_AT,
    RESPONSE_SECONDS,
    SOURCE_FIELDS,
    TIME_COLUMNS,
    source_field,
)
from sirenlake.sources.code_lists import CodeLists, read_current_code_lists
from sirenlake.sources.tables import RAW, read_table
from sirenlake.storage.scratch import materialize
from sirenlake.storage.warehouse import Warehouse

REJECT_TABLE = "rejected_records"
SUPERSEDED = "superseded"

# Skew threshold: the maximum rows per id, as a fraction of the average shuffle partition's rows.
RUNAWAY_SHARE = 0.1

# Rule name -> (reported duration column, start timestamp column, end timestamp column).
REPORTED_DURATIONS = {
    "dispatch": ("dispatch_response_seconds_qy", OPENED_AT, ASSIGNED_AT),
    "travel": ("incident_travel_tm_seconds_qy", ASSIGNED_AT, ON_SCENE_AT),
    "response": (RESPONSE_SECONDS, OPENED_AT, ON_SCENE_AT),
}


def _find_rows_with_duplicate_ids(raw: DataFrame) -> DataFrame:
    """Return raw rows with a duplicate trimmed id. Only ids are shuffled to detect duplicates."""
    rows = raw.where(F.col(INCIDENT_ID).isNotNull()).withColumn(
        INCIDENT_ID, cleaned(INCIDENT_ID)
    )
    duplicate_ids = rows.groupBy(INCIDENT_ID).count().where("count > 1").drop("count")
    return join_group_aggregate(rows, duplicate_ids, [INCIDENT_ID], "left_semi")


def find_duplicate_ids(raw: DataFrame) -> DataFrame:
    """Return duplicate trimmed ids with their counts of records, distinct versions and loads.

    Distinct counts shuffle on both id and value, which spreads a skewed id across partitions.
    """
    version = F.struct(*(name for name in SOURCE_FIELDS if name != INCIDENT_ID))
    return (
        _find_rows_with_duplicate_ids(raw)
        .groupBy(INCIDENT_ID)
        .agg(
            F.count("*").alias("n_records"),
            F.count_distinct(version).alias("n_versions"),
            F.count_distinct("run_id").alias("n_runs"),
        )
    )


def find_tied_versions(raw: DataFrame) -> DataFrame:
    """Return ids whose latest versions tie on all recency columns but differ in other columns.

    ``tied_rows`` counts those versions, including duplicates. ``disputed_columns`` lists the
    columns in which any two of them differ, using null-safe comparison.
    """
    conflict_exprs = (
        F.expr(
            f"if(min({c}) < max({c}) OR count({c}) NOT IN (0, count(*)), '{c}', NULL)"
        )
        for c in VERSION_RANKING
        if c not in RECENCY_COLUMNS
    )
    ties = (
        clean(_find_rows_with_duplicate_ids(raw))
        .groupBy(INCIDENT_ID, *RECENCY_COLUMNS)
        .agg(
            F.count("*").alias("tied_rows"),
            F.concat_ws(",", *conflict_exprs).alias("disputed_columns"),
        )
    )
    latest = get_top_row_per_key(ties, [INCIDENT_ID], RECENCY_COLUMNS)
    return latest.where(F.col("disputed_columns") != "").drop(*RECENCY_COLUMNS)


def longest_silences(incidents: DataFrame, top: int = 10) -> DataFrame:
    """Return the ``top`` longest gaps between incidents for each accepted borough.

    The table's earliest and latest open times act as boundaries, so this also detects boroughs
    whose records start late, end early or are missing entirely.
    """
    open_times = materialize(incidents.select("borough", OPENED_AT).dropna().distinct())
    time_bounds = open_times.agg(
        F.array(F.min(OPENED_AT), F.max(OPENED_AT)).alias("ends")
    )
    boundary_rows = time_bounds.withColumn(
        "borough", F.explode(F.lit(list(ACCEPTED_BOROUGHS)))
    ).select("borough", F.explode("ends"))
    block_window = Window.partitionBy("borough", "block").orderBy(
        OPENED_AT, F.desc("lent")
    )
    gap_seconds = seconds_between(F.col("silent_from"), F.col(OPENED_AT))
    rank_window = Window.partitionBy("borough").orderBy(
        gap_seconds.desc(), "silent_from"
    )
    return (
        split_overlapping_blocks(
            open_times.where(has_accepted_borough()).union(boundary_rows)
        )
        .withColumn("silent_from", F.lag(OPENED_AT).over(block_window))
        .where(gap_seconds > 0)
        .select(
            "borough",
            F.row_number().over(rank_window).alias("place"),
            "silent_from",
            F.col(OPENED_AT).alias("silent_until"),
            gap_seconds.cast("double").alias("silent_seconds"),
        )
        .where(F.col("place") <= top)
    )


def unaccepted_boroughs(raw: DataFrame) -> DataFrame:
    """Return borough values outside the accepted five in the ``raw`` and ``staged`` layers."""
    check = checks.accepted_values("accepted_borough", "borough", ACCEPTED_BOROUGHS)

    def find_violations(layer: str, rows: DataFrame) -> DataFrame:
        return check.violations(rows).select(F.lit(layer).alias("layer"), "*")

    return find_violations("raw", raw).union(
        find_violations("staged", stage(raw, through="borough"))
    )


def unmatched_codes(incidents: DataFrame, code_lists: CodeLists) -> DataFrame:
    """Return codes missing from their code list, flagging those that match once normalized."""
    known_codes = stack_code_lists(code_lists).select("column_name", "code")
    unmatched = count_code_usage(incidents).join(
        known_codes, ["column_name", "code"], "left_anti"
    )
    lookup = known_codes.select(
        "column_name", F.col("code").alias("fixed"), F.lit(True).alias("hit")
    )
    return (
        unmatched.withColumn("fixed", standard_spelling(F.col("code")))
        .join(lookup, ["column_name", "fixed"], "left")
        .select(
            "column_name",
            "code",
            "incidents",
            F.col("hit").isNotNull().alias("fixable"),
        )
    )


def broken_timelines(incidents: DataFrame, tolerance_seconds: float = 1) -> DataFrame:
    """Return a row per incident and violated rule: out-of-order times or a duration mismatch."""
    max_backward_seconds = F.greatest(
        *(
            seconds_between(F.col(time_column), F.greatest(*TIME_COLUMNS[: index + 1]))
            for index, time_column in enumerate(TIME_COLUMNS)
            if index
        )
    )
    errors = {"out_of_order": F.when(max_backward_seconds > 0, max_backward_seconds)}
    for rule, (reported, start, end) in REPORTED_DURATIONS.items():
        error = F.col(reported) - seconds_between(F.col(start), F.col(end))
        errors[rule] = F.when(F.abs(error) > tolerance_seconds, error)
    return (
        incidents.select(
            INCIDENT_ID, *(e.cast("double").alias(rule) for rule, e in errors.items())
        )
        .unpivot(INCIDENT_ID, list(errors), "rule_name", "off_by_seconds")
        .where(F.col("off_by_seconds").isNotNull())
    )


def profile_columns(raw: DataFrame) -> DataFrame:
    """Return the null, blank, distinct and unparsable counts and max length per source field.

    Rows are pre-aggregated by value, so each distinct value is trimmed and parsed only once.
    """
    column_name = F.col("column_name")
    value = F.col("value")
    row_count = F.col("rows")
    is_timestamp = column_name.isin(*map(source_field, TIME_COLUMNS))
    is_numeric = column_name.isin(*DURATION_COLUMNS, *DISTRICT_COLUMNS)
    is_unparsable = value.isNotNull() & (
        (is_timestamp & parse_time(value).isNull())
        | (is_numeric & parse_int(value).isNull())
    )
    field_names = F.lit(list(SOURCE_FIELDS))
    value_counts = (
        raw.select(F.posexplode(F.array(*SOURCE_FIELDS)).alias("field_no", "value"))
        .groupBy("field_no", "value")
        .agg(F.count("*").alias("rows"))
        .select(F.get(field_names, "field_no").alias("column_name"), "value", "rows")
    )
    zero_counts = raw.sparkSession.range(1).select(
        F.explode(field_names), F.lit(None), F.lit(0)
    )
    return (
        value_counts.union(zero_counts)
        .groupBy("column_name")
        .agg(
            sum_if(value.isNull(), row_count).alias("null_count"),
            sum_if(trim_padding(value) == "", row_count).alias("blank_count"),
            F.count(value).alias("distinct_count"),
            F.max(F.length(value)).alias("max_length"),
            F.when(is_timestamp | is_numeric, sum_if(is_unparsable, row_count)).alias(
                "unreadable_count"
            ),
        )
    )


def _row_locator() -> Column:
    """Identify a row by Parquet file and index: unique among duplicates and stable on retry."""
    return F.struct(
        F.xxhash64("_metadata.file_path").alias("file"), "_metadata.row_index"
    )


def _with_version(rows: DataFrame) -> DataFrame:
    """Add the staged ``borough`` and the ``version`` ranking key for each raw ``record``."""
    flattened = rows.select("*", *(f"record.{name}" for name in SOURCE_FIELDS))
    version = F.struct(*VERSION_RANKING, "address").alias("version")
    return clean(flattened, keep=rows.columns).select(*rows.columns, "borough", version)


def _find_skewed_ids(rows: DataFrame) -> DataFrame:
    """Return trimmed ids whose row count exceeds ``RUNAWAY_SHARE`` of an average partition."""
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    counts = rows.groupBy("trimmed_id").count()
    rows_per_partition = counts.agg(F.sum("count")).scalar() / num_partitions
    return counts.where(F.col("count") > RUNAWAY_SHARE * rows_per_partition).drop(
        "count"
    )


def rejected_rows(raw: DataFrame) -> DataFrame:
    """Return the rows that staging drops from a Parquet table, unchanged and with a ``reason``.

    Records are shuffled once by id, and only ids with a rejected row are parsed and ranked.
    To avoid sending all rows of a skewed id to one task, its top-ranked version is precomputed
    with an aggregation and its rows are salted across all tasks.
    """
    rows = raw.select(
        cleaned(INCIDENT_ID).alias("trimmed_id"),
        _row_locator().alias("address"),
        F.struct(*raw.columns).alias("record"),
    )
    top_version = F.struct("winner.borough", "winner.address")
    skewed_top_versions = (
        _with_version(
            join_group_aggregate(
                rows, _find_skewed_ids(rows), ["trimmed_id"], "left_semi"
            )
        )
        .groupBy("trimmed_id")
        .agg(F.max("version").alias("winner"))
        .select("trimmed_id", top_version.alias("verdict"))
    )
    is_skewed = F.col("verdict").isNotNull()
    id_window = Window.partitionBy("trimmed_id", "salt")
    salted = (
        join_group_aggregate(rows, skewed_top_versions, ["trimmed_id"], "left")
        .withColumn("salt", F.when(is_skewed, F.hash("address")))
        .withColumn("contested", is_skewed | (F.count("*").over(id_window) > 1))
    )
    reason = (
        F.when(has_known_borough(), SUPERSEDED)
        .when(F.col("borough").isNull(), "null_borough")
        .otherwise("unknown_borough")
    )
    return (
        _with_version(salted)
        .where(F.col("contested") | ~has_known_borough())
        .withColumn("winner", F.max("version").over(id_window))
        .withColumn("verdict", F.coalesce("verdict", top_version))
        .select(
            "record",
            "verdict.borough",
            F.expr("address = verdict.address").alias("won"),
        )
        .where(~F.col("won") | ~has_known_borough())
        .select("record.*", reason.alias("reason"))
    )


@job
def check_unique_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """List duplicate raw ids, distinguishing exact duplicates from differing versions."""
    return find_duplicate_ids(read_table(spark, data_dir, RAW))


@job
def check_tied_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """List incidents whose timestamps do not identify a single latest version, for review."""
    return find_tied_versions(read_table(spark, data_dir, RAW))


@job
def check_silent_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each borough's ten longest gaps between incidents, which may indicate missing pages."""
    return longest_silences(read_incidents(spark, data_dir, through="borough"))


@job
def check_missing_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """List raw records with a null id, which staging would deduplicate into one incident."""
    return checks.not_null("not_null_id", INCIDENT_ID).violations(
        read_table(spark, data_dir, RAW)
    )


@job
def check_accepted_boroughs(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the borough values outside the five accepted names, before and after staging."""
    return unaccepted_boroughs(read_table(spark, data_dir, RAW))


@job
def check_unmatched_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List incident codes that are missing from the code lists."""
    incidents = read_incidents(spark, data_dir, through="borough")
    return unmatched_codes(incidents, read_current_code_lists(spark, data_dir))


@job
def check_timelines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find incidents whose timestamps are out of order or do not match the reported durations."""
    return broken_timelines(read_incidents(spark, data_dir, through="borough"))


@job
def raw_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every raw field, including the values that staging silently converts to null."""
    return profile_columns(read_table(spark, data_dir, RAW))


@job
def staging_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store every raw row that staging rejects, and return raw and rejected counts per id."""
    rejects = Warehouse.temporary(spark).replace(
        REJECT_TABLE, rejected_rows(read_table(spark, data_dir, RAW))
    )
    retained_count = (F.col("reason") == SUPERSEDED).cast("long")
    return rejects.groupBy(cleaned(INCIDENT_ID), "reason").agg(
        (F.count("*") + retained_count).alias("raw_rows"),
        F.count("*").alias("rejected_rows"),
    )
