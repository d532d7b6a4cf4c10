"""Staging: clean and deduplicate raw string records into one typed row per incident.

The order matters. Records are cleaned first, so that padded ids match, and then deduplicated to
the latest version. Unknown boroughs are filtered last, so a superseded version never replaces a
latest version that was filtered out.
"""

from collections.abc import Sequence
from functools import cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sirenlake.functions.incidents import has_known_borough
from sirenlake.functions.parsing import (
    parse_int,
    parse_time,
    standard_spelling,
    trim_padding,
)
from sirenlake.jobs import job
from sirenlake.operators.latest import get_top_row_per_key
from sirenlake.schema import (
    AREA,
    ASSIGNED_AT,
    CLOSED_AT,
    DISTRICT_COLUMNS,
    DURATION_COLUMNS,
    INCIDENT_ID,
    OPENED_AT,
    STAGED_COLUMNS,
    TIME_COLUMNS,
    source_field,
)
from sirenlake.sources.tables import RAW, read_table
from sirenlake.storage.warehouse import publish_temp_view

STAGED_TABLE = "stage_incidents"

# The timestamps that determine the latest version of an incident, in priority order.
RECENCY_COLUMNS = (CLOSED_AT, ASSIGNED_AT, OPENED_AT)

# The full sort order for versions: recency, then every other column as a tiebreaker.
VERSION_RANKING = (
    *RECENCY_COLUMNS,
    *(name for name in STAGED_COLUMNS[1:] if name not in RECENCY_COLUMNS),
)

# The cleaning function for each column. Unlisted columns pass through unchanged.
CLEANERS = {
    **dict.fromkeys(
        (INCIDENT_ID, "initial_call_type", "final_call_type", AREA), trim_padding
    ),
    **dict.fromkeys(TIME_COLUMNS, parse_time),
    **dict.fromkeys((*DURATION_COLUMNS, *DISTRICT_COLUMNS), parse_int),
    "borough": standard_spelling,
}


@cache
def cleaned(column: str) -> Column:
    """Return the expression that derives a staged column from its raw field."""
    raw_value = F.col(source_field(column))
    return (CLEANERS[column](raw_value) if column in CLEANERS else raw_value).alias(
        column
    )


def clean(
    raw: DataFrame, columns: Sequence[str] = STAGED_COLUMNS, keep: Sequence[str] = ()
) -> DataFrame:
    """Trim and cast the staged ``columns``, passing the ``keep`` columns through unchanged."""
    return raw.select(*map(cleaned, columns), *keep)


def columns_through(last: str) -> tuple[str, ...]:
    """Return the staged columns up to and including ``last`` or the borough, whichever is later.

    Later columns only break ties between versions that match on all earlier ones. A job that does
    not read them can prune them, saving scan, parse and shuffle work without changing its result.
    """
    return STAGED_COLUMNS[
        : max(STAGED_COLUMNS.index(name) for name in (last, "borough")) + 1
    ]


def get_latest_versions(versions: DataFrame) -> DataFrame:
    """Deduplicate cleaned rows to the latest version of each id, regardless of borough."""
    return get_top_row_per_key(versions, [INCIDENT_ID], RECENCY_COLUMNS)


def differing_columns(left: str, right: str, columns: Sequence[str]) -> Column:
    """Return the comma-separated names of the ``columns`` that differ between two structs."""
    expressions = (
        f"if({left}.{name} <=> {right}.{name}, NULL, '{name}')" for name in columns
    )
    return F.concat_ws(",", *map(F.expr, expressions))


def stage(raw: DataFrame, through: str = STAGED_COLUMNS[-1]) -> DataFrame:
    """Stage a raw table, selecting the columns up to ``through`` (see :func:`columns_through`)."""
    return get_latest_versions(clean(raw, columns_through(through))).where(
        has_known_borough()
    )


def read_incidents(
    spark: SparkSession, data_dir: str, through: str = STAGED_COLUMNS[-1]
) -> DataFrame:
    """Read and stage the raw table in ``data_dir``."""
    return stage(read_table(spark, data_dir, RAW), through)


@job
def stage_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the typed, latest version of each incident whose borough is known."""
    return publish_temp_view(STAGED_TABLE, read_incidents(spark, data_dir))
