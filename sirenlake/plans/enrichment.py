"""Enrich incidents with calendar fields, a response category and three code descriptions."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sirenlake.functions.clock import day_of_week
from sirenlake.functions.incidents import response_category
from sirenlake.jobs import job
from sirenlake.operators.joins import look_up
from sirenlake.plans.staging import read_incidents
from sirenlake.schema import OPENED_AT
from sirenlake.sources.code_lists import CodeLists, read_current_code_lists
from sirenlake.storage.warehouse import publish_temp_view

ENRICHED_TABLE = "enrich_incidents"
ENRICHED_PARTITION = "month_of_incident"

# Code column -> published description column. Dashboards depend on the misspelling "inital".
DESCRIPTION_COLUMNS = {
    "incident_disposition_code": "disposition_desc",
    "initial_call_type": "inital_call_type_desc",
    "final_call_type": "final_call_type_desc",
}


def with_derived_fields(incidents: DataFrame) -> DataFrame:
    """Add the weekday, month, year and hour of the open time, and the response category."""
    opened_at = F.col(OPENED_AT)
    extractors = {
        "day_of_week": day_of_week,
        "month": F.month,
        "year": F.year,
        "hour": F.hour,
    }
    date_parts = {
        f"{name}_of_incident": extract(opened_at).cast("long")
        for name, extract in extractors.items()
    }
    return incidents.withColumns(
        {**date_parts, "response_category": response_category()}
    )


def with_descriptions(
    incidents: DataFrame, code_lists: CodeLists, *code_columns: str
) -> DataFrame:
    """Add descriptions for ``code_columns`` (default: all three). No rows are dropped or added."""
    for column in code_columns or DESCRIPTION_COLUMNS:
        incidents = look_up(
            incidents,
            column,
            code_lists.for_column(column),
            DESCRIPTION_COLUMNS[column],
        )
    return incidents


def enrich(incidents: DataFrame, code_lists: CodeLists) -> DataFrame:
    """Add all eight enrichment columns to the staged incidents."""
    return with_descriptions(with_derived_fields(incidents), code_lists)


def count_code_usage(incidents: DataFrame) -> DataFrame:
    """Count ``incidents`` per code column (``column_name``) and non-null ``code``."""
    return (
        incidents.unpivot([], list(DESCRIPTION_COLUMNS), "column_name", "code")
        .where(F.col("code").isNotNull())
        .groupBy("column_name", "code")
        .agg(F.count("*").alias("incidents"))
    )


def stack_code_lists(
    code_lists: CodeLists, description_column: str = "description"
) -> DataFrame:
    """Union the code lists, keyed by ``column_name`` and ``code`` like :func:`count_code_usage`."""
    lookups = (
        code_lists.for_column(column)
        .select(F.lit(column), "*")
        .toDF("column_name", "code", description_column)
        for column in DESCRIPTION_COLUMNS
    )
    return reduce(DataFrame.union, lookups)


@job
def enrich_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the staged incidents with calendar fields, a response category and descriptions."""
    code_lists = read_current_code_lists(spark, data_dir)
    return publish_temp_view(
        ENRICHED_TABLE, enrich(read_incidents(spark, data_dir), code_lists)
    )
