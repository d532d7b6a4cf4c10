"""Cube aggregations over every combination of several dimensions.

A cube expands each input row once per grouping set. Both reports therefore pre-aggregate to the
finest grain before cubing, which avoids replicating every incident 16 or 32 times.
"""

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sirenlake.functions.incidents import (
    incident_month,
    is_slow,
    is_valid_response,
    response_category,
    valid_response_seconds,
)
from sirenlake.functions.numeric import meets_min_ratio
from sirenlake.jobs import job
from sirenlake.plans.staging import read_incidents
from sirenlake.schema import MONTH, OPENED_AT, TOTAL
from sirenlake.storage.scratch import materialize
from sirenlake.storage.warehouse import Warehouse

CUBE_TABLE = "incident_cube"


def dashboard_cube(incidents: DataFrame) -> DataFrame:
    """Build a cube of counts and mean response time by borough, month, severity and category.

    ``rolled_up`` is the grouping id: a bitmask of the rolled-up dimensions, with bits 8, 4, 2 and 1
    in the order above. It distinguishes a subtotal from a null dimension value.
    """
    dimensions = ("borough", MONTH, "final_severity_level_code", "response_category")
    pre_aggregated = (
        incidents.withColumns(
            {MONTH: incident_month(), "response_category": response_category()}
        )
        .groupBy(*dimensions)
        .agg(
            F.count("*").alias("incidents"),
            F.count(valid_response_seconds()).alias("responses"),
            F.sum(valid_response_seconds()).alias("seconds"),
        )
    )
    return (
        pre_aggregated.cube(*dimensions)
        .agg(
            F.grouping_id().cast("int").alias("rolled_up"),
            F.sum("incidents").alias(TOTAL),
            F.sum("responses").alias("valid_responses"),
            F.try_divide(F.sum("seconds"), F.sum("responses")).alias(
                "avg_response_seconds"
            ),
        )
        .select(
            "rolled_up", *dimensions, TOTAL, "valid_responses", "avg_response_seconds"
        )
    )


def slow_patterns(
    incidents: DataFrame,
    min_support: Fraction = Fraction(1, 1000),
    min_confidence: Fraction = Fraction(1, 2),
) -> DataFrame:
    """Mine association rules from call attributes to a slow response.

    A pattern is reported if its slow responses make up at least ``min_support`` of all valid
    responses and at least ``min_confidence`` of the responses matching the pattern. Each attribute
    is single-valued, so a cube gives exact counts for every pattern.
    """
    attributes = {
        "borough": F.col("borough"),
        "call": F.col("initial_call_type"),
        "held": F.col("held_indicator"),
        "hour": F.hour(OPENED_AT),
        "severity": F.col("initial_severity_level_code"),
    }
    pre_aggregated = materialize(
        incidents.where(is_valid_response())
        .groupBy(*(value.alias(name) for name, value in attributes.items()))
        .agg(F.count("*").alias("valid"), F.count_if(is_slow()).alias("slow"))
    )
    total_valid, total_slow = (
        F.lit(total).cast("long")
        for total in pre_aggregated.agg(F.sum("valid"), F.sum("slow")).first()
    )
    items = F.array_compact(
        F.array(*(F.concat(F.lit(f"{name}="), name) for name in attributes))
    )
    # A row grouped by a null attribute value is missing an item, so it is not a distinct pattern.
    is_complete = F.size(items) + F.bit_count("left_out") == len(attributes)
    responses = F.col("responses")
    slow_responses = F.col("slow_responses")
    return (
        pre_aggregated.cube(*attributes)
        .agg(
            F.grouping_id().alias("left_out"),
            F.sum("valid").alias("responses"),
            F.sum("slow").alias("slow_responses"),
        )
        .where(meets_min_ratio(slow_responses, total_valid, min_support))
        .where(meets_min_ratio(slow_responses, responses, min_confidence))
        .where(is_complete & (F.size(items) > 0))
        .select(
            F.array_join(items, "|").alias("pattern"),
            responses,
            slow_responses,
            (slow_responses / responses).alias("confidence"),
            F.try_divide(slow_responses / responses, total_slow / total_valid).alias(
                "lift"
            ),
        )
    )


@job
def incident_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish counts and mean response times with all subtotals, for dashboards."""
    cube = dashboard_cube(read_incidents(spark, data_dir, through="borough"))
    return Warehouse.temporary(spark).replace(CUBE_TABLE, cube)


@job
def slow_response_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine frequent combinations of call attributes for which most responses are slow."""
    return slow_patterns(read_incidents(spark, data_dir, through="borough"))
