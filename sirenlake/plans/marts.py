"""The nine reporting marts, each a small aggregate of the enriched incidents.

Every mart aggregates before sorting or ranking. Map-side partial aggregation avoids skew from
high-volume boroughs, and window functions process only one row per month or borough.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sirenlake.functions.clock import seconds_between
from sirenlake.functions.incidents import has_valid_times, is_set
from sirenlake.functions.numeric import exact_mean, sum_if, two_decimals
from sirenlake.jobs import job
from sirenlake.plans.enrichment import with_derived_fields, with_descriptions
from sirenlake.plans.staging import read_incidents
from sirenlake.schema import (
    CLOSED_AT,
    INCIDENT_ID,
    OPENED_AT,
    RESPONSE_SECONDS,
    TOTAL,
    VALIDITY_FLAGS,
)
from sirenlake.sources.code_lists import read_current_code_lists
from sirenlake.storage.warehouse import publish_temp_view

SPECIAL_EVENT_TOTAL = "total_incidents_during_special_events"

# The marts that use descriptions from the code lists.
DESCRIBED_MARTS = ("mart_final_call_types", "mart_initial_call_types")

_WEIGHT = "incidents_in_row"
_PLACE_AND_TIME_KEYS = (
    "borough",
    "day_of_week_of_incident",
    "month_of_incident",
    "response_category",
    "special_event_indicator",
    *VALIDITY_FLAGS,
    INCIDENT_ID,
)
_CALL_TYPE_KEYS = ("inital_call_type_desc", "final_call_type_desc")


def _duration_measures() -> dict[str, Column]:
    """Return the duration measures, in seconds, that the marts average."""
    return {
        "duration": seconds_between(F.col(OPENED_AT), F.col(CLOSED_AT)),
        "dispatch": F.col("dispatch_response_seconds_qy"),
        "response": F.col(RESPONSE_SECONDS),
    }


def tally(incidents: DataFrame) -> DataFrame:
    """Pre-aggregate incidents in one scan into the counts and sums needed to build every mart."""
    grouping_sets = [_PLACE_AND_TIME_KEYS, _CALL_TYPE_KEYS]
    measures = _duration_measures()
    return (
        incidents.withColumn(
            INCIDENT_ID, F.left(INCIDENT_ID, F.lit(0))
        )  # Keep only nullness
        .withColumns(measures)
        .groupingSets(grouping_sets, *_PLACE_AND_TIME_KEYS, *_CALL_TYPE_KEYS)
        .agg(
            (F.grouping("borough") == 1).alias("by_call_types"),
            F.count("*").alias(_WEIGHT),
            *(F.sum(name).alias(f"{name}_sum") for name in measures),
            *(F.count(name).alias(f"{name}_terms") for name in measures),
        )
    )


def _weight(incidents: DataFrame) -> Column:
    return F.col(_WEIGHT) if _WEIGHT in incidents.columns else F.lit(1)


def _seconds(incidents: DataFrame, name: str) -> tuple[Column, Column | None]:
    """Return a duration's ``(sum, count)`` if pre-aggregated, otherwise ``(seconds, None)``."""
    if _WEIGHT in incidents.columns:
        return F.col(f"{name}_sum"), F.col(f"{name}_terms")
    return _duration_measures()[name], None


def _count_by_keys_desc(
    incidents: DataFrame, *keys: str, total: str = TOTAL
) -> DataFrame:
    counts = incidents.groupBy(*keys).agg(F.sum(_weight(incidents)).alias(total))
    return counts.orderBy(F.desc(total), *keys)


def open_to_close(incidents: DataFrame, as_duration: bool = False) -> DataFrame:
    """Average open time minus close time, in seconds. Negative unless ``as_duration`` is set."""
    duration, count = _seconds(incidents, "duration")
    mean = exact_mean(duration if as_duration else -duration, count)
    return incidents.agg(mean.alias("avg_incident_open_to_close_time"))


def mean_response_times(incidents: DataFrame) -> DataFrame:
    """Return mean dispatch and response seconds per borough, fastest dispatch first."""
    dispatch = "avg_dispatch_response_seconds"
    response = "avg_incident_response_seconds"
    return (
        incidents.where(has_valid_times())
        .groupBy("borough")
        .agg(
            two_decimals(exact_mean(*_seconds(incidents, "dispatch"))).alias(dispatch),
            two_decimals(exact_mean(*_seconds(incidents, "response"))).alias(response),
        )
        .orderBy(F.asc_nulls_last(dispatch), F.desc_nulls_last(response), "borough")
    )


def weekday_counts(incidents: DataFrame) -> DataFrame:
    """Count incidents per borough and day-of-week number, lowest count first."""
    weekday = "day_of_week_of_incident"
    return (
        incidents.groupBy("borough", weekday)
        .agg(F.sum(_weight(incidents)).alias(TOTAL))
        .withColumn(weekday, F.col(weekday).cast("string"))
        .orderBy(TOTAL, F.desc("borough"), F.asc_nulls_last(weekday))
    )


def growth(
    incidents: DataFrame, period: Sequence[str] = ("month_of_incident",)
) -> DataFrame:
    """Count incidents with an id per period, with the change from the previous non-empty period.

    The default period is the month number, which combines the same month across years. Pass
    ``("year_of_incident", "month_of_incident")`` to group by year as well.
    """
    id_count = sum_if(F.col(INCIDENT_ID).isNotNull(), _weight(incidents))
    totals = incidents.groupBy(*period).agg(id_count.alias(TOTAL))
    previous = F.lag(TOTAL).over(Window.orderBy(*map(F.asc_nulls_last, period)))
    change = F.col(TOTAL) - previous
    return totals.withColumns(
        {"mom_change": change, "mom_pct_change": F.try_divide(change, previous)}
    )


def borough_ranking(incidents: DataFrame) -> DataFrame:
    """Rank boroughs by incident count. Ties share a rank and leave a gap."""
    totals = incidents.groupBy("borough").agg(F.sum(_weight(incidents)).alias(TOTAL))
    return totals.withColumn(
        "rank", F.rank().over(Window.orderBy(F.desc(TOTAL))).cast("long")
    )


def response_category_counts(incidents: DataFrame) -> DataFrame:
    """Count incidents, valid or not, per borough and response category, highest count first."""
    return _count_by_keys_desc(incidents, "borough", "response_category")


def special_event_counts(incidents: DataFrame) -> DataFrame:
    """Count special event incidents per borough, highest first, omitting boroughs with none."""
    event_incidents = incidents.where(is_set("special_event_indicator"))
    return _count_by_keys_desc(event_incidents, "borough", total=SPECIAL_EVENT_TOTAL)


def final_call_type_counts(incidents: DataFrame) -> DataFrame:
    """Count incidents per final call type description. Unmatched codes are grouped as null."""
    return _count_by_keys_desc(incidents, "final_call_type_desc")


def initial_call_type_counts(incidents: DataFrame) -> DataFrame:
    """Count incidents per initial call type description. Unmatched codes are grouped as null."""
    return _count_by_keys_desc(incidents, "inital_call_type_desc")


class Mart(NamedTuple):
    """A mart definition: the function that builds it from enriched incidents, and its keys."""

    build: Callable[[DataFrame], DataFrame]
    keys: tuple[str, ...]


MARTS = {
    "mart_open_to_close": Mart(open_to_close, ()),
    "mart_avg_response_time": Mart(mean_response_times, ("borough",)),
    "mart_incident_dow": Mart(weekday_counts, ("borough", "day_of_week_of_incident")),
    "mart_growth_mom": Mart(growth, ("month_of_incident",)),
    "mart_rank_boroughs": Mart(borough_ranking, ("borough",)),
    "mart_response_category": Mart(
        response_category_counts, ("borough", "response_category")
    ),
    "mart_special_events": Mart(special_event_counts, ("borough",)),
    "mart_final_call_types": Mart(final_call_type_counts, ("final_call_type_desc",)),
    "mart_initial_call_types": Mart(
        initial_call_type_counts, ("inital_call_type_desc",)
    ),
}


def build_mart_from_aggregates(name: str, aggregates: DataFrame) -> DataFrame:
    """Build a mart from the pre-aggregated output of :func:`tally`."""
    return MARTS[name].build(
        aggregates.where(F.col("by_call_types") == (name in DESCRIBED_MARTS))
    )


def _publish(
    spark: SparkSession, data_dir: str, name: str, code: str | None = None
) -> DataFrame:
    """Publish a mart as a view over the raw table, looking up descriptions only for ``code``."""
    incidents = with_derived_fields(read_incidents(spark, data_dir, through="borough"))
    if code:
        incidents = with_descriptions(
            incidents, read_current_code_lists(spark, data_dir), code
        )
    return publish_temp_view(name, MARTS[name].build(incidents))


@job
def mart_open_to_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the mean of incident open time minus close time, in seconds."""
    return _publish(spark, data_dir, "mart_open_to_close")


@job
def mart_avg_response_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish mean dispatch and response seconds per borough, where both are flagged as valid."""
    return _publish(spark, data_dir, "mart_avg_response_time")


@job
def mart_incident_dow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish incident counts per borough and day of the week."""
    return _publish(spark, data_dir, "mart_incident_dow")


@job
def mart_growth_mom(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish incident counts per month number, with the month-over-month change."""
    return _publish(spark, data_dir, "mart_growth_mom")


@job
def mart_rank_boroughs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish boroughs ranked by incident count."""
    return _publish(spark, data_dir, "mart_rank_boroughs")


@job
def mart_response_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish counts of fast, moderate and slow responses per borough."""
    return _publish(spark, data_dir, "mart_response_category")


@job
def mart_special_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish special event incident counts per borough."""
    return _publish(spark, data_dir, "mart_special_events")


@job
def mart_final_call_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish incident counts per final call type, combining codes that share a description."""
    return _publish(spark, data_dir, "mart_final_call_types", code="final_call_type")


@job
def mart_initial_call_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish incident counts per initial call type, combining codes that share a description."""
    return _publish(
        spark, data_dir, "mart_initial_call_types", code="initial_call_type"
    )
