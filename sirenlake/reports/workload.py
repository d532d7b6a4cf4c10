"""Workload reports: concurrent incidents and their effect on response times."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sirenlake.functions.clock import HOUR, day_of_week, period_index
from sirenlake.functions.incidents import is_set, valid_response_seconds
from sirenlake.jobs import job
from sirenlake.operators.intervals import compute_daily_peaks, compute_hourly_coverage
from sirenlake.operators.series import compute_block_offsets, with_running_total
from sirenlake.plans.staging import read_incidents
from sirenlake.schema import AREA, ASSIGNED_AT, CLOSED_AT, OPENED_AT
from sirenlake.storage.scratch import materialize

_BLOCK_SECONDS = 6 * HOUR


def open_peaks(incidents: DataFrame) -> DataFrame:
    """Return the peak number of concurrently open incidents and its time, per borough and date."""
    return compute_daily_peaks(incidents, ["borough"], OPENED_AT, CLOSED_AT)


def crew_load(incidents: DataFrame) -> DataFrame:
    """Compute active incident counts and crew busy seconds per dispatch area and clock hour."""
    return compute_hourly_coverage(
        incidents, [AREA], ASSIGNED_AT, CLOSED_AT
    ).withColumnsRenamed({"spans": "active_incidents", "seconds": "busy_seconds"})


def crews_needed(incidents: DataFrame, safety_factor: float = 1.645) -> DataFrame:
    """Estimate mean busy crews and required crews per active dispatch area and hour of the week.

    Means cover only dates with at least one crew assignment, so data gaps and outlier dates do not
    dilute them. The number of busy crews is approximately Poisson, so the requirement follows the
    square-root staffing rule: ``mean + safety_factor * sqrt(mean)``. The default leaves a crew
    available about 95% of the time.
    """
    assignments = materialize(
        incidents.select(AREA, ASSIGNED_AT, CLOSED_AT)
        .dropna()
        .where(F.col(ASSIGNED_AT) < F.col(CLOSED_AT))
    )
    dates = materialize(
        assignments.select(F.col(ASSIGNED_AT).cast("date").alias("date")).distinct()
    )
    weekday = day_of_week(F.col("date")).alias("day_of_week")
    hour_start = F.col("hour_start")
    hourly_load = (
        crew_load(assignments)
        .join(dates, hour_start.cast("date") == F.col("date"))
        .groupBy(AREA, weekday, F.hour(hour_start).alias("hour_of_day"))
        .agg(F.sum("busy_seconds").alias("seconds"))
        .join(dates.groupBy(weekday).count(), "day_of_week")
    )
    week_grid = (
        assignments.select(AREA)
        .distinct()
        .withColumn("day_of_week", F.explode(F.expr("sequence(0, 6)")))
        .withColumn("hour_of_day", F.explode(F.expr("sequence(0, 23)")))
    )
    avg_busy_crews = F.zeroifnull(F.col("seconds") / HOUR / F.col("count"))
    return week_grid.join(hourly_load, week_grid.columns, "left").select(
        *week_grid.columns,
        avg_busy_crews.alias("avg_busy_crews"),
        F.ceil(avg_busy_crews + safety_factor * F.sqrt(avg_busy_crews)).alias(
            "crews_to_plan"
        ),
    )


def _aggregate_area_events(incidents: DataFrame) -> DataFrame:
    """Aggregate open and close events per area, timestamp and borough.

    Response metrics are attributed to the incident's open event.
    """
    has_duration = F.coalesce(F.col(OPENED_AT) < F.col(CLOSED_AT), F.lit(False))
    is_open_event = F.col("end_no") == 0
    response_seconds = F.when(is_open_event, F.col("seconds"))
    return (
        incidents.dropna(subset=[AREA, OPENED_AT])
        .select(
            AREA,
            "borough",
            has_duration.alias("lasts"),
            valid_response_seconds().alias("seconds"),
            is_set("held_indicator").alias("held"),
            F.posexplode(F.array(OPENED_AT, CLOSED_AT)).alias("end_no", "instant"),
        )
        .where(is_open_event | F.col("lasts"))
        .groupBy(AREA, "instant", "borough")
        .agg(
            F.count_if(is_open_event & F.col("lasts")).alias("opened"),
            F.count_if(~is_open_event).alias("closed"),
            F.count(response_seconds).alias("responses"),
            F.sum(response_seconds).alias("seconds"),
            F.count_if(response_seconds.isNotNull() & F.col("held")).alias("held"),
        )
    )


def responses_by_load(incidents: DataFrame) -> DataFrame:
    """Aggregate valid responses by borough and number of incidents already open in their area.

    The open count is a running total of open events minus close events per dispatch area, which
    avoids a self-join on overlapping intervals.
    """
    events = materialize(_aggregate_area_events(incidents)).withColumn(
        "block", period_index(F.col("instant"), _BLOCK_SECONDS)
    )
    delta = F.col("opened") - F.col("closed")
    offsets = materialize(compute_block_offsets(events, [AREA], "block", delta))
    same_time_window = (
        Window.partitionBy(AREA, "block").orderBy("instant").rangeBetween(0, 0)
    )
    response_count = F.sum("responses")
    return (
        with_running_total(events, offsets, ["instant"], delta, "open_after")
        .withColumn(
            "open_load", F.col("open_after") - F.sum("opened").over(same_time_window)
        )
        .where("responses > 0")
        .groupBy("borough", "open_load")
        .agg(
            response_count.alias("valid_responses"),
            (F.sum("seconds") / response_count).alias("avg_response_seconds"),
            (F.sum("held") / response_count).alias("held_share"),
        )
    )


@job
def peak_open_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each borough's daily peak of concurrently open incidents."""
    return open_peaks(read_incidents(spark, data_dir, through="borough"))


@job
def hourly_crew_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate crew busy time to hourly buckets, per dispatch area."""
    return crew_load(read_incidents(spark, data_dir, through=AREA))


@job
def crew_requirement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the crews required in each dispatch area for every hour of the week."""
    return crews_needed(read_incidents(spark, data_dir, through=AREA))


@job
def response_by_open_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show how response time varies with the incidents already open in the dispatch area."""
    return responses_by_load(read_incidents(spark, data_dir, through=AREA))
