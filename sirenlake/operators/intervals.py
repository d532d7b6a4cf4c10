"""Count concurrent time intervals with a sweep line over their endpoints.

Intervals are half-open: [start, end). Each emits +1 at its start and -1 at its end, so the cost is
linear in the number of intervals regardless of their length or overlap. Intervals with a null
endpoint or a non-positive duration are ignored. Windows over a whole key process at most one row
per calendar hour.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sirenlake.functions.clock import HOUR, period_index, period_start, seconds_between
from sirenlake.functions.numeric import sum_if
from sirenlake.operators.series import explode_range


def _explode_endpoints(
    intervals: DataFrame, keys: Sequence[str], start: str, end: str
) -> DataFrame:
    endpoints = F.expr(f"stack(2, {start}, 1, {end}, -1) AS (instant, change)")
    return intervals.where(F.col(start) < F.col(end)).select(*keys, endpoints)


def compute_daily_peaks(
    intervals: DataFrame, keys: Sequence[str], start: str, end: str
) -> DataFrame:
    """Compute peak concurrency for each key and ``calendar_date`` with an open interval.

    Returns the peak (``peak_open``), when it was first reached (``peak_at``) and the number of
    intervals open at the start of the day (``open_at_midnight``).
    """
    event_time = F.col("instant")
    delta = F.col("change")
    intra_hour_window = Window.partitionBy(*keys, "hour_no").orderBy("instant")
    is_midnight = event_time == event_time.cast("date").cast("timestamp_ntz")
    hourly_df = (
        _explode_endpoints(intervals, keys, start, end)
        .groupBy(*keys, "instant")
        .agg(F.sum(delta).alias("change"))
        .withColumn("hour_no", period_index(event_time, HOUR))
        .withColumn("fall", -F.sum(delta).over(intra_hour_window))
        .groupBy(*keys, "hour_no")
        .agg(
            F.sum(delta).alias("net"),
            F.min(F.struct("fall", "instant")).alias("top"),
            sum_if(is_midnight, delta).alias("midnight_change"),
        )
    )

    open_before_hour = F.col("base")
    hourly_window = Window.partitionBy(*keys).orderBy("hour_no")
    daily_df = (
        hourly_df.withColumn("base", F.sum("net").over(hourly_window) - F.col("net"))
        .groupBy(*keys, F.col("top.instant").cast("date").alias("day"))
        .agg(
            F.min(
                F.struct(
                    (F.col("top.fall") - open_before_hour).alias("fall"), "top.instant"
                )
            ).alias("top"),
            F.min_by(open_before_hour + F.col("midnight_change"), "hour_no").alias(
                "at_start"
            ),
            F.max_by(open_before_hour + F.col("net"), "hour_no").alias("at_end"),
        )
    )

    # Forward-fill days that have no endpoints with the most recent end-of-day count.
    gap_days = (
        F.datediff(F.lead("day").over(Window.partitionBy(*keys).orderBy("day")), "day")
        - 1
    )
    days_to_fill = F.when(F.col("at_end") > 0, gap_days).otherwise(0)
    has_endpoints = F.col("days_later") == 0
    date = F.date_add("day", "days_later")
    open_at_midnight = F.when(has_endpoints, F.col("at_start")).otherwise(
        F.col("at_end")
    )
    peaks_after_midnight = has_endpoints & (-F.col("top.fall") > open_at_midnight)
    peak_at = F.when(peaks_after_midnight, F.col("top.instant")).otherwise(
        date.cast("timestamp_ntz")
    )
    return (
        explode_range(daily_df, "days_later", F.lit(0), days_to_fill)
        .select(
            *keys,
            date.alias("calendar_date"),
            F.when(peaks_after_midnight, -F.col("top.fall"))
            .otherwise(open_at_midnight)
            .alias("peak_open"),
            peak_at.alias("peak_at"),
            open_at_midnight.alias("open_at_midnight"),
        )
        .where("peak_open > 0")
    )


def compute_hourly_coverage(
    intervals: DataFrame, keys: Sequence[str], start: str, end: str
) -> DataFrame:
    """Return the interval count (``spans``) and overlap ``seconds`` per key and ``hour_start``."""
    delta = F.col("change")
    seconds_into_hour = seconds_between(
        period_start(F.col("hour_no"), HOUR), F.col("instant")
    )
    hourly_window = Window.partitionBy(*keys).orderBy("hour_no")
    hourly_df = (
        _explode_endpoints(intervals, keys, start, end)
        .withColumn("hour_no", period_index(F.col("instant"), HOUR))
        .withColumn("into_hour", seconds_into_hour)
        .groupBy(*keys, "hour_no")
        .agg(
            F.sum(delta).alias("net"),
            F.count_if((delta < 0) & (F.col("into_hour") > 0)).alias("ended_inside"),
            F.sum(
                F.when(delta < 0, F.col("into_hour")).otherwise(-F.col("into_hour"))
            ).alias("part_hours"),
        )
        .withColumn("at_end", F.sum("net").over(hourly_window))
    )

    # Count a full hour for each interval open at the hour's end, then adjust for partial hours.
    open_at_end = F.col("at_end")
    last_hour = F.when(
        open_at_end > 0, F.lead("hour_no").over(hourly_window) - 1
    ).otherwise(F.col("hour_no"))
    has_endpoints = F.col("hour") == F.col("hour_no")
    seconds = open_at_end * HOUR + F.when(has_endpoints, F.col("part_hours")).otherwise(
        0
    )
    return (
        explode_range(hourly_df, "hour", F.col("hour_no"), last_hour)
        .select(
            *keys,
            period_start(F.col("hour"), HOUR).alias("hour_start"),
            (
                open_at_end + F.when(has_endpoints, F.col("ended_inside")).otherwise(0)
            ).alias("spans"),
            seconds.cast("double").alias("seconds"),
        )
        .where("spans > 0")
    )
