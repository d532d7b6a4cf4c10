"""Incident demand over time: monthly growth, daily trends, weekly seasonality and spikes.

Incidents are first aggregated by borough and period, so all later steps scale with the date range
rather than the number of incidents.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sirenlake.functions.clock import day_of_week, count_weekday_occurrences
from sirenlake.functions.incidents import incident_date, incident_month
from sirenlake.jobs import job
from sirenlake.operators.series import fill_calendar
from sirenlake.plans.staging import read_incidents
from sirenlake.schema import MONTH, OPENED_AT, TOTAL
from sirenlake.storage.scratch import materialize

_DAY = "incident_date"
_HOURS_PER_WEEK = 7 * 24


def _filter_dated_incidents(incidents: DataFrame) -> DataFrame:
    return incidents.where(F.col(OPENED_AT).isNotNull())


def _count_by(incidents: DataFrame, period: Column) -> DataFrame:
    return (
        _filter_dated_incidents(incidents)
        .groupBy("borough", period)
        .agg(F.count("*").alias(TOTAL))
    )


def count_daily_incidents(incidents: DataFrame) -> DataFrame:
    """Count incidents per borough and day over the full date range, filling missing days with 0."""
    return fill_calendar(
        _count_by(incidents, incident_date()), ["borough"], _DAY, "day"
    )


def monthly_growth(incidents: DataFrame) -> DataFrame:
    """Count incidents per borough and month, with month-over-month and year-over-year growth."""
    monthly_counts = fill_calendar(
        _count_by(incidents, incident_month()), ["borough"], MONTH, "month"
    )
    borough_window = Window.partitionBy("borough").orderBy(MONTH)
    prev_month, prev_year = (
        F.lag(TOTAL, offset).over(borough_window) for offset in (1, 12)
    )
    total = F.col(TOTAL)
    return monthly_counts.withColumns(
        {
            "mom_change": total - prev_month,
            "mom_growth": F.try_divide(total - prev_month, prev_month),
            "yoy_growth": F.try_divide(total - prev_year, prev_year),
        }
    )


def daily_trend(incidents: DataFrame) -> DataFrame:
    """Return daily counts with a 7-day moving average, week-over-week change and year-to-date total."""
    borough_window = Window.partitionBy("borough").orderBy(_DAY)
    week_window = borough_window.rowsBetween(-6, 0)
    ytd_window = Window.partitionBy("borough", F.year(_DAY)).orderBy(_DAY)
    return count_daily_incidents(incidents).withColumns(
        {
            "avg_7_days": F.when(
                F.count("*").over(week_window) == 7, F.avg(TOTAL).over(week_window)
            ),
            "change_vs_last_week": F.col(TOTAL) - F.lag(TOTAL, 7).over(borough_window),
            "year_to_date": F.sum(TOTAL).over(ytd_window),
        }
    )


def weekly_rhythm(incidents: DataFrame) -> DataFrame:
    """Return each borough's incident count, share and weekly mean for all 168 hours of the week."""
    opened_at = F.col(OPENED_AT)
    hour_of_week = (day_of_week(opened_at) * 24 + F.hour(opened_at)).alias(
        "hour_of_week"
    )
    counts = materialize(
        _filter_dated_incidents(incidents)
        .groupBy("borough", hour_of_week)
        .agg(
            F.count("*").alias(TOTAL),
            F.min(opened_at).alias("first"),
            F.max(opened_at).alias("last"),
        )
    )
    time_range = F.struct(F.min("first").alias("first"), F.max("last").alias("last"))
    weekday = F.floor(F.col("hour_of_week") / 24).cast("int")
    occurrences = count_weekday_occurrences(
        weekday, F.col("span.first"), F.col("span.last")
    )
    total = F.zeroifnull(TOTAL)
    return (
        counts.groupBy("borough")
        .agg(F.sum(TOTAL).alias("borough_total"))
        .withColumn("span", counts.agg(time_range).scalar())
        .withColumn(
            "hour_of_week", F.explode(F.sequence(F.lit(0), F.lit(_HOURS_PER_WEEK - 1)))
        )
        .join(counts, ["borough", "hour_of_week"], "left")
        .select(
            "borough",
            weekday.alias("day_of_week"),
            (F.col("hour_of_week") % 24).alias("hour_of_day"),
            total.alias(TOTAL),
            (total / F.col("borough_total")).alias("share"),
            F.try_divide(total, occurrences).alias("avg_incidents"),
        )
    )


def spike_days(
    incidents: DataFrame, baseline_days: int = 28, threshold: float = 3
) -> DataFrame:
    """Return days whose z-score against the preceding ``baseline_days`` exceeds ``threshold``."""
    baseline_window = (
        Window.partitionBy("borough").orderBy(_DAY).rowsBetween(-baseline_days, -1)
    )
    has_full_baseline = F.count("*").over(baseline_window) == baseline_days
    z_score = F.try_divide(F.col(TOTAL) - F.col("baseline_mean"), "baseline_stddev")
    return (
        count_daily_incidents(incidents)
        .withColumns(
            {
                "baseline_mean": F.avg(TOTAL).over(baseline_window),
                "baseline_stddev": F.when(
                    has_full_baseline, F.stddev_samp(TOTAL).over(baseline_window)
                ),
            }
        )
        .withColumn("z_score", z_score)
        .where(F.col("z_score") > threshold)
    )


@job
def monthly_growth_by_borough(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each borough's month-over-month and year-over-year growth by calendar month."""
    return monthly_growth(read_incidents(spark, data_dir, through="borough"))


@job
def daily_demand_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a gap-filled daily series per borough with a moving average and a year-to-date total."""
    return daily_trend(read_incidents(spark, data_dir, through="borough"))


@job
def weekday_hour_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show each borough's average demand in every hour of the week, for shift planning."""
    return weekly_rhythm(read_incidents(spark, data_dir, through="borough"))


@job
def demand_spike_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days on which a borough's incident count spiked above its trailing four-week baseline."""
    return spike_days(read_incidents(spark, data_dir, through="borough"))
