"""Forecast daily incident counts per borough.

Each forecast is the long-run mean for that weekday, scaled by the ratio of recent demand to those
means. Outliers are capped before either is estimated, because surges are not periodic and a single
one would inflate the whole forecast. The full history is used, except for weeks with no records in
any borough, which are treated as missing data rather than zero demand.
"""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sirenlake.functions.incidents import has_accepted_borough, incident_date
from sirenlake.jobs import job
from sirenlake.models.evaluation import publish_metrics
from sirenlake.plans.staging import read_incidents
from sirenlake.schema import ACCEPTED_BOROUGHS
from sirenlake.storage.scratch import materialize
from sirenlake.storage.warehouse import Warehouse

FORECAST_TABLE = "daily_demand_forecast"
FORECAST_START = date(2026, 1, 1)

# Lookback period for estimating the current demand level.
LEVEL_LOOKBACK = timedelta(weeks=8)

_DATE_COLUMN = "incident_date"


def _build_daily_series(incidents: DataFrame, start: date, days: int) -> DataFrame:
    """Return zero-filled daily ``actual_incidents`` per accepted borough for ``recorded`` weeks.

    Weeks are aligned to ``start``. The week before it and the ``days``-day forecast horizon are
    always included.
    """
    accepted_df = incidents.where(has_accepted_borough())
    daily_counts = materialize(accepted_df.groupBy("borough", incident_date()).count())
    week_offset = F.floor(F.datediff(_DATE_COLUMN, F.lit(start)) / 7).cast("int") * 7
    recorded_ranges = daily_counts.where(F.col(_DATE_COLUMN) < start).select(
        week_offset, week_offset + 6, F.lit(True)
    )
    required_range = incidents.sparkSession.range(1).select(
        F.lit(-7), F.lit(days - 1), F.lit(False)
    )
    return (
        recorded_ranges.union(required_range)
        .toDF("first", "last", "recorded")
        .select(F.explode(F.sequence("first", "last")).alias("number"), "recorded")
        .groupBy(F.date_add(F.lit(start), "number").alias(_DATE_COLUMN))
        .agg(F.bool_or("recorded").alias("recorded"))
        .withColumn("borough", F.explode(F.lit(list(ACCEPTED_BOROUGHS))))
        .join(daily_counts, ["borough", _DATE_COLUMN], "left")
        .select(
            "borough",
            _DATE_COLUMN,
            "recorded",
            F.zeroifnull("count").alias("actual_incidents"),
        )
    )


def forecast(
    incidents: DataFrame, start: date = FORECAST_START, days: int = 28
) -> DataFrame:
    """Forecast ``days`` days from ``start``, using only incidents before ``start``.

    Returns ``forecast_incidents``, ``actual_incidents`` and ``baseline_incidents``, a seasonal
    naive baseline taken from the same weekday of the week before ``start``.
    """
    day = F.col(_DATE_COLUMN)
    actual = F.col("actual_incidents")
    borough_window = Window.partitionBy("borough")
    weekday_window = Window.partitionBy("borough", F.dayofweek(day))
    first_incident_date = F.min(F.when(actual > 0, day)).over(borough_window)
    observed_count = F.when((day >= first_incident_date) & F.col("recorded"), actual)

    # The cap allows 25% for seasonality, plus three standard deviations of Poisson noise.
    weekday_median = F.median("known").over(weekday_window)
    cap = 1.25 * weekday_median + 3 * F.sqrt(weekday_median + 1)
    is_recent = F.col("known").isNotNull() & (day >= start - LEVEL_LOOKBACK)
    level = F.try_divide(
        *(
            F.sum(F.when(is_recent, F.col(name))).over(borough_window)
            for name in ("capped", "pattern")
        )
    )
    is_last_week = day.between(start - timedelta(days=7), start - timedelta(days=1))
    return (
        _build_daily_series(incidents, start, days)
        .withColumn("known", observed_count)
        .withColumn(
            "capped", F.when(F.col("known") > cap, cap).otherwise(F.col("known"))
        )
        .withColumn("pattern", F.avg("capped").over(weekday_window))
        .select(
            "borough",
            day.alias("forecast_date"),
            actual,
            F.zeroifnull(F.col("pattern") * F.nvl(level, F.lit(1))).alias(
                "forecast_incidents"
            ),
            F.max(F.when(is_last_week, actual))
            .over(weekday_window)
            .alias("baseline_incidents"),
        )
        .where(F.col("forecast_date") >= start)
    )


def backtest_forecast(
    warehouse: Warehouse,
    incidents: DataFrame,
    start: date = FORECAST_START,
    days: int = 28,
) -> DataFrame:
    """Publish the forecast, its mean absolute error and that of the seasonal naive baseline."""
    forecast_df = warehouse.replace(FORECAST_TABLE, forecast(incidents, start, days))
    actual = F.col("actual_incidents")
    metrics = forecast_df.agg(
        F.avg(F.abs(actual - F.col("forecast_incidents"))).alias("mean_absolute_error"),
        F.avg(F.abs(actual - F.col("baseline_incidents"))).alias("baseline_error"),
    )
    publish_metrics(warehouse, FORECAST_TABLE, metrics)
    return forecast_df.drop("baseline_incidents")


@job
def forecast_daily_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each borough's daily incidents four weeks ahead."""
    incidents = read_incidents(spark, data_dir, through="borough")
    return backtest_forecast(Warehouse.temporary(spark), incidents)
