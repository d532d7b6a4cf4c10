"""Dispatch area and district performance: scorecards, streaks, trends and case-mix adjustment."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sirenlake.functions.incidents import (
    SLOW_SECONDS,
    incident_date,
    is_valid_response,
    valid_response_seconds,
)
from sirenlake.jobs import job
from sirenlake.plans.staging import read_incidents
from sirenlake.schema import AREA, DISTRICT_COLUMNS, OPENED_AT, RESPONSE_SECONDS, TOTAL
from sirenlake.storage.scratch import materialize

# Day 0 of the trend lines.
TREND_ORIGIN = date(2025, 5, 1)

_ITERATIONS_PER_PLAN = 4


def _filter_valid_area_responses(
    incidents: DataFrame, *required_columns: str
) -> DataFrame:
    return incidents.where(is_valid_response()).dropna(subset=[AREA, *required_columns])


def scorecard(incidents: DataFrame) -> DataFrame:
    """Compute demand and response time metrics per district, for all five district types."""
    measures = {
        "incidents": F.count("*"),
        "responses": F.count(valid_response_seconds()),
        "seconds": F.sum(valid_response_seconds()),
        "slow": F.count_if(valid_response_seconds() >= SLOW_SECONDS),
    }
    rank_window = Window.partitionBy("district_kind").orderBy(F.desc(TOTAL))
    return (
        incidents.groupBy(*DISTRICT_COLUMNS)
        .agg(*(measure.alias(name) for name, measure in measures.items()))
        .unpivot(list(measures), None, "district_kind", "district")
        .dropna(subset=["district"])
        .groupBy("district_kind", "district")
        .agg(
            F.sum("incidents").alias(TOTAL),
            F.sum("responses").alias("valid_responses"),
            F.try_divide(F.sum("seconds"), F.sum("responses")).alias(
                "avg_response_seconds"
            ),
            F.try_divide(F.sum("slow"), F.sum("responses")).alias("slow_share"),
        )
        .withColumn("demand_rank", F.rank().over(rank_window).cast("long"))
    )


def slow_streaks(incidents: DataFrame, min_days: int = 2) -> DataFrame:
    """Find each area's streaks of at least ``min_days`` consecutive days with a slow mean response."""
    date_col = "incident_date"
    # Gaps and islands: the date minus the row number is constant across consecutive days.
    streak_key = F.date_sub(
        date_col, F.row_number().over(Window.partitionBy(AREA).orderBy(date_col))
    )
    return (
        _filter_valid_area_responses(incidents, OPENED_AT)
        .groupBy(AREA, incident_date())
        .agg(F.count("*").alias("responses"), F.sum(RESPONSE_SECONDS).alias("seconds"))
        .where(F.col("seconds") >= SLOW_SECONDS * F.col("responses"))
        .withColumn("streak", streak_key)
        .groupBy(AREA, "streak")
        .agg(
            F.min(date_col).alias("first_date"),
            F.max(date_col).alias("last_date"),
            F.count("*").cast("int").alias("streak_days"),
            F.sum("responses").alias("valid_responses"),
            (F.sum("seconds") / F.sum("responses")).alias("avg_response_seconds"),
        )
        .where(F.col("streak_days") >= min_days)
        .drop("streak")
    )


def trend_lines(incidents: DataFrame, origin: date = TREND_ORIGIN) -> DataFrame:
    """Fit a least-squares regression of response seconds on days since ``origin`` for each area."""
    x = F.datediff(OPENED_AT, F.lit(origin))
    y = F.col(RESPONSE_SECONDS)
    x_varies, y_varies = (F.min(value) < F.max(value) for value in (x, y))
    correlation = F.try_divide(F.covar_pop(y, x), F.stddev_pop(x) * F.stddev_pop(y))
    return (
        _filter_valid_area_responses(incidents, OPENED_AT)
        .groupBy(AREA)
        .agg(
            F.count("*").alias("valid_responses"),
            F.when(x_varies, F.regr_slope(y, x)).alias("slope_per_day"),
            F.when(x_varies, F.regr_intercept(y, x)).alias("intercept_seconds"),
            F.when(x_varies & y_varies, correlation).alias("correlation"),
        )
    )


def case_mix_adjustment(incidents: DataFrame, iterations: int = 20) -> DataFrame:
    """Adjust each area's mean response time for its call type mix by backfitting two effects.

    Each iteration refits the call type effects, then the area effects. It needs only the count and
    sum per area and call type, so incidents are scanned once regardless of ``iterations``.
    """
    call_type_col = "initial_call_type"
    group_totals = materialize(
        _filter_valid_area_responses(incidents, call_type_col)
        .groupBy(AREA, call_type_col)
        .agg(F.count("*").alias("responses"), F.sum(RESPONSE_SECONDS).alias("seconds"))
    )
    raw_mean = F.sum("seconds") / F.sum("responses")
    global_mean = F.lit(group_totals.agg(raw_mean).first()[0]).cast("double")

    def estimate_effect(factor: str, other_effect: str) -> Column:
        window = Window.partitionBy(factor)
        residual = F.col("seconds") - F.col("responses") * (
            global_mean + F.col(other_effect)
        )
        return F.sum(residual).over(window) / F.sum("responses").over(window)

    type_effect = estimate_effect(call_type_col, other_effect="area_effect")
    area_effect = estimate_effect(AREA, other_effect="type_effect")
    effects = group_totals.withColumn("area_effect", F.lit(0.0))
    for iteration in range(iterations):
        if iteration and iteration % _ITERATIONS_PER_PLAN == 0:
            effects = materialize(effects)
        effects = effects.withColumn("type_effect", type_effect).withColumn(
            "area_effect", area_effect
        )
    return effects.groupBy(AREA).agg(
        F.sum("responses").alias("valid_responses"),
        raw_mean.alias("raw_mean_seconds"),
        (global_mean + F.max("area_effect")).alias("adjusted_mean_seconds"),
    )


@job
def district_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare demand and response times across precincts and the four other district types."""
    return scorecard(read_incidents(spark, data_dir))


@job
def slow_day_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find streaks of consecutive days on which a dispatch area's mean response was slow."""
    return slow_streaks(read_incidents(spark, data_dir, through=AREA))


@job
def response_trend_by_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure whether each dispatch area's responses are getting slower over time."""
    return trend_lines(read_incidents(spark, data_dir, through=AREA))


@job
def adjusted_area_response(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare mean response times across dispatch areas, adjusted for call type mix."""
    return case_mix_adjustment(read_incidents(spark, data_dir, through=AREA))
