"""Response time reports: distributions, phase durations, outliers and the effect of flags."""

from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sirenlake.functions.clock import seconds_between
from sirenlake.functions.incidents import (
    SLOW_SECONDS,
    incident_month,
    is_set,
    is_urgent,
    is_valid_response,
)
from sirenlake.functions.numeric import sum_if, wilson_interval
from sirenlake.jobs import job
from sirenlake.operators.joins import null_safe_join, join_group_aggregate
from sirenlake.operators.quantiles import exact_quantiles, build_histogram
from sirenlake.plans.enrichment import with_descriptions
from sirenlake.plans.staging import read_incidents
from sirenlake.schema import (
    CLOSED_AT,
    EVENT_FLAGS,
    INCIDENT_ID,
    MONTH,
    ON_SCENE_AT,
    OPENED_AT,
    RESPONSE_SECONDS,
    TIME_COLUMNS,
)
from sirenlake.sources.code_lists import CodeLists, read_current_code_lists
from sirenlake.storage.scratch import materialize

PERCENTILES = {"p50_seconds": 0.5, "p90_seconds": 0.9, "p99_seconds": 0.99}

# The intervals between an incident's seven lifecycle timestamps.
PHASES = ("dispatch", "activation", "travel", "on_scene", "transport", "handover")


def percentiles_by_severity(incidents: DataFrame) -> DataFrame:
    """Compute exact percentiles of valid response times per borough and final severity."""
    keys = ["borough", "final_severity_level_code"]
    histogram = build_histogram(
        incidents.where(is_valid_response()), keys, RESPONSE_SECONDS
    )
    frequency = F.col("frequency")
    on_time_count = sum_if(F.col("value") < SLOW_SECONDS, frequency)
    totals = histogram.groupBy(*keys).agg(
        F.sum(frequency).alias("valid_responses"),
        (on_time_count / F.sum(frequency)).alias("share_under_600"),
    )
    return null_safe_join(
        totals, exact_quantiles(histogram, keys, PERCENTILES), keys
    ).select(*keys, "valid_responses", *PERCENTILES, "share_under_600")


def target_compliance(
    incidents: DataFrame, target_seconds: int = SLOW_SECONDS, target_share: float = 0.9
) -> DataFrame:
    """Compute the share of valid urgent responses under ``target_seconds`` per borough and month.

    ``verdict`` is "met" or "missed" only if the share's 95% Wilson confidence interval lies
    entirely on one side of ``target_share``. Otherwise it is "unclear", which avoids drawing
    conclusions from small samples in low-volume months.
    """
    response_count = F.col("urgent_responses")
    on_time_count = F.col("in_time")
    lower, upper = wilson_interval(on_time_count, response_count)
    status = F.when(lower >= target_share, "met").when(upper < target_share, "missed")
    return (
        incidents.where(
            is_valid_response() & is_urgent() & F.col(OPENED_AT).isNotNull()
        )
        .groupBy("borough", incident_month())
        .agg(
            F.count("*").alias("urgent_responses"),
            F.count_if(F.col(RESPONSE_SECONDS) < target_seconds).alias("in_time"),
        )
        .withColumns(
            {
                "share": on_time_count / response_count,
                "share_low": lower,
                "share_high": upper,
                "verdict": status.otherwise("unclear"),
            }
        )
    )


def phase_times(incidents: DataFrame) -> DataFrame:
    """Compute the mean, median and maximum duration of each phase per borough.

    Negative durations are counted separately and excluded from the statistics.
    """
    keys = ["borough", "phase"]
    durations = (
        seconds_between(F.col(start), F.col(end)).cast("double").alias(phase)
        for phase, (start, end) in zip(PHASES, pairwise(TIME_COLUMNS))
    )
    phases = incidents.select("borough", *durations).unpivot(
        "borough", None, "phase", "seconds"
    )
    histogram = build_histogram(phases, keys, "seconds")
    value = F.col("value")
    frequency = F.col("frequency")
    is_valid = value >= 0
    valid_count = sum_if(is_valid, frequency)
    totals = histogram.groupBy(*keys).agg(
        valid_count.alias("measured_count"),
        sum_if(~is_valid, frequency).alias("negative_count"),
        F.try_divide(sum_if(is_valid, value * frequency), valid_count).alias(
            "avg_seconds"
        ),
        F.max(F.when(is_valid, value)).alias("max_seconds"),
    )
    medians = exact_quantiles(
        histogram.where(is_valid), keys, {"median_seconds": 0.5}, block_width=16
    )
    return null_safe_join(totals, medians, keys, "left").select(
        *keys,
        "measured_count",
        "negative_count",
        "avg_seconds",
        "median_seconds",
        "max_seconds",
    )


def flag_effects(incidents: DataFrame) -> DataFrame:
    """Compare the mean valid response time with and without each flag, per borough."""
    combination_totals = (
        incidents.where(is_valid_response())
        .groupBy("borough", *(is_set(flag).alias(flag) for flag in EVENT_FLAGS))
        .agg(F.count("*").alias("responses"), F.sum(RESPONSE_SECONDS).alias("seconds"))
    )
    cohorts = {"flagged": F.col("is_set"), "unflagged": ~F.col("is_set")}
    counts = {
        name: sum_if(condition, F.col("responses"))
        for name, condition in cohorts.items()
    }
    means = {
        name: F.try_divide(sum_if(condition, F.col("seconds")), counts[name])
        for name, condition in cohorts.items()
    }
    return (
        combination_totals.unpivot(
            ["borough", "responses", "seconds"], None, "flag_name", "is_set"
        )
        .groupBy("borough", "flag_name")
        .agg(
            *(count.alias(name) for name, count in counts.items()),
            *(mean.alias(f"avg_{name}_seconds") for name, mean in means.items()),
            (means["flagged"] - means["unflagged"]).alias("extra_seconds"),
        )
    )


def slowest_per_month(
    incidents: DataFrame, code_lists: CodeLists, top: int = 10
) -> DataFrame:
    """Return the ``top`` slowest valid responses per borough and month, breaking ties by lowest id.

    Spark applies the window group limit in each task before the shuffle, so an entire month is
    never shuffled into one partition.
    """
    rank_window = Window.partitionBy("borough", MONTH).orderBy(
        F.desc(RESPONSE_SECONDS), F.asc_nulls_last(INCIDENT_ID)
    )
    slowest = (
        incidents.where(is_valid_response() & F.col(OPENED_AT).isNotNull())
        .withColumn(MONTH, incident_month())
        .withColumn("place", F.row_number().over(rank_window))
        .where(F.col("place") <= top)
    )
    detail_cols = (
        INCIDENT_ID,
        RESPONSE_SECONDS,
        "held_indicator",
        "final_call_type_desc",
    )
    return with_descriptions(slowest, code_lists, "final_call_type").select(
        "borough", MONTH, "place", *detail_cols
    )


def outliers_by_call_type(incidents: DataFrame, iqr_multiplier: float = 3) -> DataFrame:
    """Return valid responses over ``iqr_multiplier`` IQRs outside their call type's quartiles."""
    keys = ["final_call_type"]
    responses = materialize(
        incidents.where(is_valid_response()).select(
            INCIDENT_ID, *keys, RESPONSE_SECONDS
        )
    )
    quartiles = exact_quantiles(
        build_histogram(responses, keys, RESPONSE_SECONDS),
        keys,
        {"q1_seconds": 0.25, "q3_seconds": 0.75},
    )
    seconds = F.col(RESPONSE_SECONDS)
    q1 = F.col("q1_seconds")
    q3 = F.col("q3_seconds")
    margin = iqr_multiplier * (q3 - q1)
    return (
        join_group_aggregate(responses, quartiles, keys)
        .withColumn(
            "side",
            F.when(seconds > q3 + margin, "high").when(seconds < q1 - margin, "low"),
        )
        .dropna(subset=["side"])
    )


def waiting_curve(incidents: DataFrame) -> DataFrame:
    """Compute the Kaplan-Meier curve of time to crew arrival, by whole minute and initial severity.

    An incident that closed before any crew arrived is right-censored at its close time.
    """
    severity_col = "initial_severity_level_code"
    wait_seconds = seconds_between(F.col(OPENED_AT), F.coalesce(ON_SCENE_AT, CLOSED_AT))
    window = Window.partitionBy(severity_col)
    exit_count = F.col("arrived") + F.col("censored")
    survival_factor = 1 - F.col("arrived") / F.col("at_risk")
    return (
        incidents.where(wait_seconds >= 0)
        .groupBy(
            severity_col, F.floor(wait_seconds.cast("long") / 60).alias("wait_minute")
        )
        .agg(
            F.count(ON_SCENE_AT).alias("arrived"),
            F.count_if(F.col(ON_SCENE_AT).isNull()).alias("censored"),
        )
        .withColumn(
            "at_risk", F.sum(exit_count).over(window.orderBy(F.desc("wait_minute")))
        )
        .withColumn(
            "still_waiting",
            F.product(survival_factor).over(window.orderBy("wait_minute")),
        )
        .select(
            severity_col,
            "wait_minute",
            "at_risk",
            "arrived",
            "censored",
            "still_waiting",
        )
    )


@job
def response_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report exact p50, p90 and p99 response times per borough and severity."""
    return percentiles_by_severity(read_incidents(spark, data_dir, through="borough"))


@job
def response_target_compliance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check per borough and month whether 90% of urgent calls are reached in under ten minutes."""
    return target_compliance(read_incidents(spark, data_dir, through="borough"))


@job
def lifecycle_phase_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the durations of the six phases from call to closure, per borough."""
    return phase_times(read_incidents(spark, data_dir, through="borough"))


@job
def flag_response_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare response times with and without held, reopen, event, standby and transfer flags."""
    return flag_effects(read_incidents(spark, data_dir, through="borough"))


@job
def slowest_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the ten slowest valid responses per borough and month for review."""
    incidents = read_incidents(spark, data_dir, through="borough")
    return slowest_per_month(incidents, read_current_code_lists(spark, data_dir))


@job
def response_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag response time outliers within each call type."""
    return outliers_by_call_type(read_incidents(spark, data_dir, through="borough"))


@job
def time_to_scene_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the share of callers still waiting after each minute, per severity."""
    return waiting_curve(read_incidents(spark, data_dir, through="borough"))
