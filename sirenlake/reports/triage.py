"""Triage reports: call types, reclassifications and dispositions.

Incidents are pre-aggregated by code before description lookups and window functions, so joins and
windows process one row per location and code, regardless of skew.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sirenlake.functions.incidents import incident_month, valid_response_seconds
from sirenlake.functions.numeric import sum_if
from sirenlake.jobs import job
from sirenlake.plans.enrichment import DESCRIPTION_COLUMNS, with_descriptions
from sirenlake.plans.staging import read_incidents
from sirenlake.schema import ACCEPTED_BOROUGHS, MONTH, OPENED_AT, TOTAL
from sirenlake.sources.code_lists import CodeLists, read_current_code_lists

INITIAL = "initial_call_type"
FINAL = "final_call_type"

# Pivot column names, in the same order as ACCEPTED_BOROUGHS.
BOROUGH_COLUMNS = ("brooklyn", "bronx", "manhattan", "queens", "staten_island")


def _share_within(*keys: str) -> Column:
    return (F.col(TOTAL) / F.sum(TOTAL).over(Window.partitionBy(*keys))).alias("share")


def commonest_call_types(
    incidents: DataFrame, code_lists: CodeLists, top: int = 3
) -> DataFrame:
    """Return the ``top`` most frequent final call type descriptions per zipcode, including ties."""
    description_col = DESCRIPTION_COLUMNS[FINAL]
    code_counts = incidents.dropna(subset=["zipcode"]).groupBy("zipcode", FINAL).count()
    rank = F.rank().over(Window.partitionBy("zipcode").orderBy(F.desc(TOTAL)))
    return (
        with_descriptions(code_counts, code_lists, FINAL)
        .dropna(subset=[description_col])
        .groupBy("zipcode", description_col)
        .agg(F.sum("count").alias(TOTAL))
        .select("*", rank.cast("long").alias("type_rank"), _share_within("zipcode"))
        .where(F.col("type_rank") <= top)
    )


def reclassifications(incidents: DataFrame, code_lists: CodeLists) -> DataFrame:
    """Count each pair of initial and final call types and compute its share of the initial type."""
    pair_counts = (
        incidents.dropna(subset=[INITIAL, FINAL])
        .groupBy(INITIAL, FINAL)
        .agg(F.count("*").alias(TOTAL))
    )
    descriptions_match = F.col(DESCRIPTION_COLUMNS[INITIAL]) == F.col(
        DESCRIPTION_COLUMNS[FINAL]
    )
    return with_descriptions(pair_counts, code_lists, INITIAL, FINAL).select(
        INITIAL,
        FINAL,
        TOTAL,
        _share_within(INITIAL),
        descriptions_match.alias("same_description"),
    )


def severity_shifts(incidents: DataFrame) -> DataFrame:
    """Count severity upgrades and downgrades per initial call type. Lower codes are more urgent."""

    def severity_ordinal(code_col: str) -> Column:
        return F.when(F.col(code_col).isin(*"0123456789"), F.ascii(code_col))

    delta = F.col("shift")
    return (
        incidents.withColumn(
            "shift",
            severity_ordinal("final_severity_level_code")
            - severity_ordinal("initial_severity_level_code"),
        )
        .groupBy(INITIAL)
        .agg(
            F.count_if(delta < 0).alias("upgraded"),
            F.count_if(delta > 0).alias("downgraded"),
            F.count_if(delta == 0).alias("unchanged"),
            F.count_if(delta.isNull()).alias("unrated"),
            F.try_divide(F.count_if(delta < 0), F.count(delta)).alias("upgrade_rate"),
            F.avg(F.when(delta < 0, valid_response_seconds())).alias(
                "avg_upgraded_seconds"
            ),
        )
    )


def outcomes_by_borough(incidents: DataFrame, code_lists: CodeLists) -> DataFrame:
    """Pivot incident counts to one row per disposition description and one column per borough."""
    code_col = "incident_disposition_code"
    borough, count = F.col("borough"), F.col("count")
    return (
        with_descriptions(
            incidents.groupBy(code_col, "borough").count(), code_lists, code_col
        )
        .groupBy(DESCRIPTION_COLUMNS[code_col])
        .agg(
            *(
                sum_if(borough == name, count).alias(column)
                for name, column in zip(ACCEPTED_BOROUGHS, BOROUGH_COLUMNS)
            ),
            sum_if(~borough.isin(*ACCEPTED_BOROUGHS), count).alias("other_borough"),
            F.sum(count).alias(TOTAL),
        )
        .select("*", _share_within())
    )


def mix_drift(incidents: DataFrame) -> DataFrame:
    """Compute the month-over-month total variation distance of call type shares per borough.

    Changes in share are kept as integer numerators over a common denominator, so ties are exact.
    """
    stacked_counts = F.expr(
        f"stack(2, {MONTH}, count, 0L, add_months({MONTH}, 1), 0L, count) AS ({MONTH}, now, before)"
    )
    month_window = Window.partitionBy("borough", MONTH)
    current_total, previous_total = (
        F.sum(column).over(month_window).cast("decimal(18,0)")
        for column in ("now", "before")
    )
    largest_increase = F.min(F.struct((-F.col("change")).alias("fall"), FINAL))
    denominator = F.col("scale").cast("double")
    return (
        incidents.dropna(subset=[OPENED_AT, FINAL])
        .groupBy("borough", incident_month(), FINAL)
        .count()
        .select("borough", FINAL, stacked_counts)
        .groupBy("borough", MONTH, FINAL)
        .agg(F.sum("now").alias("now"), F.sum("before").alias("before"))
        .withColumns(
            {
                "change": F.col("now") * previous_total
                - F.col("before") * current_total,
                "scale": current_total * previous_total,
            }
        )
        .where("scale > 0")
        .groupBy("borough", MONTH, "scale")
        .agg(
            (F.sum(F.abs("change")).cast("double") / denominator / 2).alias("drift"),
            largest_increase[FINAL].alias("top_riser"),
            ((-largest_increase["fall"]).cast("double") / denominator).alias(
                "top_rise"
            ),
        )
        .drop("scale")
    )


@job
def top_call_types_by_zipcode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the three most frequent call types in each zipcode."""
    incidents = read_incidents(spark, data_dir, through="zipcode")
    return commonest_call_types(incidents, read_current_code_lists(spark, data_dir))


@job
def call_type_reclassification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare initial and final call types to assess the accuracy of phone triage."""
    incidents = read_incidents(spark, data_dir, through="borough")
    return reclassifications(incidents, read_current_code_lists(spark, data_dir))


@job
def severity_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report severity changes and the mean response time of upgraded calls, per call type."""
    return severity_shifts(read_incidents(spark, data_dir, through="borough"))


@job
def disposition_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate incident dispositions by borough."""
    incidents = read_incidents(spark, data_dir, through="borough")
    return outcomes_by_borough(incidents, read_current_code_lists(spark, data_dir))


@job
def call_mix_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monthly drift in each borough's call type mix and the type whose share grew most."""
    return mix_drift(read_incidents(spark, data_dir, through="borough"))
