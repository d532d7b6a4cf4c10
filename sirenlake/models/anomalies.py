"""Rank incidents by an anomaly score over their times, codes, location and outcome.

The baseline is a set of conditional frequencies, such as how often each disposition occurs for each
milestone pattern. A feature's surprise is the log2 frequency ratio of the most common value to the
observed value in the same context. An incident's score is the sum over its features, and the
largest term explains the anomaly. The model is unsupervised and uses only counts.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sirenlake.functions.clock import seconds_between
from sirenlake.functions.incidents import is_set
from sirenlake.jobs import job
from sirenlake.operators.series import with_row_number
from sirenlake.plans.staging import read_incidents
from sirenlake.schema import (
    AREA,
    ASSIGNED_AT,
    CLOSED_AT,
    EVENT_FLAGS,
    INCIDENT_ID,
    ON_SCENE_AT,
    OPENED_AT,
    RESPONSE_SECONDS,
    TIME_COLUMNS,
)
from sirenlake.storage.scratch import materialized
from sirenlake.storage.warehouse import Warehouse

BASELINE_MODEL = "ordinary_incident_model"

# Maps each scored feature (aspect) to the feature it is conditioned on (context).
ASPECT_CONTEXTS = {
    "initial_severity": "initial_type",
    "final_type": "initial_type",
    "final_severity": "initial_severity",
    "disposition": "milestones",
    "milestones": "final_severity",
    "flags": "initial_severity",
    "dispatch_time": "flags",
    "travel_time": "initial_severity",
    "open_time": "disposition",
    "reporting_error": "milestones",
    "borough": "zipcode",
    "area": "zipcode",
    "precinct": "zipcode",
}

_MILESTONES = (
    "opened",
    "assigned",
    "activated",
    "on_scene",
    "left",
    "at_hospital",
    "closed",
)


def _log2_bucket(seconds: Column) -> Column:
    """Round the magnitude down to a power of two, keeping the sign; sub-second values become 0."""
    power = F.when(F.abs(seconds) < 1, 0).otherwise(
        F.pow(2, F.floor(F.log2(F.abs(seconds))))
    )
    return (F.signum(seconds) * power).cast("long")


def extract_features(incidents: DataFrame) -> DataFrame:
    """Return each incident's id and its features as strings, filling nulls with "(none)"."""

    def elapsed(start: str, end: str) -> Column:
        return seconds_between(F.col(start), F.col(end)).cast("double")

    milestones = (
        F.when(F.col(t).isNotNull(), name) for t, name in zip(TIME_COLUMNS, _MILESTONES)
    )
    active_flags = (
        F.when(is_set(flag), flag.removesuffix("_indicator")) for flag in EVENT_FLAGS
    )
    features = {
        "initial_type": F.col("initial_call_type"),
        "final_type": F.col("final_call_type"),
        "initial_severity": F.col("initial_severity_level_code"),
        "final_severity": F.col("final_severity_level_code"),
        "disposition": F.col("incident_disposition_code"),
        "milestones": F.concat_ws("+", *milestones),
        "flags": F.nullif(F.concat_ws("+", *active_flags), F.lit("")),
        "dispatch_time": _log2_bucket(elapsed(OPENED_AT, ASSIGNED_AT)),
        "travel_time": _log2_bucket(elapsed(ASSIGNED_AT, ON_SCENE_AT)),
        "open_time": _log2_bucket(elapsed(OPENED_AT, CLOSED_AT)),
        "reporting_error": _log2_bucket(
            F.col(RESPONSE_SECONDS) - elapsed(OPENED_AT, ON_SCENE_AT)
        ),
        "borough": F.col("borough"),
        "area": F.col(AREA),
        "zipcode": F.col("zipcode"),
        "precinct": F.col("policeprecinct"),
    }
    string_cols = (
        column.cast("string").alias(name) for name, column in features.items()
    )
    return incidents.select(INCIDENT_ID, *string_cols).fillna("(none)", list(features))


def _unpivot_features(features: DataFrame) -> DataFrame:
    triples = ", ".join(
        f"'{aspect}', {context}, {aspect}"
        for aspect, context in ASPECT_CONTEXTS.items()
    )
    return features.selectExpr(
        f"stack({len(ASPECT_CONTEXTS)}, {triples}) AS (aspect, context, value)"
    )


def fit_baseline(features: DataFrame) -> DataFrame:
    """Aggregate :func:`extract_features` output to a ``count`` per aspect, context and value.

    ``usual_count`` is the count of the most common value for the same aspect and context.
    """
    mode_count = F.max("count").over(Window.partitionBy("aspect", "context"))
    counts = _unpivot_features(features).groupBy("aspect", "context", "value").count()
    return counts.withColumn("usual_count", mode_count)


def _join_model_counts(model: DataFrame, features: DataFrame) -> DataFrame:
    """Join the baseline counts for every aspect onto each incident row.

    Incidents are not shuffled as long as the lookup tables are small enough to broadcast.
    """
    for context in dict.fromkeys(ASPECT_CONTEXTS.values()):
        aspects = [
            aspect
            for aspect, context_col in ASPECT_CONTEXTS.items()
            if context_col == context
        ]
        aggs = (
            F.max(F.when(F.col("aspect") == a, F.col("usual_count"))) for a in aspects
        )
        mode_counts = (
            model.where(F.col("aspect").isin(aspects)).groupBy("context").agg(*aggs)
        )
        mode_counts = mode_counts.toDF(
            context, *(f"usual_{aspect}" for aspect in aspects)
        )
        features = features.join(mode_counts, context, "left")
    for aspect, context in ASPECT_CONTEXTS.items():
        value_counts = model.where(F.col("aspect") == aspect).select(
            "context", "value", "count"
        )
        value_counts = value_counts.toDF(context, aspect, f"seen_{aspect}")
        features = features.join(value_counts, [context, aspect], "left")
    return features


def compute_surprise_scores(model: DataFrame, features: DataFrame) -> DataFrame:
    """Return each incident's ``surprise_bits``, top contributing aspect and explanatory ``finding``.

    Counts use add-one smoothing, so an unseen value scores high in a frequent context, while an
    unseen context scores zero. ``finding`` is null for incidents with a score of zero.
    """
    # Sum as integers so that scores and ranks do not depend on summation order.
    microbits = (
        F.expr(
            f"bigint(1e6 * log2((zeroifnull(usual_{a}) + 1) / (zeroifnull(seen_{a}) + 1)))"
        )
        for a in ASPECT_CONTEXTS
    )
    max_term = F.array_max("terms")

    def get_main_aspect_value(values: Column) -> Column:
        return F.element_at(values, F.array_position("terms", max_term).cast("int"))

    aspects = list(ASPECT_CONTEXTS)
    contexts = list(ASPECT_CONTEXTS.values())
    finding_parts = (
        F.lit(aspects),
        F.array(aspects),
        F.lit(contexts),
        F.array(contexts),
    )
    finding = F.format_string(
        "%s %s is rare for %s %s", *map(get_main_aspect_value, finding_parts)
    )
    total = F.aggregate("terms", F.lit(0).cast("long"), lambda acc, term: acc + term)
    return (
        _join_model_counts(model, features)
        .withColumn("terms", F.array(*microbits))
        .select(
            INCIDENT_ID,
            (total / 1e6).alias("surprise_bits"),
            get_main_aspect_value(F.lit(aspects)).alias("main_aspect"),
            (max_term / 1e6).alias("main_aspect_bits"),
            F.when(max_term > 0, finding).alias("finding"),
        )
    )


def audit_list(warehouse: Warehouse, incidents: DataFrame) -> DataFrame:
    """Fit and save the baseline model, then rank all incidents by descending anomaly score."""
    with materialized(extract_features(incidents)) as features:
        model = warehouse.replace(BASELINE_MODEL, fit_baseline(features))
        with materialized(compute_surprise_scores(model, features)) as scores:
            order = (F.desc("surprise_bits"), F.asc_nulls_last(INCIDENT_ID))
            return with_row_number(scores, order, "audit_rank")


@job
def score_unusual_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all incidents for audit by anomaly score, each with its top contributing feature."""
    incidents = read_incidents(spark, data_dir, through="policeprecinct")
    return audit_list(Warehouse.temporary(spark), incidents)
