"""Predict response time and hospital transport from features available at call time.

Both models are regularized linear models over one-hot terms such as "borough=BRONX". Every value
seen in training has a term; null and unseen values have none and so have no effect. Incidents with
the same terms are pre-aggregated into weighted examples, so each solver pass scans far fewer rows.
"""

import logging
import math
import uuid
from collections.abc import Sequence
from datetime import datetime

from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sirenlake.functions.incidents import (
    MODERATE_SECONDS,
    SLOW_SECONDS,
    has_valid_times,
)
from sirenlake.jobs import job
from sirenlake.models.evaluation import TRAINING_CUTOFF, publish_metrics, split_by_time
from sirenlake.plans.staging import read_incidents
from sirenlake.schema import AREA, CLOSED_AT, INCIDENT_ID, OPENED_AT, RESPONSE_SECONDS
from sirenlake.storage.scratch import materialize
from sirenlake.storage.warehouse import Warehouse

log = logging.getLogger(__name__)

RESPONSE_MODEL = "response_seconds_model"
TRANSPORT_MODEL = "hospital_transport_model"

_CALL_FEATURES = ("initial_call_type", "initial_severity_level_code")
RESPONSE_FEATURES = (*_CALL_FEATURES, "borough", AREA, "zipcode", "hour")
TRANSPORT_FEATURES = (*_CALL_FEATURES, "borough")

_MAX_VOCAB_SIZE = 2**31 - 1
_ROC_BINS = 10_000


def _with_terms(calls: DataFrame, feature_cols: Sequence[str]) -> DataFrame:
    terms = (F.concat(F.lit(f"{name}="), name) for name in feature_cols)
    return calls.withColumn("terms", F.array_compact(F.array(*terms)))


def _fit(
    examples: DataFrame,
    estimator: Estimator,
    prior: float,
    assumed: tuple[float, float],
) -> PipelineModel:
    """Fit a pipeline on rows of features, ``label`` and ``weight``.

    Regularization acts like ``prior`` neutral examples. A pseudo-example of weight 0.5 is added for
    each ``assumed`` label; these determine the model when there is no training data.
    """
    feature_cols = examples.drop("label", "weight").columns
    train_df = materialize(
        _with_terms(examples, feature_cols).select("label", "weight", "terms")
    )
    (total_weight,) = train_df.agg(F.zeroifnull(F.sum("weight"))).first()
    if not total_weight:
        log.warning(
            "there are no incidents to learn from, so every prediction is the same"
        )
    pseudo_examples = train_df.sparkSession.range(1, numPartitions=1).select(
        F.explode(F.lit(list(assumed))), F.lit(0.5), F.lit(["assumed"])
    )
    vectorizer = CountVectorizer(
        inputCol="terms", outputCol="features", vocabSize=_MAX_VOCAB_SIZE
    )
    estimator.setParams(
        weightCol="weight", regParam=prior / (total_weight + 1), standardization=False
    )
    return Pipeline(stages=[vectorizer, estimator]).fit(train_df.union(pseudo_examples))


def save_model(warehouse: Warehouse, name: str, model: PipelineModel) -> str:
    """Save a model to a unique directory under the warehouse root and return its path."""
    path = f"{warehouse.root}/_models/{name}/{datetime.now():%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
    model.save(path)
    return path


def _with_hour(calls: DataFrame) -> DataFrame:
    return calls.withColumn("hour", F.hour(OPENED_AT))


def fit_response_model(responses: DataFrame) -> PipelineModel:
    """Fit a linear regression on log seconds, so exp(prediction) estimates the median response.

    The median minimizes absolute error and is robust to a few very long response times.
    """
    examples = (
        _with_hour(responses)
        .groupBy(*RESPONSE_FEATURES)
        .agg(
            F.avg(F.log(RESPONSE_SECONDS)).alias("label"), F.count("*").alias("weight")
        )
    )
    assumed = (math.log(MODERATE_SECONDS), math.log(SLOW_SECONDS))
    return _fit(examples, LinearRegression(), prior=20, assumed=assumed)


def with_predicted_seconds(model: PipelineModel, calls: DataFrame) -> DataFrame:
    """Add ``predicted_seconds`` using a model from :func:`fit_response_model`."""
    predictions = model.transform(_with_terms(_with_hour(calls), RESPONSE_FEATURES))
    return predictions.select(
        *calls.columns, F.exp("prediction").alias("predicted_seconds")
    )


def fit_transport_model(outcomes: DataFrame) -> PipelineModel:
    """Fit a logistic regression that predicts the boolean column ``transported``."""
    label = F.col("transported").cast("double").alias("label")
    examples = outcomes.groupBy(*TRANSPORT_FEATURES, label).agg(
        F.count("*").alias("weight")
    )
    estimator = LogisticRegression(probabilityCol="chances", tol=1e-3)
    return _fit(examples, estimator, prior=12, assumed=(0.0, 1.0))


def with_transport_probability(model: PipelineModel, calls: DataFrame) -> DataFrame:
    """Add the transport ``probability`` using a model from :func:`fit_transport_model`."""
    predictions = model.transform(_with_terms(calls, TRANSPORT_FEATURES))
    return predictions.select(
        *calls.columns, vector_to_array("chances")[1].alias("probability")
    )


def evaluate_classifier(predictions: DataFrame) -> DataFrame:
    """Compute ROC AUC over 10,000 probability bins, along with calibration metrics."""
    bins = predictions.groupBy(
        F.round(F.col("probability") * _ROC_BINS).alias("step")
    ).agg(
        F.count_if("transported").alias("yes"),
        F.count_if(~F.col("transported")).alias("no"),
        F.sum("probability").alias("expected"),
    )
    negatives_below = F.sum("no").over(Window.orderBy("step")) - F.col("no") / 2
    positives, negatives = F.sum("yes"), F.sum("no")
    concordant_pairs = F.sum(F.col("yes") * F.col("outranked"))
    return bins.withColumn("outranked", negatives_below).agg(
        F.zeroifnull(positives + negatives).alias("incidents"),
        F.try_divide(concordant_pairs, positives.cast("double") * negatives).alias(
            "auc"
        ),
        (F.sum("expected") / (positives + negatives)).alias("mean_probability"),
        (positives / (positives + negatives)).alias("transported_share"),
    )


def backtest_response_seconds(
    warehouse: Warehouse, incidents: DataFrame, cutoff: datetime = TRAINING_CUTOFF
) -> DataFrame:
    """Train on responses before ``cutoff``, save the model, and score the held-out responses."""
    responses = _with_hour(incidents).where(
        has_valid_times() & (F.col(RESPONSE_SECONDS) > 0)
    )
    train_df, test_df = split_by_time(
        responses.select(INCIDENT_ID, OPENED_AT, RESPONSE_SECONDS, *RESPONSE_FEATURES),
        cutoff,
    )
    path = save_model(warehouse, RESPONSE_MODEL, fit_response_model(train_df))
    predictions = with_predicted_seconds(PipelineModel.load(path), test_df).select(
        INCIDENT_ID,
        F.col(RESPONSE_SECONDS).alias("actual_seconds"),
        "predicted_seconds",
    )
    median = train_df.agg(F.percentile_approx(RESPONSE_SECONDS, 0.5)).scalar()
    actual = F.col("actual_seconds")
    metrics = predictions.withColumn("median", median).agg(
        F.count("*").alias("incidents"),
        F.avg(F.abs(actual - F.col("predicted_seconds"))).alias("mean_absolute_error"),
        F.avg(F.abs(actual - F.col("median"))).alias("baseline_error"),
    )
    publish_metrics(warehouse, RESPONSE_MODEL, metrics)
    return predictions


def backtest_transport(
    warehouse: Warehouse, incidents: DataFrame, cutoff: datetime = TRAINING_CUTOFF
) -> DataFrame:
    """Train on incidents opened before ``cutoff``, save the model, and score the held-out ones.

    Only closed incidents are used, since an open incident may still end in a transport.
    """
    transported = F.col("first_to_hosp_datetime").isNotNull().alias("transported")
    closed_incidents = incidents.where(F.col(CLOSED_AT).isNotNull())
    train_df, test_df = split_by_time(
        closed_incidents.select(
            INCIDENT_ID, OPENED_AT, transported, *TRANSPORT_FEATURES
        ),
        cutoff,
    )
    path = save_model(warehouse, TRANSPORT_MODEL, fit_transport_model(train_df))
    predictions = with_transport_probability(PipelineModel.load(path), test_df).select(
        INCIDENT_ID, "transported", "probability"
    )
    publish_metrics(warehouse, TRANSPORT_MODEL, evaluate_classifier(predictions))
    return predictions


@job
def predict_response_seconds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict at call time how long a crew will take to reach the scene."""
    incidents = read_incidents(spark, data_dir, through="zipcode")
    return backtest_response_seconds(Warehouse.temporary(spark), incidents)


@job
def predict_hospital_transport(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict at call time the probability that an incident ends in a hospital transport."""
    incidents = read_incidents(spark, data_dir, through="borough")
    return backtest_transport(Warehouse.temporary(spark), incidents)
