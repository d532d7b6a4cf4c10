"""Predict the final call type for calls whose initial type is wrong.

The model is a lookup table of the most frequent final types for each initial type. If an initial
type is unseen or has too few candidates, the most frequent final types overall fill the list.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sirenlake.jobs import job
from sirenlake.models.evaluation import TRAINING_CUTOFF, publish_metrics, split_by_time
from sirenlake.plans.staging import read_incidents
from sirenlake.schema import INCIDENT_ID, OPENED_AT
from sirenlake.storage.warehouse import Warehouse

RETYPING_MODEL = "final_call_type_model"
PREDICTION_COLUMNS = ("guess_1", "guess_2", "guess_3")

_INITIAL = "initial_call_type"
_FINAL = "final_call_type"


def fit_retyping_model(retyped_df: DataFrame) -> DataFrame:
    """Return the top ``candidates`` per initial type. The row with a null type is the fallback."""
    rank_window = Window.partitionBy(_INITIAL).orderBy(
        F.desc("count"), F.desc("overall"), _FINAL
    )
    return (
        retyped_df.groupingSets([[_INITIAL, _FINAL], [_FINAL]], _INITIAL, _FINAL)
        .count()
        .withColumn("overall", F.max("count").over(Window.partitionBy(_FINAL)))
        .withColumn("place", F.row_number().over(rank_window))
        # Keep one extra candidate in case a fallback matches the call's own initial type.
        .where(F.col("place") <= len(PREDICTION_COLUMNS) + 1)
        .groupBy(_INITIAL)
        .agg(
            F.sort_array(F.collect_list(F.struct("place", _FINAL)))[_FINAL].alias(
                "candidates"
            )
        )
    )


def with_predicted_types(model: DataFrame, calls: DataFrame) -> DataFrame:
    """Add the top three distinct predictions in rank order, excluding the call's initial type."""
    fallback = model.where(F.col(_INITIAL).isNull()).select("candidates").scalar()
    candidates = F.concat(F.coalesce("candidates", F.array()), fallback)
    predictions = F.array_except(candidates, F.array(_INITIAL))
    prediction_cols = (
        F.get(predictions, index).alias(name)
        for index, name in enumerate(PREDICTION_COLUMNS)
    )
    return calls.join(model, _INITIAL, "left").select(*calls.columns, *prediction_cols)


def backtest_retyping(
    warehouse: Warehouse, incidents: DataFrame, cutoff: datetime = TRAINING_CUTOFF
) -> DataFrame:
    """Train on retyped calls opened before ``cutoff``, save the model and score the later ones."""
    retyped_df = incidents.where(F.col(_INITIAL) != F.col(_FINAL))
    examples = retyped_df.select(INCIDENT_ID, OPENED_AT, _INITIAL, _FINAL)
    train_df, test_df = split_by_time(examples, cutoff)
    model = warehouse.replace(RETYPING_MODEL, fit_retyping_model(train_df))
    scored_df = with_predicted_types(model, test_df.drop(OPENED_AT))
    final_type = F.col(_FINAL)
    call_count = F.count("*")
    metrics = scored_df.agg(
        call_count.alias("incidents"),
        F.try_divide(
            F.count_if(final_type == F.col(PREDICTION_COLUMNS[0])), call_count
        ).alias("first_guess_right"),
        F.try_divide(
            F.count_if(final_type.isin(*map(F.col, PREDICTION_COLUMNS))), call_count
        ).alias("any_guess_right"),
    )
    publish_metrics(warehouse, RETYPING_MODEL, metrics)
    return scored_df


@job
def predict_final_call_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a call's three most likely final types, excluding its initial type."""
    incidents = read_incidents(spark, data_dir, through="borough")
    return backtest_retyping(Warehouse.temporary(spark), incidents)
