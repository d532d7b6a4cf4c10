"""Shared evaluation helpers for time-based train/test splits and publishing held-out metrics."""

import logging
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sirenlake.functions.clock import time_literal
from sirenlake.schema import OPENED_AT
from sirenlake.storage.scratch import materialize
from sirenlake.storage.warehouse import Warehouse

log = logging.getLogger(__name__)

TRAINING_CUTOFF = datetime(2025, 11, 1)


def split_by_time(examples: DataFrame, cutoff: datetime) -> tuple[DataFrame, DataFrame]:
    """Split into a training set opened before ``cutoff`` and a test set opened at or after it."""
    materialized_df = materialize(examples)
    is_before_cutoff = F.col(OPENED_AT) < time_literal(cutoff)
    return materialized_df.where(is_before_cutoff), materialized_df.where(
        ~is_before_cutoff
    )


def metrics_table_name(model: str) -> str:
    """Return the name of the table that stores a model's held-out metrics."""
    return f"{model}_quality"


def publish_metrics(warehouse: Warehouse, model: str, metrics: DataFrame) -> None:
    """Publish and log one row of held-out ``metrics`` for ``model``."""
    published_df = warehouse.replace(metrics_table_name(model), metrics)
    if log.isEnabledFor(logging.INFO):
        log.info("held-out quality of %s: %s", model, published_df.first().asDict())
