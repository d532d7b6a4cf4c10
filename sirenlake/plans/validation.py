"""The three data tests for staged incidents, run as a report or as a pre-publish quality gate."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sirenlake.functions.incidents import has_accepted_borough, incident_month
from sirenlake.jobs import job
from sirenlake.operators import checks
from sirenlake.plans.staging import read_incidents
from sirenlake.schema import ACCEPTED_BOROUGHS, INCIDENT_ID
from sirenlake.storage.scratch import materialized
from sirenlake.storage.warehouse import Warehouse

VALID_TABLE = "valid_incidents"
QUARANTINE_TABLE = "quarantined_incidents"


def incident_tests() -> list[checks.DataTest]:
    """Return the data tests for staged incidents: unique id, non-null id and accepted borough."""
    return [
        checks.unique("unique_id", INCIDENT_ID),
        checks.not_null("not_null_id", INCIDENT_ID),
        checks.accepted_values("accepted_borough", "borough", ACCEPTED_BOROUGHS),
    ]


def validate(incidents: DataFrame) -> DataFrame:
    """Run the data tests and return one row per test with its failures and pass status."""
    return checks.run_tests(incidents, incident_tests())


def violations(incidents: DataFrame) -> dict[str, DataFrame]:
    """Return the violations keyed by test name. An empty DataFrame means the test passed."""
    return {test.name: test.violations(incidents) for test in incident_tests()}


def publish_valid(warehouse: Warehouse, incidents: DataFrame) -> None:
    """Quarantine incidents without an id or an accepted borough, and publish the rest.

    Uses write-audit-publish: the written candidate replaces the table only if the data tests pass.
    """
    reason = F.when(F.col(INCIDENT_ID).isNull(), "null_id").when(
        ~has_accepted_borough(), "borough"
    )
    with materialized(incidents.withColumn("reason", reason)) as classified:
        warehouse.replace(
            QUARANTINE_TABLE, classified.where(F.col("reason").isNotNull())
        )
        warehouse.replace(
            VALID_TABLE,
            classified.where(F.col("reason").isNull()).drop("reason"),
            audit=lambda candidate: checks.require_passing(candidate, incident_tests()),
        )


@job
def validate_staged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether staged ids are unique and non-null and all boroughs are accepted values."""
    return validate(read_incidents(spark, data_dir, through="borough"))


@job
def publish_valid_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish valid incidents, and count published and quarantined incidents per month."""
    warehouse = Warehouse.temporary(spark)
    publish_valid(warehouse, read_incidents(spark, data_dir))
    all_incidents = warehouse.read(VALID_TABLE).unionByName(
        warehouse.read(QUARANTINE_TABLE), allowMissingColumns=True
    )
    reason = F.col("reason")
    return all_incidents.groupBy(incident_month()).agg(
        F.count_if(reason.isNull()).alias("published"),
        F.count_if(reason == "null_id").alias("quarantined_null_id"),
        F.count_if(reason == "borough").alias("quarantined_borough"),
    )
