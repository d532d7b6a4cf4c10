"""Load the code lists from CSV files, and re-enrich incidents when the lists are updated."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sirenlake.jobs import job
from sirenlake.operators import checks
from sirenlake.plans.enrichment import (
    DESCRIPTION_COLUMNS,
    ENRICHED_TABLE,
    stack_code_lists,
    count_code_usage,
    enrich,
    with_descriptions,
)
from sirenlake.plans.marts import DESCRIBED_MARTS, MARTS
from sirenlake.plans.staging import read_incidents
from sirenlake.schema import CALL_TYPE_SCHEMA, DISPOSITION_SCHEMA
from sirenlake.session import run_concurrently
from sirenlake.sources.code_lists import (
    CALL_TYPE_FILE,
    DISPOSITION_FILE,
    CodeLists,
    read_current_code_lists,
    read_incoming_code_lists,
    read_code_file,
    unpack_code_file,
)
from sirenlake.storage.warehouse import Warehouse

CALL_TYPE_TABLE = "seed_call_types"
DISPOSITION_TABLE = "seed_dispositions"
CODE_TABLES = (CALL_TYPE_TABLE, DISPOSITION_TABLE)


def require_unique_codes(code_list: DataFrame) -> None:
    """Reject a list with duplicate codes, which would cause join fan-out during lookups."""
    code_column = code_list.columns[0]
    checks.require_passing(
        code_list, [checks.unique(f"unique_{code_column}", code_column)]
    )


def seed(warehouse: Warehouse, table: str, code_list: DataFrame) -> DataFrame:
    """Overwrite a code table. If the list has duplicate codes, the existing table is unchanged."""
    return warehouse.replace(table, code_list, audit=require_unique_codes)


def reseed(warehouse: Warehouse, code_lists: CodeLists) -> CodeLists:
    """Load new code lists and refresh descriptions in stored incidents and marts without restaging.

    If either list has duplicate codes, nothing changes. Views pick up the new lists automatically.
    """
    run_concurrently(
        warehouse.spark, *(partial(require_unique_codes, df) for df in code_lists)
    )
    write_tasks = [
        partial(warehouse.replace, *pair) for pair in zip(CODE_TABLES, code_lists)
    ]
    loaded = CodeLists(*run_concurrently(warehouse.spark, *write_tasks))
    incidents = warehouse.read(ENRICHED_TABLE).drop(*DESCRIPTION_COLUMNS.values())
    metadata = warehouse.edition(ENRICHED_TABLE)
    if not metadata.query:
        refreshed = with_descriptions(incidents, loaded)
        enriched = warehouse.replace(
            ENRICHED_TABLE, refreshed, partition_by=metadata.partition_by
        )
        for name in filter(warehouse.exists, DESCRIBED_MARTS):
            warehouse.replace(name, MARTS[name].build(enriched))
    return loaded


def find_changed_descriptions(
    incidents: DataFrame, old: CodeLists, new: CodeLists
) -> DataFrame:
    """Return codes in use whose description was added, removed or changed, with incident counts."""
    join_keys = ["column_name", "code"]
    return (
        count_code_usage(incidents)
        .join(stack_code_lists(old, "old_description"), join_keys, "left")
        .join(stack_code_lists(new, "new_description"), join_keys, "left")
        .where(~F.col("old_description").eqNullSafe(F.col("new_description")))
        .select(*join_keys, "old_description", "new_description", "incidents")
    )


@job
def seed_call_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the incoming call type CSV into its seed table."""
    path = unpack_code_file(spark, data_dir, CALL_TYPE_FILE)
    code_list = read_code_file(spark, path, CALL_TYPE_SCHEMA)
    return seed(Warehouse.temporary(spark), CALL_TYPE_TABLE, code_list)


@job
def seed_dispositions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the incoming disposition CSV into its seed table, reading numeric codes as strings."""
    path = unpack_code_file(spark, data_dir, DISPOSITION_FILE)
    code_list = read_code_file(spark, path, DISPOSITION_SCHEMA)
    return seed(Warehouse.temporary(spark), DISPOSITION_TABLE, code_list)


@job
def reseed_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the incoming code lists to stored enriched incidents, and report the changes."""
    warehouse = Warehouse.temporary(spark)
    old = read_current_code_lists(spark, data_dir)
    warehouse.replace(ENRICHED_TABLE, enrich(read_incidents(spark, data_dir), old))
    new = reseed(warehouse, read_incoming_code_lists(spark, data_dir))
    return find_changed_descriptions(warehouse.read(ENRICHED_TABLE), old, new)
