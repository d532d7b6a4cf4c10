"""Star schema of incidents for BI tools: one fact table and four dimensions with stable surrogate keys.

Dimensions are append-only and are published before the fact table. This preserves referential
integrity if a refresh is interrupted, and keeps keys saved in downstream reports valid.
"""

from collections.abc import Mapping
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sirenlake.jobs import job
from sirenlake.operators.checks import DataTestError
from sirenlake.operators.joins import null_safe_join
from sirenlake.operators.series import explode_range
from sirenlake.plans.enrichment import with_descriptions
from sirenlake.plans.staging import stage
from sirenlake.schema import DURATION_COLUMNS, INCIDENT_ID, OPENED_AT, string_schema
from sirenlake.session import run_concurrently
from sirenlake.sources.code_lists import CodeLists, read_current_code_lists
from sirenlake.sources.tables import RAW, REPULLED, read_table
from sirenlake.storage.scratch import materialized
from sirenlake.storage.warehouse import Warehouse

FACT_TABLE = "fact_incidents"
DIMENSIONS = ("date", "place", "call_type", "disposition")

# Maps each foreign key of the fact table to (dimension, code column, label column).
FACT_KEYS = {
    "date_key": ("date", "day", "day_label"),
    "place_key": ("place", "zipcode", "borough"),
    "initial_call_type_key": (
        "call_type",
        "initial_call_type",
        "inital_call_type_desc",
    ),
    "final_call_type_key": ("call_type", "final_call_type", "final_call_type_desc"),
    "disposition_key": ("disposition", "incident_disposition_code", "disposition_desc"),
}

_MEMBER_COLUMNS = ["code", "label"]
_DIMENSION_SCHEMA = (
    string_schema(_MEMBER_COLUMNS)
    .add("member_key", "long")
    .add("added_in_run", "integer")
)


def dimension_table_name(dimension: str) -> str:
    """Return the table name for a dimension."""
    return f"dim_{dimension}"


def _build_date_members(enriched: DataFrame) -> DataFrame:
    epoch_day = F.unix_date(F.col(OPENED_AT).cast("date"))
    date_range = enriched.agg(
        F.min(epoch_day).alias("first"), F.max(epoch_day).alias("last")
    )
    days = explode_range(date_range, "number", F.col("first"), F.col("last"))
    return days.select(F.date_from_unix_date("number").cast("string"), F.lit(None))


def _add_members(
    warehouse: Warehouse,
    dimension: str,
    enriched: DataFrame,
    code_lists: CodeLists,
    run: int,
) -> DataFrame:
    """Publish a dimension, adding new referenced or listed members and a member for null values."""
    table_name = dimension_table_name(dimension)
    warehouse.create_if_missing(table_name, _DIMENSION_SCHEMA)
    existing = warehouse.read(table_name)
    members = [
        enriched.select(*columns)
        for dim_name, *columns in FACT_KEYS.values()
        if dim_name == dimension
    ]
    if dimension != "place":
        lookups = dict(
            zip(("call_type", "disposition"), code_lists),
            date=_build_date_members(enriched),
        )
        members.append(
            lookups[dimension].toDF(*_MEMBER_COLUMNS).where("code IS NOT NULL")
        )
        members.append(warehouse.spark.range(1).select(F.lit(None), F.lit(None)))
    required = reduce(DataFrame.union, members).toDF(*_MEMBER_COLUMNS).distinct()
    (max_key,) = existing.agg(F.zeroifnull(F.max("member_key"))).first()
    new_members = null_safe_join(
        required, existing.select(*_MEMBER_COLUMNS), _MEMBER_COLUMNS, "left_anti"
    ).select(
        *_MEMBER_COLUMNS, F.monotonically_increasing_id() + max_key + 1, F.lit(run)
    )
    return warehouse.replace(table_name, existing.union(new_members))


def _union_dimensions(dimensions: Mapping[str, DataFrame]) -> DataFrame:
    tagged_dfs = (
        df.select(F.lit(name).alias("dimension"), "*")
        for name, df in dimensions.items()
    )
    return reduce(DataFrame.union, tagged_dfs)


def _count_member_references(facts: DataFrame, keys: list[str]) -> DataFrame:
    stack_args = ", ".join(f"'{FACT_KEYS[key][0]}', {key}" for key in keys)
    stacked = facts.selectExpr(
        f"stack({len(keys)}, {stack_args}) AS (dimension, member_key)"
    )
    return stacked.groupBy("dimension", "member_key").agg(
        F.count("*").alias("incidents")
    )


def require_one_member_per_key(
    facts: DataFrame, dimensions: Mapping[str, DataFrame]
) -> None:
    """Raise ``DataTestError`` unless every foreign key matches exactly one dimension member."""
    members = (
        _union_dimensions(dimensions)
        .groupBy("dimension", "member_key")
        .count()
        .where("count = 1")
    )
    unmatched = _count_member_references(facts, list(FACT_KEYS)).join(
        members, ["dimension", "member_key"], "anti"
    )
    if violation := unmatched.first():
        raise DataTestError(
            f"{violation.dimension} has no single member {violation.member_key}"
        )


def publish_star(
    warehouse: Warehouse, incidents: DataFrame, code_lists: CodeLists
) -> DataFrame:
    """Publish or refresh the dimension and fact tables from staged incidents; return the facts."""
    run = warehouse.notes(FACT_TABLE).get("run", 0) + 1
    date_columns = {"day": F.col(OPENED_AT).cast("date"), "day_label": F.lit(None)}
    enriched = with_descriptions(incidents, code_lists).withColumns(
        {name: value.cast("string") for name, value in date_columns.items()}
    )
    member_columns = [
        column for _, *columns in FACT_KEYS.values() for column in columns
    ]
    with materialized(
        enriched.select(INCIDENT_ID, OPENED_AT, *DURATION_COLUMNS, *member_columns)
    ) as facts:
        tasks = (
            partial(_add_members, warehouse, d, facts, code_lists, run)
            for d in DIMENSIONS
        )
        dimensions = dict(zip(DIMENSIONS, run_concurrently(warehouse.spark, *tasks)))
        for key, (dimension, *join_keys) in FACT_KEYS.items():
            members = dimensions[dimension].drop("added_in_run").toDF(*join_keys, key)
            facts = null_safe_join(facts, members, join_keys, "left")
        return warehouse.replace(
            FACT_TABLE,
            facts.select(INCIDENT_ID, *FACT_KEYS, *DURATION_COLUMNS),
            audit=partial(require_one_member_per_key, dimensions=dimensions),
            notes={"run": run},
        )


def count_incidents_by_member(warehouse: Warehouse) -> DataFrame:
    """Return every dimension member with its ``incidents`` count, using final call types only."""
    members = _union_dimensions(
        {name: warehouse.read(dimension_table_name(name)) for name in DIMENSIONS}
    )
    keys = [key for key in FACT_KEYS if key != "initial_call_type_key"]
    counts = _count_member_references(warehouse.read(FACT_TABLE), keys)
    return members.join(counts, ["dimension", "member_key"], "left").select(
        *members.columns, F.zeroifnull("incidents").alias("incidents")
    )


@job
def publish_star_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish facts and dimensions, refresh them with the re-pull, and list the members."""
    warehouse = Warehouse.temporary(spark)
    code_lists = read_current_code_lists(spark, data_dir)
    raw = read_table(spark, data_dir, RAW)
    for records in (raw, raw.union(read_table(spark, data_dir, REPULLED))):
        publish_star(warehouse, stage(records, through="zipcode"), code_lists)
    return count_incidents_by_member(warehouse)
