"""JSON import and export: load saved responses, export a time window and detect schema drift."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import MapType, StringType, VariantType

from sirenlake.functions.clock import TimeWindow
from sirenlake.functions.documents import count_objects, parse_objects
from sirenlake.jobs import job
from sirenlake.plans.ingest import EXTRACT_WINDOW, filter_by_open_time
from sirenlake.schema import SOURCE_FIELDS
from sirenlake.session import settings
from sirenlake.sources import json_files
from sirenlake.sources.pulls import explode_records, successful_body
from sirenlake.sources.tables import RAW, RESPONSES, read_table
from sirenlake.storage import scratch
from sirenlake.storage.warehouse import Warehouse

DOCUMENT_RECORD_TABLE = "document_records"
DOCUMENT_QUARANTINE_TABLE = "quarantined_documents"


def load_documents(warehouse: Warehouse, documents: DataFrame) -> DataFrame:
    """Load records from well-formed documents and quarantine malformed ones with their raw text.

    Returns one row per document with its ``load_status``, record count and non-null value count.
    """
    object_count = count_objects(F.col("body"))
    with settings(documents.sparkSession, json_files.SMALL_FILES_CONF):
        records = warehouse.replace(
            DOCUMENT_RECORD_TABLE,
            explode_records(documents, F.col("body"), "request_id"),
        )
        empty_or_malformed = scratch.materialize(
            documents.where(F.coalesce(object_count, F.lit(0)) == 0).withColumn(
                "malformed", object_count.isNull()
            )
        )
    warehouse.replace(
        DOCUMENT_QUARANTINE_TABLE,
        empty_or_malformed.where("malformed").drop("malformed"),
    )

    non_null_count = F.expr(
        " + ".join(f"int({name} IS NOT NULL)" for name in SOURCE_FIELDS)
    )
    loaded = records.groupBy("request_id").agg(
        F.lit("loaded").alias("load_status"),
        F.count("*").alias("records"),
        F.sum(non_null_count).alias("filled_values"),
    )
    status = F.when(F.col("malformed"), "quarantined").otherwise("empty")
    return loaded.union(
        empty_or_malformed.select("request_id", status, F.lit(0), F.lit(0))
    )


def export_window(
    raw: DataFrame, output_dir: str, window: TimeWindow = EXTRACT_WINDOW
) -> DataFrame:
    """Write raw records opened in ``window`` to a new directory as JSON, and read them back."""
    json_files.write_records(filter_by_open_time(raw, window), output_dir)
    return json_files.read_records(raw.sparkSession, output_dir)


def profile_json_fields(responses: DataFrame) -> DataFrame:
    """Profile each JSON key that is declared in the schema or appears in a successful response.

    Values are parsed as variants to preserve their JSON type. A duplicate key within a record is
    counted once, using its last value.
    """
    objects = parse_objects(successful_body(), MapType(StringType(), VariantType()))
    keys = F.col("names")
    is_last_occurrence = ~F.array_contains(
        F.slice(keys, F.col("position") + 2, F.size(keys)), F.col("field_name")
    )
    entries = (
        responses.select(F.explode(objects).alias("record"))
        .select("record", F.map_keys("record").alias("names"))
        .withColumn(
            "names", F.when(F.size(F.array_distinct(keys)) < F.size(keys), keys)
        )
        .select(
            "names", F.posexplode("record").alias("position", "field_name", "value")
        )
        .where(keys.isNull() | is_last_occurrence)
    )
    json_type = F.coalesce(F.schema_of_variant("value"), F.lit("VOID"))
    declared_fields = responses.sparkSession.range(1).select(
        F.explode(F.lit(list(SOURCE_FIELDS))).alias("field_name")
    )
    return (
        entries.select("field_name", json_type.alias("json_type"))
        .unionByName(declared_fields, allowMissingColumns=True)
        .groupBy("field_name")
        .agg(
            F.col("field_name").isin(*SOURCE_FIELDS).alias("declared"),
            F.count("json_type").alias("records_with_key"),
            F.count_if(F.col("json_type") != "VOID").alias("records_with_value"),
            F.count_if(~F.col("json_type").isin("VOID", "STRING")).alias(
                "non_text_values"
            ),
        )
    )


@job
def extract_time_range(
    spark: SparkSession, data_dir: str, window: TimeWindow = EXTRACT_WINDOW
) -> DataFrame:
    """Export the raw records in a time window as JSON files that round-trip losslessly."""
    output_dir = f"{scratch.make_scratch_folder(spark, 'extract')}/records"
    return export_window(read_table(spark, data_dir, RAW), output_dir, window)


@job
def source_field_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the JSON keys in source records to detect drift from the declared schema."""
    return profile_json_fields(read_table(spark, data_dir, RESPONSES))
