"""Column names, schemas and constants for the dispatch data."""

from collections.abc import Iterable

from pyspark.sql.types import (
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

INCIDENT_ID = "cad_incident_id"
OPENED_AT = "incident_datetime"
ASSIGNED_AT = "first_assignment_datetime"
ON_SCENE_AT = "first_on_scene_datetime"
CLOSED_AT = "incident_close_datetime"
RESPONSE_SECONDS = "incident_response_seconds_qy"
AREA = "incident_dispatch_area"
LOADED_AT = "ingestion_time"
MONTH = "incident_month"
TOTAL = "total_incidents"

# Borough names accepted by the data quality tests, using the source's spelling.
ACCEPTED_BOROUGHS = (
    "BROOKLYN",
    "BRONX",
    "MANHATTAN",
    "QUEENS",
    "RICHMOND / STATEN ISLAND",
)
UNKNOWN_BOROUGH = "UNKNOWN"

# Source record fields, in raw table column order.
SOURCE_FIELDS = (
    "cad_incident_id",
    "incident_datetime",
    "initial_call_type",
    "initial_severity_level_code",
    "final_call_type",
    "final_severity_level_code",
    "first_assignment_datetime",
    "valid_dispatch_rspns_time_indc",
    "dispatch_response_seconds_qy",
    "first_activation_datetime",
    "first_on_scene_datetime",
    "valid_incident_rspns_time_indc",
    "incident_response_seconds_qy",
    "incident_travel_tm_seconds_qy",
    "first_to_hosp_datetime",
    "first_hosp_arrival_datetime",
    "incident_close_datetime",
    "held_indicator",
    "incident_disposition_code",
    "borough",
    "incident_dispatch_area",
    "zipcode",
    "policeprecinct",
    "citycouncildistrict",
    "communitydistrict",
    "communityschooldistrict",
    "congressionaldistrict",
    "reopen_indicator",
    "special_event_indicator",
    "standby_indicator",
    "transfer_indicator",
)

# Incident lifecycle timestamps, in expected chronological order.
TIME_COLUMNS = (
    OPENED_AT,
    ASSIGNED_AT,
    "first_activation_datetime",
    ON_SCENE_AT,
    "first_to_hosp_datetime",
    "first_to_hosp_arrival_datetime",
    CLOSED_AT,
)
DURATION_COLUMNS = (
    "dispatch_response_seconds_qy",
    RESPONSE_SECONDS,
    "incident_travel_tm_seconds_qy",
)
VALIDITY_FLAGS = ("valid_dispatch_rspns_time_indc", "valid_incident_rspns_time_indc")
EVENT_FLAGS = (
    "held_indicator",
    "reopen_indicator",
    "special_event_indicator",
    "standby_indicator",
    "transfer_indicator",
)
CODE_COLUMNS = (
    "initial_call_type",
    "final_call_type",
    "initial_severity_level_code",
    "final_severity_level_code",
    "incident_disposition_code",
)
DISTRICT_COLUMNS = (
    "policeprecinct",
    "citycouncildistrict",
    "communitydistrict",
    "communityschooldistrict",
    "congressionaldistrict",
)
STAGED_COLUMNS = (
    INCIDENT_ID,
    *TIME_COLUMNS,
    *DURATION_COLUMNS,
    *VALIDITY_FLAGS,
    *EVENT_FLAGS,
    *CODE_COLUMNS,
    "borough",
    AREA,
    "zipcode",
    *DISTRICT_COLUMNS,
)

_RENAMED_COLUMNS = {"first_to_hosp_arrival_datetime": "first_hosp_arrival_datetime"}


def source_field(staged_column: str) -> str:
    """Return the raw field name for a staged column."""
    return _RENAMED_COLUMNS.get(staged_column, staged_column)


def string_schema(names: Iterable[str]) -> StructType:
    """Build a schema of nullable string columns."""
    return StructType([StructField(name, StringType()) for name in names])


RECORD_SCHEMA = string_schema(SOURCE_FIELDS)
RAW_SCHEMA = string_schema([*SOURCE_FIELDS, "run_id"]).add(
    LOADED_AT, TimestampNTZType()
)
RESPONSE_SCHEMA = StructType(
    [
        StructField("request_id", LongType()),
        StructField("pull_id", LongType()),
        StructField("page_offset", LongType()),
        StructField("page_limit", IntegerType()),
        StructField("attempt", IntegerType()),
        StructField("requested_at", TimestampNTZType()),
        StructField("http_status", IntegerType()),
        StructField("body", StringType()),
    ]
)
CALL_TYPE_SCHEMA = string_schema(["call_type_code", "call_type_description"])
DISPOSITION_SCHEMA = string_schema(
    ["incident_disposition_code", "disposition_description"]
)
CODE_FILE_SCHEMA = string_schema(["file_name", "csv_text"])
