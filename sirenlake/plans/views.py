"""Spark SQL for staging, enrichment and the marts, since persistent views must be stored as SQL text.

Upstream relations are placeholders in braces, as :meth:`Warehouse.define_view` expects. Tests check
that each view matches the equivalent DataFrame function.
"""

from sirenlake.functions import parsing
from sirenlake.functions.incidents import MODERATE_SECONDS, SLOW_SECONDS
from sirenlake.plans.enrichment import ENRICHED_TABLE
from sirenlake.plans.staging import CLEANERS, STAGED_TABLE, VERSION_RANKING
from sirenlake.schema import INCIDENT_ID, STAGED_COLUMNS, UNKNOWN_BOROUGH, source_field


def _rlike_sql(expr: str, pattern: str) -> str:
    return f"{expr} RLIKE r'{pattern}'".replace("{", "{{").replace("}", "}}")


def _clean_column_sql(column: str) -> str:
    field = source_field(column)
    trimmed = f"btrim({field}, ' \\u00a0')"
    magnitude = f"abs(try_cast({field} AS DOUBLE))"
    sql_by_cleaner = {
        None: field,
        parsing.trim_padding: trimmed,
        parsing.standard_spelling: f"upper({trimmed})",
        parsing.parse_time: (
            f"if({_rlike_sql(field, parsing.ISO_TIMESTAMP_PATTERN)}, try_cast({field} AS TIMESTAMP_NTZ), NULL)"
        ),
        parsing.parse_int: (
            f"coalesce(try_cast({field} AS INT), try_cast(CASE"
            f" WHEN NOT {_rlike_sql(field, parsing.NUMBER_PATTERN)} THEN NULL"
            f" WHEN {magnitude} < {parsing.NEGLIGIBLE} THEN 0"
            f" WHEN {magnitude} < {parsing.EXCESSIVE} THEN try_cast({field} AS DECIMAL(10, 0))"
            " END AS INT))"
        ),
    }
    return f"{sql_by_cleaner[CLEANERS.get(column)]} AS {column}"


def _staging_sql(raw_table: str) -> str:
    return f"""
        SELECT {INCIDENT_ID}, {", ".join(f"winner.{name} AS {name}" for name in STAGED_COLUMNS[1:])}
        FROM (
            SELECT {INCIDENT_ID}, max(struct({", ".join(VERSION_RANKING)})) AS winner
            FROM (SELECT {", ".join(map(_clean_column_sql, STAGED_COLUMNS))} FROM {{{raw_table}}})
            GROUP BY {INCIDENT_ID})
        WHERE winner.borough <> '{UNKNOWN_BOROUGH}'"""


_ENRICHMENT_SQL = f"""
    SELECT incident.*,
        bigint(dayofweek(incident_datetime) - 1) AS day_of_week_of_incident,
        bigint(month(incident_datetime)) AS month_of_incident,
        bigint(year(incident_datetime)) AS year_of_incident,
        bigint(hour(incident_datetime)) AS hour_of_incident,
        CASE WHEN incident_response_seconds_qy < {MODERATE_SECONDS} THEN 'Fast'
            WHEN incident_response_seconds_qy < {SLOW_SECONDS} THEN 'Moderate'
            ELSE 'Slow' END AS response_category,
        outcome.disposition_description AS disposition_desc,
        reported.call_type_description AS inital_call_type_desc,
        found.call_type_description AS final_call_type_desc
    FROM {{stage_incidents}} AS incident
    LEFT JOIN {{seed_dispositions}} AS outcome
        ON outcome.incident_disposition_code = incident.incident_disposition_code
    LEFT JOIN {{seed_call_types}} AS reported ON reported.call_type_code = initial_call_type
    LEFT JOIN {{seed_call_types}} AS found ON found.call_type_code = final_call_type"""


def _count_by_keys_desc_sql(
    keys: str, count_alias: str = "total_incidents", predicate: str = "true"
) -> str:
    return f"""
        SELECT {keys}, count(*) AS {count_alias} FROM {{enrich_incidents}} WHERE {predicate}
        GROUP BY {keys} ORDER BY {count_alias} DESC, {keys}"""


_MART_QUERIES = {
    "mart_open_to_close": """
        SELECT try_divide(double(sum(seconds)), count(seconds)) AS avg_incident_open_to_close_time
        FROM (
            SELECT cast(incident_datetime - incident_close_datetime AS DECIMAL(18, 6)) AS seconds
            FROM {stage_incidents})""",
    "mart_avg_response_time": """
        SELECT borough,
            round(avg(dispatch_response_seconds_qy) * 100) / 100 AS avg_dispatch_response_seconds,
            round(avg(incident_response_seconds_qy) * 100) / 100 AS avg_incident_response_seconds
        FROM {stage_incidents}
        WHERE valid_dispatch_rspns_time_indc = 'Y' AND valid_incident_rspns_time_indc = 'Y'
        GROUP BY borough
        ORDER BY avg_dispatch_response_seconds NULLS LAST, avg_incident_response_seconds DESC,
            borough""",
    "mart_incident_dow": """
        SELECT borough, string(day_of_week_of_incident) AS day_of_week_of_incident,
            count(*) AS total_incidents
        FROM {enrich_incidents} GROUP BY ALL
        ORDER BY total_incidents, borough DESC, day_of_week_of_incident NULLS LAST""",
    "mart_growth_mom": """
        SELECT month_of_incident, total_incidents, total_incidents - previous AS mom_change,
            try_divide(total_incidents - previous, previous) AS mom_pct_change
        FROM (
            SELECT month_of_incident, count(cad_incident_id) AS total_incidents,
                lag(count(cad_incident_id)) OVER (ORDER BY month_of_incident NULLS LAST) AS previous
            FROM {enrich_incidents} GROUP BY month_of_incident)""",
    "mart_rank_boroughs": """
        SELECT borough, count(*) AS total_incidents,
            bigint(rank() OVER (ORDER BY count(*) DESC)) AS rank
        FROM {stage_incidents} GROUP BY borough""",
    "mart_response_category": _count_by_keys_desc_sql("borough, response_category"),
    "mart_special_events": _count_by_keys_desc_sql(
        "borough",
        "total_incidents_during_special_events",
        "special_event_indicator = 'Y'",
    ),
    "mart_final_call_types": _count_by_keys_desc_sql("final_call_type_desc"),
    "mart_initial_call_types": _count_by_keys_desc_sql("inital_call_type_desc"),
}


def build_view_queries(raw_table: str) -> dict[str, str]:
    """Return SQL for the eleven views over a raw table and the two code tables, in dependency order."""
    return {
        STAGED_TABLE: _staging_sql(raw_table),
        ENRICHED_TABLE: _ENRICHMENT_SQL,
        **_MART_QUERIES,
    }
