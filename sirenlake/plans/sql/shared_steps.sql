-- Steps that the queries in the sql folders share (DuckDB). A query pays only for those it reads.
WITH
-- The size is null unless the body is a well-formed array of objects.
response_sizes AS (
    SELECT *, CASE WHEN json_valid(body) THEN
        CASE WHEN json_type(body) = 'ARRAY'
            AND list_has_all(['OBJECT'], json_type(body, '$[*]'))
        THEN json_array_length(body)::BIGINT END
    END AS size
    FROM api_pages
),
document_objects AS (
    SELECT request_id, pull_id, page_offset, attempt, http_status,
        unnest(range(size))::INTEGER AS record_no, unnest(json_extract(body, '$[*]')) AS object
    FROM response_sizes
    WHERE size > 0
),
document_records AS (
    SELECT * EXCLUDE (object), unnest(from_json(object, '{
        "cad_incident_id": "TEXT", "incident_datetime": "TEXT", "initial_call_type": "TEXT",
        "initial_severity_level_code": "TEXT", "final_call_type": "TEXT",
        "final_severity_level_code": "TEXT", "first_assignment_datetime": "TEXT",
        "valid_dispatch_rspns_time_indc": "TEXT", "dispatch_response_seconds_qy": "TEXT",
        "first_activation_datetime": "TEXT", "first_on_scene_datetime": "TEXT",
        "valid_incident_rspns_time_indc": "TEXT", "incident_response_seconds_qy": "TEXT",
        "incident_travel_tm_seconds_qy": "TEXT", "first_to_hosp_datetime": "TEXT",
        "first_hosp_arrival_datetime": "TEXT", "incident_close_datetime": "TEXT",
        "held_indicator": "TEXT", "incident_disposition_code": "TEXT", "borough": "TEXT",
        "incident_dispatch_area": "TEXT", "zipcode": "TEXT", "policeprecinct": "TEXT",
        "citycouncildistrict": "TEXT", "communitydistrict": "TEXT",
        "communityschooldistrict": "TEXT", "congressionaldistrict": "TEXT",
        "reopen_indicator": "TEXT", "special_event_indicator": "TEXT", "standby_indicator": "TEXT",
        "transfer_indicator": "TEXT"
    }'))
    FROM document_objects
),
response_records AS (
    SELECT * EXCLUDE (http_status) FROM document_records WHERE http_status = 200
),
-- Each page's answer within the retry budget (run 1), and with every attempt (run 2).
page_answers AS (
    SELECT run, pull_id, page_offset,
        min(attempt) FILTER (good) AS attempt, arg_min(size, attempt) FILTER (good) AS size
    FROM (
        SELECT *, http_status = 200 AND size IS NOT NULL AND (attempt <= 3 OR run = 2) AS good
        FROM (SELECT *, unnest([1, 2]) AS run FROM response_sizes)
    )
    GROUP BY ALL
),
walked_pages AS (
    SELECT *,
        bool_and(coalesce(size, 0) > 0) OVER (PARTITION BY run, pull_id ORDER BY page_offset)
            AS kept
    FROM page_answers
),
pulled AS (
    SELECT * EXCLUDE (request_id, pull_id, page_offset, attempt, record_no)
    FROM response_records
    SEMI JOIN (FROM walked_pages WHERE kept AND run = 1) USING (pull_id, page_offset, attempt)
    WHERE try_cast(incident_datetime AS TIMESTAMP)
        BETWEEN '2025-05-01 00:00:00' AND '2025-12-31 23:59:59.999'
),
-- The inputs that can be staged, told apart by "scope".
loaded AS NOT MATERIALIZED (
    SELECT 'raw' AS scope, * FROM raw_incidents
    UNION ALL SELECT 'repulled', * FROM repulled_incidents
    UNION ALL SELECT 'both', * FROM (FROM raw_incidents UNION ALL FROM repulled_incidents)
    UNION ALL SELECT 'pulled', *, NULL, NULL FROM pulled
),
typed AS NOT MATERIALIZED (
    SELECT * RENAME (first_hosp_arrival_datetime AS first_to_hosp_arrival_datetime)
    FROM (
        SELECT scope,
            trim(cad_incident_id, ' ' || chr(160)) AS cad_incident_id,
            try_cast(regexp_extract(
                COLUMNS('_datetime$'), '^ *(\d{4}-\d\d-\d\d([T ]\d\d:\d\d(:\d\d(\.\d+)?)?)?) *$', 1
            ) AS TIMESTAMP),
            try_cast(COLUMNS('_qy$') AS INTEGER),
            COLUMNS('_indc$'),
            COLUMNS('_indicator$'),
            trim(COLUMNS('_call_type$'), ' ' || chr(160)),
            COLUMNS('_code$'),
            upper(trim(borough, ' ' || chr(160))) AS borough,
            trim(COLUMNS('_area$'), ' ' || chr(160)),
            zipcode,
            try_cast(COLUMNS('precinct$|district$') AS INTEGER),
            run_id,
            ingestion_time
        FROM loaded
    )
),
raw_rows AS (
    SELECT * EXCLUDE (scope) FROM typed WHERE scope = 'raw'
),
loaded_versions AS NOT MATERIALIZED (
    SELECT *, row_number() OVER (
        PARTITION BY scope, cad_incident_id
        ORDER BY incident_close_datetime DESC, first_assignment_datetime DESC,
            incident_datetime DESC, first_activation_datetime DESC, first_on_scene_datetime DESC,
            first_to_hosp_datetime DESC, first_to_hosp_arrival_datetime DESC,
            dispatch_response_seconds_qy DESC, incident_response_seconds_qy DESC,
            incident_travel_tm_seconds_qy DESC, valid_dispatch_rspns_time_indc DESC,
            valid_incident_rspns_time_indc DESC, held_indicator DESC, reopen_indicator DESC,
            special_event_indicator DESC, standby_indicator DESC, transfer_indicator DESC,
            initial_call_type DESC, final_call_type DESC, initial_severity_level_code DESC,
            final_severity_level_code DESC, incident_disposition_code DESC, borough DESC,
            incident_dispatch_area DESC, zipcode DESC, policeprecinct DESC,
            citycouncildistrict DESC, communitydistrict DESC, communityschooldistrict DESC,
            congressionaldistrict DESC
    ) AS place
    FROM typed
),
ranked_versions AS NOT MATERIALIZED (
    SELECT * EXCLUDE (run_id) FROM loaded_versions
),
winners AS NOT MATERIALIZED (
    SELECT * EXCLUDE (ingestion_time, place) FROM ranked_versions WHERE place = 1
),
staged_scopes AS NOT MATERIALIZED (
    FROM winners WHERE coalesce(borough, 'UNKNOWN') != 'UNKNOWN'
),
staged AS (
    SELECT * EXCLUDE (scope) FROM staged_scopes WHERE scope = 'raw'
),
-- Staged incidents with short names for what many reports derive from them.
incident_scopes AS NOT MATERIALIZED (
    SELECT *,
        incident_datetime::DATE AS incident_date,
        date_trunc('month', incident_datetime)::DATE AS incident_month,
        incident_response_seconds_qy AS seconds,
        if(seconds < 600, if(seconds < 300, 'Fast', 'Moderate'), 'Slow') AS response_category,
        CASE WHEN [valid_dispatch_rspns_time_indc, valid_incident_rspns_time_indc] = ['Y', 'Y']
            THEN seconds END AS valid_seconds
    FROM staged_scopes
),
incidents AS (
    FROM incident_scopes WHERE scope = 'raw'
),
responses AS (
    FROM incidents WHERE valid_seconds IS NOT NULL
),
-- Each id's winner as of every load that mentions it, where it differs from the one before.
version_changes AS (
    WITH arrivals AS (FROM ranked_versions WHERE scope = 'both' AND cad_incident_id IS NOT NULL),
    leaders AS (
        SELECT DISTINCT cad_incident_id, ingestion_time AS valid_from,
            min(place) OVER (PARTITION BY cad_incident_id ORDER BY ingestion_time) AS place
        FROM arrivals
    ),
    standing AS (
        SELECT * EXCLUDE (scope, ingestion_time, place)
        FROM arrivals
        JOIN leaders USING (cad_incident_id, place)
    )
    FROM (SELECT *, struct_pack(*COLUMNS(* EXCLUDE (valid_from))) AS version FROM standing)
    QUALIFY version IS DISTINCT FROM
        lag(version) OVER (PARTITION BY cad_incident_id ORDER BY valid_from)
),
accepted_boroughs AS (
    SELECT unnest(['BROOKLYN', 'BRONX', 'MANHATTAN', 'QUEENS', 'RICHMOND / STATEN ISLAND']) AS name
),
busy_days AS MATERIALIZED (
    SELECT borough, incident_date, count(*) AS total_incidents
    FROM incidents
    WHERE incident_date IS NOT NULL
    GROUP BY ALL
),
borough_days AS (
    SELECT borough, incident_date, coalesce(total_incidents, 0) AS total_incidents
    FROM (
        SELECT borough, first + unnest(generate_series(0, last - first))::INTEGER AS incident_date
        FROM (
            SELECT DISTINCT borough,
                min(incident_date) OVER () AS first, max(incident_date) OVER () AS last
            FROM busy_days
        )
    )
    LEFT JOIN busy_days USING (borough, incident_date)
),
code_usage AS (
    SELECT column_name, code, count(*) AS incidents
    FROM (
        UNPIVOT staged ON initial_call_type, final_call_type, incident_disposition_code
        INTO NAME column_name VALUE code
    )
    GROUP BY ALL
),
listed_codes (column_name, code, description) AS (
    SELECT unnest(['initial_call_type', 'final_call_type']), * FROM call_types
    UNION ALL SELECT 'incident_disposition_code', * FROM dispositions
),
delivered_codes AS (
    SELECT file_name, fields[1] AS code, fields[2] AS description
    FROM (
        SELECT file_name, [
            nullif(if(field LIKE '"%', replace(field[2:-2], '""', '"'), field), '')
            FOR field IN [
                regexp_extract(line, '^("(?:[^"]|"")*"|[^,]*),(.*)$', 1),
                regexp_extract(line, '^("(?:[^"]|"")*"|[^,]*),(.*)$', 2)
            ]
        ] AS fields
        FROM (
            SELECT file_name, unnest(string_split(csv_text, chr(13) || chr(10))[2:]) AS line
            FROM code_files
        )
        WHERE line != ''
    )
),
-- The nine marts of each scope, with one row per mart row and measure.
mart_cells AS NOT MATERIALIZED (
    WITH fresh AS (FROM incident_scopes WHERE scope != 'both'),
    marts (scope, mart, group_1, group_2, measures) AS (
        SELECT scope, 'mart_open_to_close', NULL::TEXT, NULL::TEXT, MAP {
            'avg_incident_open_to_close_time':
                -avg(epoch(incident_close_datetime - incident_datetime))
        }
        FROM (SELECT unnest(['raw', 'repulled', 'pulled']) AS scope)
        LEFT JOIN fresh USING (scope) GROUP BY 1
        UNION ALL
        SELECT scope, 'mart_avg_response_time', borough, NULL, MAP {
            'avg_dispatch_response_seconds': round(avg(dispatch_response_seconds_qy) * 100) / 100,
            'avg_incident_response_seconds': round(avg(seconds) * 100) / 100
        } FROM fresh WHERE COLUMNS('_indc$') = 'Y' GROUP BY 1, 3
        UNION ALL
        SELECT scope, 'mart_incident_dow', borough, dayofweek(incident_date)::TEXT,
            MAP {'total_incidents': count(*)}
        FROM fresh GROUP BY 1, 3, 4
        UNION ALL
        SELECT scope, 'mart_growth_mom', month_no::TEXT, NULL, MAP {
            'total_incidents': n, 'mom_change': n - before,
            'mom_pct_change': if(before > 0, (n - before) / before, NULL)
        }
        FROM (
            SELECT scope, month(incident_date) AS month_no, count(cad_incident_id) AS n,
                lag(n) OVER (PARTITION BY scope ORDER BY month_no) AS before
            FROM fresh GROUP BY 1, 2
        )
        UNION ALL
        SELECT scope, 'mart_rank_boroughs', borough, NULL, MAP {
            'total_incidents': count(*),
            'rank': rank() OVER (PARTITION BY scope ORDER BY count(*) DESC)
        } FROM fresh GROUP BY 1, 3
        UNION ALL
        SELECT scope, 'mart_response_category', borough, response_category,
            MAP {'total_incidents': count(*)}
        FROM fresh GROUP BY 1, 3, 4
        UNION ALL
        SELECT scope, 'mart_special_events', borough, NULL,
            MAP {'total_incidents_during_special_events': count(*)}
        FROM fresh WHERE special_event_indicator = 'Y' GROUP BY 1, 3
        UNION ALL
        SELECT scope, 'mart_final_call_types', call_type_description, NULL,
            MAP {'total_incidents': count(*)}
        FROM fresh LEFT JOIN call_types ON call_type_code = final_call_type GROUP BY 1, 3
        UNION ALL
        SELECT scope, 'mart_initial_call_types', call_type_description, NULL,
            MAP {'total_incidents': count(*)}
        FROM fresh LEFT JOIN call_types ON call_type_code = initial_call_type GROUP BY 1, 3
    )
    SELECT * EXCLUDE (measures), unnest(map_keys(measures)) AS measure,
        unnest(map_values(measures))::DOUBLE AS measure_value
    FROM marts
),
built_relations (relation_name, row_count, incident_total) AS (
    WITH call_list AS (FROM delivered_codes WHERE file_name = 'call_types.csv')
    SELECT 'seed_call_types', count(*), NULL FROM call_list
    UNION ALL SELECT 'seed_dispositions', count(*), NULL
        FROM delivered_codes WHERE file_name = 'dispositions.csv'
    UNION ALL SELECT unnest(['stage_incidents', 'enrich_incidents']), count(*), NULL FROM incidents
    UNION ALL SELECT 'mart_open_to_close', 1, NULL
    UNION ALL SELECT 'mart_avg_response_time', count(DISTINCT borough), NULL
        FROM incidents WHERE COLUMNS('_indc$') = 'Y'
    UNION ALL SELECT 'mart_incident_dow', count(DISTINCT (borough, dayofweek(incident_date))),
        sum(1) FROM incidents
    UNION ALL SELECT 'mart_growth_mom', count(DISTINCT [month(incident_date)]),
        sum((cad_incident_id IS NOT NULL)::INTEGER) FROM incidents
    UNION ALL SELECT 'mart_rank_boroughs', count(DISTINCT borough), sum(1) FROM incidents
    UNION ALL SELECT 'mart_response_category', count(DISTINCT (borough, response_category)), sum(1)
        FROM incidents
    UNION ALL SELECT 'mart_special_events', count(DISTINCT borough), sum(1)
        FROM incidents WHERE special_event_indicator = 'Y'
    UNION ALL SELECT 'mart_final_call_types', count(DISTINCT [description]), sum(1)
        FROM incidents LEFT JOIN call_list ON code = final_call_type
    UNION ALL SELECT 'mart_initial_call_types', count(DISTINCT [description]), sum(1)
        FROM incidents LEFT JOIN call_list ON code = initial_call_type
)
