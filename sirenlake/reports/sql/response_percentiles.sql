SELECT borough, final_severity_level_code, count(*) AS valid_responses,
    quantile_cont(seconds, 0.5) AS p50_seconds, quantile_cont(seconds, 0.9) AS p90_seconds,
    quantile_cont(seconds, 0.99) AS p99_seconds, avg((seconds < 600)::INTEGER) AS share_under_600
FROM responses
GROUP BY ALL
