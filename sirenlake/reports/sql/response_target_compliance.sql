WITH months AS (
    SELECT borough, incident_month, count(*) AS n, count(*) FILTER (seconds < 600) AS in_time,
        in_time / n AS share, 1.96::DOUBLE ^ 2 / n AS k,
        sqrt(k * share * (1 - share) + k * k / 4) AS reach
    FROM responses
    WHERE incident_month IS NOT NULL AND final_severity_level_code IN ('1', '2', '3')
    GROUP BY 1, 2
)
SELECT borough, incident_month, n AS urgent_responses, in_time, share,
    (share + k / 2 - reach) / (1 + k) AS share_low, (share + k / 2 + reach) / (1 + k) AS share_high,
    CASE WHEN share_low >= 0.9 THEN 'met' WHEN share_high < 0.9 THEN 'missed' ELSE 'unclear' END
        AS verdict
FROM months
