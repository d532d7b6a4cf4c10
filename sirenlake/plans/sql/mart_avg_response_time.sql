SELECT borough, round(avg(COLUMNS('(.*_response_seconds)_qy')) * 100) / 100 AS 'avg_\1'
FROM staged
WHERE COLUMNS('_indc$') = 'Y'
GROUP BY ALL
