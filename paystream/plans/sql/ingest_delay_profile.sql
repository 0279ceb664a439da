SELECT channel, CASE WHEN d < 0 THEN '<0' WHEN d <= 10 THEN '0-10' WHEN d <= 120 THEN '11-120'
        WHEN d <= 300 THEN '121-300' WHEN d <= 900 THEN '301-900' ELSE '>900' END AS bucket, CAST(count(*) AS BIGINT) AS "rows"
FROM (SELECT channel, floor(epoch(kafka_timestamp)) - floor(epoch(
        CASE WHEN regexp_full_match(event_time, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})')
             THEN TRY_CAST(event_time AS TIMESTAMPTZ) END)) AS d FROM silver)
WHERE d IS NOT NULL GROUP BY ALL
