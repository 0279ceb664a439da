SELECT event_type, CAST(count(*) AS BIGINT) AS logged, CAST(count(*) FILTER (WHERE handled) AS BIGINT) AS handled,
    CAST(count(*) - count(*) FILTER (WHERE handled) AS BIGINT) AS missed
FROM (
    SELECT f.event_type, CASE
        WHEN f.event_type = 'duplicate' THEN (SELECT count(*) FROM silver s WHERE s.transaction_id = f.transaction_id) = 1
        WHEN f.event_type = 'late' THEN coalesce((SELECT bool_or(is_late) FROM silver s WHERE s.transaction_id = f.transaction_id), false)
        WHEN f.event_type = 'corrupt' THEN EXISTS (SELECT 1 FROM quarantine q WHERE q.transaction_id = f.transaction_id)
                                   AND NOT EXISTS (SELECT 1 FROM silver s WHERE s.transaction_id = f.transaction_id)
        ELSE false END AS handled
    FROM (SELECT DISTINCT event_type, transaction_id FROM fault_log) f)
GROUP BY event_type
