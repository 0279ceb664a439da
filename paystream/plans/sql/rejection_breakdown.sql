SELECT rejection_reason, CAST(count(*) AS BIGINT) AS "count" FROM quarantine GROUP BY rejection_reason
