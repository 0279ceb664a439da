SELECT CAST(count(*) AS BIGINT) AS total,
    CAST(count(*) FILTER (WHERE rejection_reason IS NOT NULL) AS BIGINT) AS quarantined,
    CAST(count(*) FILTER (WHERE rejection_reason IS NULL) AS BIGINT) AS valid,
    CAST(count(DISTINCT transaction_id) FILTER (WHERE rejection_reason IS NULL) AS BIGINT) AS deduped,
    CAST(count(*) FILTER (WHERE rejection_reason IS NULL) - count(DISTINCT transaction_id) FILTER (WHERE rejection_reason IS NULL) AS BIGINT) AS duplicates_removed
FROM classified
