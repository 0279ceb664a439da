SELECT CAST(count(*) FILTER (WHERE is_late) AS BIGINT) AS late_rows FROM silver
