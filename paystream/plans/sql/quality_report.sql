SELECT "check", expected, actual, expected = actual AS passed FROM (VALUES
    ('bronze_split', (SELECT CAST(count(*) AS BIGINT) FROM bronze), (SELECT CAST(count(*) AS BIGINT) FROM classified)),
    ('silver_ids', (SELECT CAST(count(DISTINCT transaction_id) AS BIGINT) FROM (SELECT transaction_id FROM settled_transactions UNION ALL SELECT transaction_id FROM classified WHERE rejection_reason IS NULL)),
                   (SELECT CAST(count(*) AS BIGINT) FROM silver)),
    ('merchant_metrics_total', (SELECT CAST(count(*) AS BIGINT) FROM silver WHERE to_timestamp(floor(epoch(kafka_timestamp) / 300) * 300 + 300) <= (SELECT w FROM watermark)),
                   (SELECT CAST(coalesce(sum(transaction_count), 0) AS BIGINT) FROM closed_merchant_metrics)),
    ('daily_summary_total', (SELECT CAST(count(*) AS BIGINT) FROM silver WHERE to_timestamp(floor(epoch(kafka_timestamp) / 86400) * 86400 + 86400) <= (SELECT w FROM watermark)),
                   (SELECT CAST(coalesce(sum(transaction_count), 0) AS BIGINT) FROM closed_daily_summary))) AS t("check", expected, actual)
