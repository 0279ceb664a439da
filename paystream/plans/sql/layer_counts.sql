SELECT * FROM (VALUES
    ('bronze', (SELECT CAST(count(*) AS BIGINT) FROM bronze)),
    ('quarantine', (SELECT CAST(count(*) AS BIGINT) FROM quarantine)),
    ('silver', (SELECT CAST(count(*) AS BIGINT) FROM silver)),
    ('merchant_metrics', (SELECT CAST(count(*) AS BIGINT) FROM closed_merchant_metrics)),
    ('velocity_alerts', (SELECT CAST(count(*) AS BIGINT) FROM closed_velocity_alerts)),
    ('daily_summary', (SELECT CAST(count(*) AS BIGINT) FROM closed_daily_summary))) AS t(layer, row_count)
