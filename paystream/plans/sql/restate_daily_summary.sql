, closed AS (
    SELECT max(kafka_timestamp) - INTERVAL 10 MINUTE AS w FROM settled_transactions
), published AS (
    SELECT to_timestamp(floor(epoch(kafka_timestamp) / 86400) * 86400) AS day_start, country, channel, count(*) AS n, sum(amount) AS total,
           avg(CASE WHEN status = 'APPROVED' THEN 1.0 ELSE 0.0 END)::DOUBLE AS rate
    FROM settled_transactions GROUP BY ALL
)
SELECT d.day_start, d.country, d.channel, CAST(coalesce(p.n, 0) AS BIGINT) AS published_count, d.transaction_count AS restated_count,
       p.total AS published_amount, d.total_amount AS restated_amount, p.rate AS published_rate, d.approval_rate AS restated_rate
FROM daily_summary d LEFT JOIN published p
  ON d.day_start = p.day_start AND d.country IS NOT DISTINCT FROM p.country AND d.channel IS NOT DISTINCT FROM p.channel
WHERE d.day_end <= (SELECT w FROM closed) AND d.transaction_count <> coalesce(p.n, 0)
