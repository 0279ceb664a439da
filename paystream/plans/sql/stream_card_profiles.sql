, newest AS (
    SELECT * FROM silver
    QUALIFY row_number() OVER (PARTITION BY card_id ORDER BY kafka_timestamp DESC, transaction_id DESC) = 1
), totals AS (
    SELECT card_id, count(*) AS payments, count(*) FILTER (status = 'DECLINED') AS declines,
           coalesce(sum(amount) FILTER (status = 'APPROVED'), 0) AS approved_amount,
           min(kafka_timestamp) AS first_seen, max(kafka_timestamp) AS last_seen
    FROM silver GROUP BY card_id
)
SELECT t.*, n.transaction_id AS last_transaction_id, n.merchant_id AS last_merchant_id, n.country AS last_country, n.status AS last_status
FROM totals t JOIN newest n USING (card_id)
