SELECT transaction_id, CAST(count(*) AS BIGINT) AS copies,
    CAST(count(DISTINCT (card_id, merchant_id, amount, currency, channel, country, status, event_time)) AS BIGINT) AS versions
FROM bronze WHERE transaction_id IS NOT NULL GROUP BY transaction_id
HAVING count(DISTINCT (card_id, merchant_id, amount, currency, channel, country, status, event_time)) >= 2
