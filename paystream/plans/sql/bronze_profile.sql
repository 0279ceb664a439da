SELECT
    CAST(count(*) AS BIGINT) AS total_rows,
    CAST(count(DISTINCT transaction_id) AS BIGINT) AS distinct_ids,
    (SELECT CAST(count(*) AS BIGINT) FROM (SELECT transaction_id FROM bronze GROUP BY transaction_id HAVING count(*) > 1)) AS duplicated_ids,
    (SELECT CAST(sum(n - 1) AS BIGINT) FROM (SELECT count(*) AS n FROM bronze GROUP BY transaction_id HAVING count(*) > 1)) AS extra_copies,
    CAST(count(*) FILTER (WHERE card_id IS NULL) AS BIGINT) AS missing_card,
    CAST(count(*) FILTER (WHERE amount < 0) AS BIGINT) AS negative_amount,
    CAST(count(*) FILTER (WHERE currency IS NOT NULL AND currency <> 'INR') AS BIGINT) AS unknown_currency,
    CAST(count(*) FILTER (WHERE transaction_id IS NULL) AS BIGINT) AS unparsed
FROM bronze
