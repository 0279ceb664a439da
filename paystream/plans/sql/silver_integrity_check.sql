SELECT "check", CAST(violations AS BIGINT) AS violations, violations = 0 AS passed FROM (
    SELECT 'unique_ids' AS "check", count(*) - count(DISTINCT transaction_id) AS violations FROM settled_transactions
    UNION ALL SELECT 'null_keys', count(*) FILTER (WHERE transaction_id IS NULL OR card_id IS NULL OR merchant_id IS NULL OR amount IS NULL) FROM settled_transactions
    UNION ALL SELECT 'non_positive_amount', count(*) FILTER (WHERE amount <= 0) FROM settled_transactions
    UNION ALL SELECT 'bad_currency', count(*) FILTER (WHERE currency IS NOT NULL AND currency <> 'INR') FROM settled_transactions
    UNION ALL SELECT 'reason_set', count(*) FILTER (WHERE rejection_reason IS NOT NULL) FROM settled_transactions)
