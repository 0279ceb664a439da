SELECT CAST(count(*) AS BIGINT) AS row_count, CAST(count(DISTINCT card_id) AS BIGINT) AS distinct_cards FROM silver
