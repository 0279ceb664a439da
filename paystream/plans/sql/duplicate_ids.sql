SELECT transaction_id, CAST(count(*) AS BIGINT) AS "count" FROM bronze GROUP BY transaction_id HAVING count(*) > 1
