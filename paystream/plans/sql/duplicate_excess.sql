SELECT CAST(count(*) AS BIGINT) AS duplicated_ids, CAST(sum(n - 1) AS BIGINT) AS extra FROM (SELECT count(*) AS n FROM bronze GROUP BY transaction_id HAVING count(*) > 1)
