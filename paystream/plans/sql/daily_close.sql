SELECT b.bronze_rows, b.distinct_ids, b.bronze_rows - b.distinct_ids AS duplicates, q.quarantined,
    b.distinct_ids - q.quarantined AS expected_silver, a.actual_silver,
    (b.distinct_ids - q.quarantined) = a.actual_silver AS passed
FROM (SELECT CAST(count(*) AS BIGINT) AS bronze_rows,
             CAST(count(DISTINCT transaction_id) + max(CASE WHEN transaction_id IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS distinct_ids
      FROM bronze) b,
     (SELECT CAST(count(*) AS BIGINT) AS quarantined FROM quarantine) q,
     (SELECT CAST(count(*) AS BIGINT) AS actual_silver FROM silver s
      WHERE EXISTS (SELECT 1 FROM bronze x WHERE x.kafka_partition = s.kafka_partition AND x.kafka_offset = s.kafka_offset)) a
