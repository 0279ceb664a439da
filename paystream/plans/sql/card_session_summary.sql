, marked AS (
    SELECT *, coalesce(kafka_timestamp - lag(kafka_timestamp) OVER w >= INTERVAL 30 MINUTE, true) AS starts
    FROM silver WINDOW w AS (PARTITION BY card_id ORDER BY kafka_timestamp)
), numbered AS (
    SELECT *, sum(starts::INT) OVER (PARTITION BY card_id ORDER BY kafka_timestamp) AS session FROM marked
)
SELECT card_id, min(kafka_timestamp) AS session_start, max(kafka_timestamp) AS session_end, CAST(count(*) AS BIGINT) AS payments,
       (epoch_us(max(kafka_timestamp)) - epoch_us(min(kafka_timestamp))) / 1000000.0::DOUBLE AS span_seconds, sum(amount) AS total_amount
FROM numbered GROUP BY card_id, session
