SELECT "partition", "offset", "timestamp", (epoch_us(prior_max) - epoch_us("timestamp")) / 1e6 AS lag_seconds FROM (
    SELECT *, max("timestamp") OVER (PARTITION BY "partition" ORDER BY "offset" ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_max
    FROM (SELECT DISTINCT "partition", "offset", "timestamp" FROM payment_messages))
WHERE epoch_us(prior_max) - epoch_us("timestamp") > 600000000
