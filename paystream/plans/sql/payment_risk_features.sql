, timed AS (SELECT *, epoch_us(kafka_timestamp) AS us FROM silver)
SELECT transaction_id,
       count(*) OVER five_minutes AS payments_5m,
       count(*) OVER card_day AS payments_24h,
       count(*) FILTER (status = 'DECLINED') OVER card_day AS declines_24h,
       count(DISTINCT merchant_id) OVER card_day AS merchants_24h,
       coalesce(sum(amount) OVER card_day, 0) AS amount_24h,
       (us - max(us) OVER (PARTITION BY card_id ORDER BY us RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)) / 1000000.0::DOUBLE AS seconds_since_last,
       us > min(us) OVER (PARTITION BY card_id, merchant_id) AS known_merchant,
       count(*) OVER merchant_hour AS merchant_payments_1h,
       count(*) FILTER (status = 'DECLINED') OVER merchant_hour AS merchant_declines_1h
FROM timed
WINDOW five_minutes AS (PARTITION BY card_id ORDER BY us RANGE BETWEEN 300000000 PRECEDING AND 1 PRECEDING),
       card_day AS (PARTITION BY card_id ORDER BY us RANGE BETWEEN 86400000000 PRECEDING AND 1 PRECEDING),
       merchant_hour AS (PARTITION BY merchant_id ORDER BY us RANGE BETWEEN 3600000000 PRECEDING AND 1 PRECEDING)
