, alarms AS (
    SELECT card_id, min(window_start) AS alarm FROM velocity_alerts GROUP BY card_id
), overall AS (
    SELECT (SELECT count(*) FROM alarms) / count(DISTINCT card_id) AS share FROM silver
)
SELECT merchant_id, CAST(count(DISTINCT card_id) FILTER (kafka_timestamp < alarm) AS BIGINT) AS exposed_cards,
       CAST(count(DISTINCT card_id) AS BIGINT) AS cards, exposed_cards / cards AS share, exposed_cards / cards / (SELECT share FROM overall) AS lift
FROM silver LEFT JOIN alarms USING (card_id)
GROUP BY merchant_id HAVING exposed_cards >= 2
