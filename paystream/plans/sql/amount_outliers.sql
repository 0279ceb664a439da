SELECT s.transaction_id, s.card_id, s.amount, m.card_median, s.amount / m.card_median AS ratio
FROM silver s JOIN (SELECT card_id, quantile_disc(amount, 0.5) AS card_median FROM silver GROUP BY card_id HAVING count(*) >= 5) m
  ON s.card_id = m.card_id
WHERE s.amount > 10 * m.card_median
