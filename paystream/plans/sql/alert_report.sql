SELECT * FROM closed_velocity_alerts ORDER BY window_start, card_id LIMIT 50
