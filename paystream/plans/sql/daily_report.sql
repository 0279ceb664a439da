SELECT * FROM closed_daily_summary ORDER BY day_start, country NULLS FIRST, channel NULLS FIRST LIMIT 50
