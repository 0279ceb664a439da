SELECT * FROM closed_daily_summary
