SELECT * FROM daily_summary
