SELECT * FROM closed_velocity_alerts
