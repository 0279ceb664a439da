SELECT * FROM velocity_alerts
