SELECT * FROM health_checks
