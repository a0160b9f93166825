SELECT * FROM mart_trust_metrics
