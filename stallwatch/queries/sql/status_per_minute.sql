SELECT date_trunc('minute', processed_at) AS minute_start, status, count(*) AS scored FROM risk_events GROUP BY ALL
