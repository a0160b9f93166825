SELECT seller_id, (row_number() OVER (ORDER BY count(*) DESC, seller_id))::INTEGER AS seller_rank,
    count(*) AS velocity_alerts, max(processed_at) AS last_alert
FROM risk_events
WHERE list_contains(flags, 'seller_velocity')
GROUP BY seller_id
QUALIFY seller_rank <= 15
