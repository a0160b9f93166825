SELECT request_id,
    CASE WHEN records IS NULL AND token IS DISTINCT FROM 'demo-token' THEN 'forbidden'
        WHEN request_id IN (SELECT request_id FROM cloud_values WHERE failed) THEN 'failed' ELSE 'ok' END AS outcome,
    (SELECT count(*) FROM cloud_changes c WHERE c.request_id = d.request_id) AS record_count,
    (SELECT count(*) FROM cloud_price_alerts a WHERE a.request_id = d.request_id) AS flagged_count
FROM cloud_deliveries d
