SELECT risk_event_id, listing_id, s.risk_score, s.status, e.status AS old_status, s.status != e.status AS status_changed
FROM (SELECT *, (SELECT arg_max(flag_set, len(flag_set)) FROM flag_set_scores) AS known FROM risk_events) e
JOIN flag_set_scores s ON flag_set = list_sort(list_intersect(flags, known))
