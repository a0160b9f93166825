SELECT *, CAST(created_at AS DATE) AS interaction_date FROM stg_interactions
