SELECT CAST(event_ts AS DATE) AS event_date, event_type, count(*) AS events, min(id) AS first_id, max(id) AS last_id
FROM outbox
WHERE NOT coalesce(json_valid(event_value) AND try(json_type(event_value)) = 'OBJECT', false)
GROUP BY 1, 2
