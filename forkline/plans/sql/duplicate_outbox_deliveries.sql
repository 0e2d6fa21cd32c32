WITH g AS (
  SELECT event_value, count(*) AS deliveries, min(id) AS first_id, list_sort(list(id)) AS ids
  FROM outbox WHERE event_type = 'bonus_transaction' GROUP BY event_value HAVING count(*) >= 2
)
SELECT first_id, CASE WHEN json_valid(event_value) AND json_type(event_value) = 'OBJECT' THEN event_value ->> 'order_id' END AS order_id,
       deliveries, ids
FROM g
