SELECT id, event_ts, event_value ->> 'order_id' AS order_id
FROM outbox
WHERE event_type = 'bonus_transaction' AND json_valid(event_value) AND json_type(event_value) = 'OBJECT'
  AND (event_value ->> 'order_id' IS NULL OR event_value ->> 'order_id' NOT IN (SELECT _id FROM order_docs))
