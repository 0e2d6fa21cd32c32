WITH o AS (SELECT * FROM order_docs QUALIFY row_number() OVER (PARTITION BY _id ORDER BY update_ts DESC) = 1)
SELECT _id AS order_key, date AS order_ts, "user".id AS user_id FROM o
WHERE final_status = 'CLOSED' AND _id NOT IN (
  SELECT event_value ->> 'order_id' FROM outbox
  WHERE event_type = 'bonus_transaction' AND json_valid(event_value) AND json_type(event_value) = 'OBJECT'
    AND event_value ->> 'order_id' IS NOT NULL)
