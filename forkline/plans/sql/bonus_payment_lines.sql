WITH ev AS (
  SELECT id, event_ts, event_value,
         CASE WHEN json_type(event_value -> 'product_payments') = 'ARRAY'
              THEN json_extract(event_value, '$.product_payments[*]') END AS pp
  FROM outbox
  WHERE event_type = 'bonus_transaction' AND json_valid(event_value) AND json_type(event_value) = 'OBJECT'
), l AS (
  SELECT id, event_ts, event_value, unnest(pp) AS line, generate_subscripts(pp, 1) AS line_no FROM ev
)
SELECT id AS event_id, line_no::INTEGER AS line_no, event_ts, (event_value ->> 'user_id')::BIGINT AS user_id,
       event_value ->> 'order_id' AS order_id, line ->> 'product_id' AS product_id, line ->> 'product_name' AS product_name,
       (line ->> 'quantity')::DECIMAL(19,5) AS quantity, (line ->> 'price')::DECIMAL(19,5) AS price,
       (line ->> 'product_cost')::DECIMAL(19,5) AS product_cost, (line ->> 'bonus_payment')::DECIMAL(19,5) AS bonus_payment,
       (line ->> 'bonus_grant')::DECIMAL(19,5) AS bonus_grant
FROM l
