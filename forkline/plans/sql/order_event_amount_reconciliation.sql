WITH o AS (SELECT * FROM order_docs QUALIFY row_number() OVER (PARTITION BY _id ORDER BY update_ts DESC) = 1),
ev AS (
  SELECT id, event_value ->> 'order_id' AS order_id,
         CASE WHEN json_type(event_value -> 'product_payments') = 'ARRAY'
              THEN json_extract(event_value, '$.product_payments[*]') END AS pp
  FROM outbox WHERE event_type = 'bonus_transaction' AND json_valid(event_value) AND json_type(event_value) = 'OBJECT'
    AND event_value ->> 'order_id' IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY event_value ->> 'order_id' ORDER BY id) = 1
), c AS (
  SELECT ev.order_id, coalesce((SELECT sum((x ->> 'product_cost')::DECIMAL(19,5)) FROM (SELECT unnest(ev.pp) AS x)), 0)::DECIMAL(38,5) AS event_cost
  FROM ev
)
SELECT o._id AS order_key, o.cost AS doc_cost, c.event_cost, (c.event_cost - o.cost)::DECIMAL(38,5) AS difference
FROM o JOIN c ON c.order_id = o._id WHERE o.final_status = 'CLOSED'
