WITH ev AS (
  SELECT id, event_ts, event_value,
         CASE WHEN json_type(event_value -> 'product_payments') = 'ARRAY'
              THEN json_extract(event_value, '$.product_payments[*]') END AS pp
  FROM outbox
  WHERE event_type = 'bonus_transaction' AND json_valid(event_value) AND json_type(event_value) = 'OBJECT'
), l AS (
  SELECT id, event_ts, event_value, unnest(pp) AS line, generate_subscripts(pp, 1) AS line_no FROM ev
), v AS (
  SELECT _id, update_ts, any_value(menu) AS menu FROM restaurant_docs GROUP BY _id, update_ts
), r AS (
  SELECT _id AS restaurant_id, update_ts AS active_from, menu,
         coalesce(lead(update_ts) OVER (PARTITION BY _id ORDER BY update_ts), TIMESTAMP '2099-12-31 00:00:00') AS active_to
  FROM v
), p AS (
  SELECT DISTINCT restaurant_id, item._id AS product_id, active_from, active_to
  FROM (SELECT restaurant_id, active_from, active_to, unnest(menu) AS item FROM r) WHERE item._id IS NOT NULL
)
SELECT l.id AS event_id, l.line_no::INTEGER AS line_no, l.event_value ->> 'order_id' AS order_key,
       l.line ->> 'product_id' AS product_id, p.active_from AS product_active_from,
       (l.line ->> 'quantity')::DECIMAL(19,5) AS count, (l.line ->> 'price')::DECIMAL(19,5) AS price,
       (l.line ->> 'product_cost')::DECIMAL(19,5) AS total_sum, (l.line ->> 'bonus_payment')::DECIMAL(19,5) AS bonus_payment,
       (l.line ->> 'bonus_grant')::DECIMAL(19,5) AS bonus_grant, l.event_ts
FROM l LEFT JOIN p ON p.product_id = (l.line ->> 'product_id') AND p.active_from <= l.event_ts AND l.event_ts < p.active_to
