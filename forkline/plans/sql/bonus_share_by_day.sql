WITH ev AS (
  SELECT id, event_ts, event_value,
         CASE WHEN json_type(event_value -> 'product_payments') = 'ARRAY'
              THEN json_extract(event_value, '$.product_payments[*]') END AS pp
  FROM outbox
  WHERE event_type = 'bonus_transaction' AND json_valid(event_value) AND json_type(event_value) = 'OBJECT'
), l AS (
  SELECT id, event_ts, event_value, unnest(pp) AS line, generate_subscripts(pp, 1) AS line_no FROM ev
), v AS (
  SELECT _id, update_ts, any_value(name) AS name, any_value(menu) AS menu FROM restaurant_docs GROUP BY _id, update_ts
), r AS (
  SELECT _id AS restaurant_id, name AS restaurant_name, update_ts AS active_from, menu,
         coalesce(lead(update_ts) OVER (PARTITION BY _id ORDER BY update_ts), TIMESTAMP '2099-12-31 00:00:00') AS active_to
  FROM v
), items AS (
  SELECT restaurant_id, active_from, active_to, unnest(menu) AS item, generate_subscripts(menu, 1) AS pos FROM r
), p AS (
  SELECT restaurant_id, item._id AS product_id, arg_min(item, pos).price AS product_price,
         arg_min(item, pos).category AS category, active_from, active_to
  FROM items WHERE item._id IS NOT NULL GROUP BY restaurant_id, item._id, active_from, active_to
), f AS (
  SELECT l.id AS event_id, l.line_no, l.event_value ->> 'order_id' AS order_key, l.line ->> 'product_id' AS product_id,
         p.active_from AS product_active_from, (l.line ->> 'quantity')::DECIMAL(19,5) AS cnt,
         (l.line ->> 'price')::DECIMAL(19,5) AS price, (l.line ->> 'product_cost')::DECIMAL(19,5) AS total_sum,
         (l.line ->> 'bonus_payment')::DECIMAL(19,5) AS bonus_payment, (l.line ->> 'bonus_grant')::DECIMAL(19,5) AS bonus_grant,
         l.event_ts
  FROM l LEFT JOIN p ON p.product_id = (l.line ->> 'product_id') AND p.active_from <= l.event_ts AND l.event_ts < p.active_to
), o AS (
  SELECT * FROM order_docs QUALIFY row_number() OVER (PARTITION BY _id ORDER BY update_ts DESC) = 1
), d AS (
  SELECT o._id AS order_key, o.final_status, o.date, r.restaurant_id, r.restaurant_name, r.active_from
  FROM o JOIN r ON r.restaurant_id = o.restaurant.id AND r.active_from <= o.date AND o.date < r.active_to
), x AS (
  SELECT d.restaurant_id, d.active_from AS restaurant_active_from, d.restaurant_name, d.date AS order_ts,
         CAST(d.date AS DATE) AS settlement_date, f.*, round(f.total_sum * 0.25::DECIMAL(3,2), 2) AS fee
  FROM f JOIN d ON d.order_key = f.order_key WHERE d.final_status = 'CLOSED'
), rep AS (
  SELECT restaurant_id, restaurant_active_from, restaurant_name, settlement_date,
         sum(cnt)::DECIMAL(38,5) AS orders_count, sum(total_sum)::DECIMAL(38,5) AS orders_total_sum,
         sum(bonus_payment)::DECIMAL(38,5) AS orders_bonus_payment_sum, sum(bonus_grant)::DECIMAL(38,5) AS orders_bonus_granted_sum,
         sum(fee)::DECIMAL(38,5) AS order_processing_fee, sum(total_sum - fee - bonus_payment)::DECIMAL(38,5) AS restaurant_reward_sum
  FROM x GROUP BY ALL
)
SELECT settlement_date, sum(orders_total_sum)::DECIMAL(38,5) AS total,
       sum(orders_bonus_payment_sum)::DECIMAL(38,5) AS bonus_paid,
       CASE WHEN sum(orders_total_sum) = 0 OR sum(orders_total_sum) IS NULL THEN NULL
            ELSE sum(orders_bonus_payment_sum)::DOUBLE / sum(orders_total_sum)::DOUBLE END AS share
FROM rep GROUP BY 1
