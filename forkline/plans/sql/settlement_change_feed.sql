WITH ev AS (
  SELECT id, event_ts, event_value,
         CASE WHEN json_type(event_value -> 'product_payments') = 'ARRAY'
              THEN json_extract(event_value, '$.product_payments[*]') END AS pp
  FROM outbox
  WHERE event_type = 'bonus_transaction' AND json_valid(event_value) AND json_type(event_value) = 'OBJECT'
), l AS (
  SELECT event_ts, event_value ->> 'order_id' AS order_key, unnest(pp) AS line FROM ev
), f AS (
  SELECT order_key, event_ts, (line ->> 'quantity')::DECIMAL(19,5) AS cnt, (line ->> 'product_cost')::DECIMAL(19,5) AS total_sum,
         (line ->> 'bonus_payment')::DECIMAL(19,5) AS bonus_payment, (line ->> 'bonus_grant')::DECIMAL(19,5) AS bonus_grant
  FROM l
), span AS (
  SELECT event_ts AS t FROM outbox UNION ALL SELECT update_ts FROM order_docs UNION ALL SELECT update_ts FROM restaurant_docs
), months AS (
  SELECT m::DATE AS month, m + INTERVAL 1 MONTH AS month_end
  FROM (SELECT unnest(generate_series(date_trunc('month', min(t)), date_trunc('month', max(t)), INTERVAL 1 MONTH)) AS m FROM span)
), v AS (SELECT _id, update_ts, any_value(name) AS name FROM restaurant_docs GROUP BY _id, update_ts),
r AS (
  SELECT month, _id AS restaurant_id, name AS restaurant_name, update_ts AS active_from,
         coalesce(lead(update_ts) OVER (PARTITION BY month, _id ORDER BY update_ts), TIMESTAMP '2099-12-31 00:00:00') AS active_to
  FROM months JOIN v ON update_ts < month_end
), o AS (
  SELECT month, order_docs.* FROM months JOIN order_docs ON update_ts < month_end
  QUALIFY row_number() OVER (PARTITION BY month, _id ORDER BY update_ts DESC) = 1
), d AS (
  SELECT o.month, o._id AS order_key, o.date, r.restaurant_id, r.restaurant_name, r.active_from
  FROM o JOIN r ON r.month = o.month AND r.restaurant_id = o.restaurant.id AND r.active_from <= o.date AND o.date < r.active_to
  WHERE o.final_status = 'CLOSED'
), x AS (
  SELECT d.month, d.restaurant_id, d.active_from, d.restaurant_name, CAST(d.date AS DATE) AS settlement_date, f.*,
         round(f.total_sum * 0.25::DECIMAL(3,2), 2) AS fee
  FROM d JOIN months USING (month) JOIN f ON f.order_key = d.order_key AND f.event_ts < month_end
), p AS (
  SELECT month, restaurant_id, active_from AS restaurant_active_from, restaurant_name, settlement_date,
         sum(cnt)::DECIMAL(38,5) AS orders_count, sum(total_sum)::DECIMAL(38,5) AS orders_total_sum,
         sum(bonus_payment)::DECIMAL(38,5) AS orders_bonus_payment_sum, sum(bonus_grant)::DECIMAL(38,5) AS orders_bonus_granted_sum,
         sum(fee)::DECIMAL(38,5) AS order_processing_fee, sum(total_sum - fee - bonus_payment)::DECIMAL(38,5) AS restaurant_reward_sum
  FROM x GROUP BY ALL
), q AS (SELECT * REPLACE ((month + INTERVAL 1 MONTH)::DATE AS month) FROM p WHERE month < (SELECT max(month) FROM months))
SELECT month, CASE WHEN q.restaurant_id IS NULL THEN 'insert' WHEN p.restaurant_id IS NULL THEN 'delete' ELSE 'update' END AS change,
       restaurant_id, restaurant_active_from, p.restaurant_name, settlement_date, p.orders_count, p.orders_total_sum,
       p.orders_bonus_payment_sum, p.orders_bonus_granted_sum, p.order_processing_fee, p.restaurant_reward_sum
FROM p FULL JOIN q USING (month, restaurant_id, restaurant_active_from, settlement_date)
WHERE p.restaurant_id IS NULL OR q.restaurant_id IS NULL
   OR (p.orders_count, p.orders_total_sum, p.orders_bonus_payment_sum, p.orders_bonus_granted_sum, p.order_processing_fee, p.restaurant_reward_sum)
      IS DISTINCT FROM
      (q.orders_count, q.orders_total_sum, q.orders_bonus_payment_sum, q.orders_bonus_granted_sum, q.order_processing_fee, q.restaurant_reward_sum)
