WITH ev AS (
  SELECT id, event_ts, event_value,
         CASE WHEN json_type(event_value -> 'product_payments') = 'ARRAY'
              THEN json_extract(event_value, '$.product_payments[*]') END AS pp
  FROM outbox
  WHERE event_type = 'bonus_transaction' AND json_valid(event_value) AND json_type(event_value) = 'OBJECT'
), l AS (
  SELECT id, event_ts, event_value ->> 'order_id' AS order_key, unnest(pp) AS line FROM ev
), f AS (
  SELECT order_key, (line ->> 'quantity')::DECIMAL(19,5) AS cnt, (line ->> 'product_cost')::DECIMAL(19,5) AS total_sum,
         (line ->> 'bonus_payment')::DECIMAL(19,5) AS bonus_payment, (line ->> 'bonus_grant')::DECIMAL(19,5) AS bonus_grant
  FROM l
), v AS (SELECT _id, update_ts, any_value(name) AS name FROM restaurant_docs GROUP BY _id, update_ts),
r AS (
  SELECT _id AS restaurant_id, name AS restaurant_name, update_ts AS active_from,
         coalesce(lead(update_ts) OVER (PARTITION BY _id ORDER BY update_ts), TIMESTAMP '2099-12-31 00:00:00') AS active_to
  FROM v
), o AS (
  SELECT * FROM order_docs QUALIFY row_number() OVER (PARTITION BY _id ORDER BY update_ts DESC) = 1
), d AS (
  SELECT o._id AS order_key, o.final_status, o.date, r.restaurant_id, r.restaurant_name, r.active_from
  FROM o JOIN r ON r.restaurant_id = o.restaurant.id AND r.active_from <= o.date AND o.date < r.active_to
), x AS (
  SELECT d.restaurant_id, d.active_from, d.restaurant_name, CAST(d.date AS DATE) AS settlement_date, f.*,
         round(f.total_sum * 0.25::DECIMAL(3,2), 2) AS fee
  FROM f JOIN d ON d.order_key = f.order_key WHERE d.final_status = 'CLOSED'
)
SELECT restaurant_id, active_from AS restaurant_active_from, restaurant_name, settlement_date,
       sum(cnt)::DECIMAL(38,5) AS orders_count, sum(total_sum)::DECIMAL(38,5) AS orders_total_sum,
       sum(bonus_payment)::DECIMAL(38,5) AS orders_bonus_payment_sum, sum(bonus_grant)::DECIMAL(38,5) AS orders_bonus_granted_sum,
       sum(fee)::DECIMAL(38,5) AS order_processing_fee, sum(total_sum - fee - bonus_payment)::DECIMAL(38,5) AS restaurant_reward_sum
FROM x GROUP BY restaurant_id, active_from, restaurant_name, settlement_date
