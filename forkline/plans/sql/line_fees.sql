WITH ev AS (
  SELECT id, event_value,
         CASE WHEN json_type(event_value -> 'product_payments') = 'ARRAY'
              THEN json_extract(event_value, '$.product_payments[*]') END AS pp
  FROM outbox
  WHERE event_type = 'bonus_transaction' AND json_valid(event_value) AND json_type(event_value) = 'OBJECT'
), l AS (
  SELECT id, unnest(pp) AS line, generate_subscripts(pp, 1) AS line_no FROM ev
), t AS (
  SELECT id AS event_id, line_no::INTEGER AS line_no, (line ->> 'product_cost')::DECIMAL(19,5) AS total_sum,
         (line ->> 'bonus_payment')::DECIMAL(19,5) AS bonus_payment FROM l
)
SELECT event_id, line_no, total_sum, round(total_sum * 0.25::DECIMAL(3,2), 2)::DECIMAL(21,2) AS fee,
       (total_sum - round(total_sum * 0.25::DECIMAL(3,2), 2) - bonus_payment)::DECIMAL(22,5) AS reward
FROM t
