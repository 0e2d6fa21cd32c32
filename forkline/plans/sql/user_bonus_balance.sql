WITH ev AS (
  SELECT id, event_type, event_value, (event_value ->> 'user_id')::BIGINT AS user_id,
         CASE WHEN json_type(event_value -> 'product_payments') = 'ARRAY'
              THEN json_extract(event_value, '$.product_payments[*]') END AS pp
  FROM outbox WHERE json_valid(event_value) AND json_type(event_value) = 'OBJECT'
), t AS (
  SELECT user_id, 0::DECIMAL(38,5) AS g, 0::DECIMAL(38,5) AS s, 0::DECIMAL(38,5) AS a FROM ev WHERE event_type = 'bonus_transaction'
  UNION ALL
  SELECT user_id, coalesce((line ->> 'bonus_grant')::DECIMAL(19,5), 0), coalesce((line ->> 'bonus_payment')::DECIMAL(19,5), 0), 0
  FROM (SELECT user_id, unnest(pp) AS line FROM ev WHERE event_type = 'bonus_transaction')
  UNION ALL
  SELECT user_id, 0, 0, coalesce((event_value ->> 'delta')::DECIMAL(19,5), 0) FROM ev WHERE event_type = 'user_balance_change'
)
SELECT user_id, sum(g)::DECIMAL(38,5) AS granted, sum(s)::DECIMAL(38,5) AS spent, sum(a)::DECIMAL(38,5) AS adjustments,
       (sum(g) - sum(s) + sum(a))::DECIMAL(38,5) AS balance
FROM t WHERE user_id IS NOT NULL GROUP BY 1
