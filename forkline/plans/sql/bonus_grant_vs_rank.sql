WITH ev AS (
  SELECT id, event_ts, event_type, event_value, (event_value ->> 'user_id')::BIGINT AS user_id,
         CASE WHEN json_type(event_value -> 'product_payments') = 'ARRAY'
              THEN json_extract(event_value, '$.product_payments[*]') END AS pp
  FROM outbox WHERE json_valid(event_value) AND json_type(event_value) = 'OBJECT'
), l AS (
  SELECT id, event_ts, user_id, unnest(pp) AS line, generate_subscripts(pp, 1)::INTEGER AS line_no FROM ev WHERE event_type = 'bonus_transaction'
), f AS (
  SELECT id AS event_id, line_no, event_ts, user_id, (line ->> 'product_cost')::DECIMAL(19,5) AS cost,
         (line ->> 'bonus_payment')::DECIMAL(19,5) AS paid, (line ->> 'bonus_grant')::DECIMAL(19,5) AS bonus_grant FROM l
), k AS (
  SELECT user_id, event_ts, arg_max((event_value ->> 'rank_id')::BIGINT, id) AS rank_id FROM ev
  WHERE event_type = 'user_rank' AND event_value ->> 'rank_id' IS NOT NULL GROUP BY ALL
), x AS (
  SELECT f.*, k.rank_id, r.bonus_percent,
         round((cost - paid)::DECIMAL(18,5) * bonus_percent::DECIMAL(12,5) * 0.01::DECIMAL(2,2), 2)::DECIMAL(38,2) AS expected_grant
  FROM f ASOF LEFT JOIN k ON f.user_id = k.user_id AND f.event_ts >= k.event_ts LEFT JOIN loyalty_ranks r ON r.id = k.rank_id
)
SELECT event_id, line_no, user_id, rank_id, bonus_percent, bonus_grant, expected_grant,
       (bonus_grant - expected_grant)::DECIMAL(38,5) AS difference FROM x
