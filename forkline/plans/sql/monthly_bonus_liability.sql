WITH ev AS (
  SELECT id, event_ts, event_type, event_value, (event_value ->> 'user_id')::BIGINT AS user_id,
         CASE WHEN json_type(event_value -> 'product_payments') = 'ARRAY'
              THEN json_extract(event_value, '$.product_payments[*]') END AS pp
  FROM outbox WHERE json_valid(event_value) AND json_type(event_value) = 'OBJECT'
), t AS (
  SELECT user_id, event_ts, 0::DECIMAL(38,5) AS g, 0::DECIMAL(38,5) AS s, 0::DECIMAL(38,5) AS a FROM ev WHERE event_type = 'bonus_transaction'
  UNION ALL
  SELECT user_id, event_ts, coalesce((line ->> 'bonus_grant')::DECIMAL(19,5), 0), coalesce((line ->> 'bonus_payment')::DECIMAL(19,5), 0), 0
  FROM (SELECT user_id, event_ts, unnest(pp) AS line FROM ev WHERE event_type = 'bonus_transaction')
  UNION ALL
  SELECT user_id, event_ts, 0, 0, coalesce((event_value ->> 'delta')::DECIMAL(19,5), 0) FROM ev WHERE event_type = 'user_balance_change'
), e AS (
  SELECT *, date_trunc('month', event_ts)::DATE AS m FROM t WHERE user_id IS NOT NULL
), months AS (
  SELECT unnest(generate_series(min(m), max(m), INTERVAL 1 MONTH))::DATE AS month FROM e
), b AS (
  SELECT month, user_id, sum(g - s + a) AS balance FROM months JOIN e ON e.m <= month GROUP BY ALL
), owed AS (
  SELECT month, sum(greatest(balance, 0)) AS liability, sum(least(balance, 0)) AS overdrawn, count(*) FILTER (balance > 0) AS accounts_owed FROM b GROUP BY 1
), in_month AS (SELECT m AS month, sum(g) AS granted, sum(s) AS spent, sum(a) AS adjustments FROM e GROUP BY 1)
SELECT month, coalesce(granted, 0)::DECIMAL(38,5) AS granted, coalesce(spent, 0)::DECIMAL(38,5) AS spent,
       coalesce(adjustments, 0)::DECIMAL(38,5) AS adjustments, liability::DECIMAL(38,5) AS liability,
       overdrawn::DECIMAL(38,5) AS overdrawn, accounts_owed
FROM owed LEFT JOIN in_month USING (month)
