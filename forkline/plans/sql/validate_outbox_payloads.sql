WITH e0 AS (
  SELECT id, event_type, event_value, coalesce(json_valid(event_value) AND try(json_type(event_value)) = 'OBJECT', false) AS ok FROM outbox
), e AS (
  SELECT id, event_type, ok,
         CASE WHEN ok THEN try(event_value ->> 'order_id') END AS order_id,
         CASE WHEN ok THEN CASE WHEN json_type(try(event_value -> 'product_payments')) = 'ARRAY'
              THEN try(json_extract(event_value, '$.product_payments[*]')) END END AS pp
  FROM e0
), p AS (
  SELECT id, event_type, 'invalid_json' AS problem FROM e WHERE NOT ok
  UNION ALL
  SELECT id, event_type, 'missing_order_id' FROM e
  WHERE ok AND event_type = 'bonus_transaction' AND coalesce(order_id, '') = ''
  UNION ALL
  SELECT id, event_type, 'no_payment_lines' FROM e
  WHERE ok AND event_type = 'bonus_transaction' AND (pp IS NULL OR len(pp) = 0)
  UNION ALL
  SELECT id, event_type, 'missing_amount' FROM e
  WHERE ok AND event_type = 'bonus_transaction' AND pp IS NOT NULL AND EXISTS (
    SELECT 1 FROM (SELECT unnest(pp) AS x) WHERE x ->> 'quantity' IS NULL OR x ->> 'price' IS NULL
      OR x ->> 'product_cost' IS NULL OR x ->> 'bonus_payment' IS NULL OR x ->> 'bonus_grant' IS NULL)
)
SELECT * FROM p
