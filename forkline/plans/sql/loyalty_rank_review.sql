WITH ev AS (
  SELECT id, event_ts, event_type, event_value, (event_value ->> 'user_id')::BIGINT AS user_id,
         CASE WHEN json_type(event_value -> 'product_payments') = 'ARRAY'
              THEN json_extract(event_value, '$.product_payments[*]') END AS pp
  FROM outbox WHERE json_valid(event_value) AND json_type(event_value) = 'OBJECT'
), k AS (
  SELECT user_id, (event_value ->> 'rank_id')::BIGINT AS rank_id FROM ev
  WHERE event_type = 'user_rank' AND user_id IS NOT NULL AND event_value ->> 'rank_id' IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY event_ts DESC, id DESC) = 1
), o AS (
  SELECT * FROM order_docs QUALIFY row_number() OVER (PARTITION BY _id ORDER BY update_ts DESC) = 1
), p AS (
  SELECT "user".id AS order_user_id, sum(payment) AS paid FROM o WHERE final_status = 'CLOSED' GROUP BY 1
), t AS (
  SELECT b.id AS account_id, coalesce(p.paid, 0)::DECIMAL(38,5) AS total_payment, k.rank_id AS current_rank_id
  FROM bonus_users b LEFT JOIN p USING (order_user_id) LEFT JOIN k ON k.user_id = b.id
), e AS (
  SELECT account_id, total_payment, current_rank_id, r.id AS earned_rank_id, r.min_payment_threshold AS earned
  FROM t LEFT JOIN loyalty_ranks r ON r.min_payment_threshold <= t.total_payment
  QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY r.min_payment_threshold DESC NULLS LAST, r.id DESC) = 1
)
SELECT account_id, total_payment, earned_rank_id, current_rank_id,
       CASE WHEN earned > c.min_payment_threshold THEN 'promote' WHEN earned < c.min_payment_threshold THEN 'demote'
            WHEN earned = c.min_payment_threshold THEN 'keep' END AS change
FROM e LEFT JOIN loyalty_ranks c ON c.id = e.current_rank_id
