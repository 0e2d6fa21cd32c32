WITH o AS (SELECT * FROM order_docs QUALIFY row_number() OVER (PARTITION BY _id ORDER BY update_ts DESC) = 1)
SELECT "user".id AS user_id, count(*) AS orders, min(date) AS first_order_ts, max(date) AS last_order_ts,
       sum(cost)::DECIMAL(38,5) AS total_cost
FROM o WHERE final_status = 'CLOSED' AND "user".id IS NOT NULL GROUP BY 1
