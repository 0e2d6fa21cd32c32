WITH o AS (SELECT * FROM order_docs QUALIFY row_number() OVER (PARTITION BY _id ORDER BY update_ts DESC) = 1)
SELECT CAST(date AS DATE) AS order_date, count(DISTINCT "user".id) AS active_users
FROM o WHERE "user".id IS NOT NULL GROUP BY 1
