WITH o AS (SELECT * FROM order_docs QUALIFY row_number() OVER (PARTITION BY _id ORDER BY update_ts DESC) = 1)
SELECT CAST(date AS DATE) AS order_date, final_status AS status, count(*) AS orders FROM o GROUP BY 1, 2
