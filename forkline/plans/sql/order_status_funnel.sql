WITH o AS (SELECT * FROM order_docs QUALIFY row_number() OVER (PARTITION BY _id ORDER BY update_ts DESC) = 1)
SELECT CAST(date AS DATE) AS order_date, count(*) AS orders, count(*) FILTER (final_status = 'CLOSED') AS closed,
       count(*) FILTER (final_status = 'CANCELLED') AS cancelled, count(*) FILTER (final_status = 'OPEN') AS open
FROM o GROUP BY 1
