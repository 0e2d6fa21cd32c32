WITH o AS (SELECT * FROM order_docs QUALIFY row_number() OVER (PARTITION BY _id ORDER BY update_ts DESC) = 1)
SELECT _id AS order_key, CAST(date AS DATE) AS order_date, CAST(update_ts AS DATE) AS change_date,
       (CAST(update_ts AS DATE) - CAST(date AS DATE))::INTEGER AS days_late
FROM o WHERE final_status = 'CLOSED' AND CAST(date AS DATE) <> CAST(update_ts AS DATE)
