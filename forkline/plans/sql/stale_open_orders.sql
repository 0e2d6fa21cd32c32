WITH o AS (SELECT * FROM order_docs QUALIFY row_number() OVER (PARTITION BY _id ORDER BY update_ts DESC) = 1)
SELECT _id AS order_key, date AS order_ts, restaurant.id AS restaurant_id
FROM o WHERE final_status = 'OPEN' AND date < (SELECT max(update_ts) FROM order_docs) - INTERVAL 24 HOURS
