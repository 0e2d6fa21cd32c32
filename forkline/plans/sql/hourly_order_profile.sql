WITH o AS (SELECT * FROM order_docs QUALIFY row_number() OVER (PARTITION BY _id ORDER BY update_ts DESC) = 1)
SELECT restaurant.id AS restaurant_id, hour(date)::INTEGER AS hour, count(*) AS orders,
       count(*) FILTER (final_status = 'CANCELLED') AS cancelled
FROM o WHERE restaurant.id IS NOT NULL GROUP BY 1, 2
