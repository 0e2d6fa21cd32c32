WITH o AS (SELECT * FROM order_docs QUALIFY row_number() OVER (PARTITION BY _id ORDER BY update_ts DESC) = 1)
SELECT restaurant.id AS restaurant_id, count(*) AS finished, count(*) FILTER (final_status = 'CANCELLED') AS cancelled,
       (count(*) FILTER (final_status = 'CANCELLED'))::DOUBLE / count(*) AS rate
FROM o WHERE restaurant.id IS NOT NULL AND final_status IN ('CLOSED', 'CANCELLED') GROUP BY 1
