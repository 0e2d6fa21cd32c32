WITH o AS (SELECT * FROM order_docs QUALIFY row_number() OVER (PARTITION BY _id ORDER BY update_ts DESC) = 1),
u AS (SELECT restaurant.id AS restaurant_id, "user".id AS user_id, count(*) AS n FROM o
      WHERE final_status = 'CLOSED' AND restaurant.id IS NOT NULL AND "user".id IS NOT NULL GROUP BY 1, 2)
SELECT restaurant_id, count(*) AS customers, count(*) FILTER (n >= 2) AS repeat_customers FROM u GROUP BY 1
