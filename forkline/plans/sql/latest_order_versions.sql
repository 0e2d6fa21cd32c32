SELECT _id, update_ts, date, final_status, restaurant.id AS restaurant_id, "user".id AS user_id,
       coalesce(len(order_items), 0)::INTEGER AS item_count, cost
FROM order_docs QUALIFY row_number() OVER (PARTITION BY _id ORDER BY update_ts DESC) = 1
