WITH v AS (
  SELECT _id, update_ts, any_value(menu) AS menu FROM restaurant_docs GROUP BY _id, update_ts
), r AS (
  SELECT _id AS restaurant_id, update_ts AS active_from, menu,
         coalesce(lead(update_ts) OVER (PARTITION BY _id ORDER BY update_ts), TIMESTAMP '2099-12-31 00:00:00') AS active_to
  FROM v
), items AS (
  SELECT restaurant_id, active_from, active_to, unnest(menu) AS item, generate_subscripts(menu, 1) AS pos FROM r
)
SELECT restaurant_id, item._id AS product_id, arg_min(item, pos).name AS product_name,
       arg_min(item, pos).price AS product_price, active_from, active_to
FROM items WHERE item._id IS NOT NULL
GROUP BY restaurant_id, item._id, active_from, active_to
