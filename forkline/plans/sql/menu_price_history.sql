WITH v AS (
  SELECT _id, update_ts, any_value(menu) AS menu FROM restaurant_docs GROUP BY _id, update_ts
), items AS (
  SELECT _id AS restaurant_id, update_ts AS active_from, unnest(menu) AS item, generate_subscripts(menu, 1) AS pos FROM v
), p AS (
  SELECT restaurant_id, item._id AS product_id, arg_min(item, pos).price AS product_price, active_from
  FROM items WHERE item._id IS NOT NULL GROUP BY restaurant_id, item._id, active_from
), h AS (
  SELECT *, lag(product_price) OVER (PARTITION BY product_id ORDER BY active_from) AS old_price,
         row_number() OVER (PARTITION BY product_id ORDER BY active_from) AS n FROM p
)
SELECT product_id, restaurant_id, active_from, old_price, product_price AS new_price
FROM h WHERE n > 1 AND old_price IS DISTINCT FROM product_price
