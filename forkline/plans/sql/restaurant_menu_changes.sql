WITH v AS (
  SELECT _id, update_ts, any_value(menu) AS menu FROM restaurant_docs GROUP BY _id, update_ts
), vv AS (
  SELECT _id AS restaurant_id, update_ts AS active_from, lag(update_ts) OVER (PARTITION BY _id ORDER BY update_ts) AS prev_from FROM v
), items AS (
  SELECT _id AS restaurant_id, update_ts AS active_from, unnest(menu) AS item, generate_subscripts(menu, 1) AS pos FROM v
), p AS (
  SELECT restaurant_id, item._id AS product_id, arg_min(item, pos).price AS price, active_from
  FROM items WHERE item._id IS NOT NULL GROUP BY restaurant_id, item._id, active_from
)
SELECT vv.restaurant_id, vv.active_from,
  (SELECT count(*) FROM p n WHERE n.restaurant_id = vv.restaurant_id AND n.active_from = vv.active_from
     AND NOT EXISTS (SELECT 1 FROM p o WHERE o.restaurant_id = vv.restaurant_id AND o.active_from = vv.prev_from AND o.product_id = n.product_id)) AS items_added,
  (SELECT count(*) FROM p o WHERE o.restaurant_id = vv.restaurant_id AND o.active_from = vv.prev_from
     AND NOT EXISTS (SELECT 1 FROM p n WHERE n.restaurant_id = vv.restaurant_id AND n.active_from = vv.active_from AND o.product_id = n.product_id)) AS items_removed,
  (SELECT count(*) FROM p n JOIN p o ON o.product_id = n.product_id AND o.restaurant_id = n.restaurant_id
     WHERE n.restaurant_id = vv.restaurant_id AND n.active_from = vv.active_from AND o.active_from = vv.prev_from
       AND n.price IS DISTINCT FROM o.price) AS items_repriced
FROM vv WHERE vv.prev_from IS NOT NULL
