WITH o AS (
  SELECT * FROM order_docs QUALIFY row_number() OVER (PARTITION BY _id ORDER BY update_ts DESC) = 1
), v AS (SELECT DISTINCT _id, update_ts FROM restaurant_docs),
r AS (
  SELECT _id AS restaurant_id, update_ts AS active_from,
         coalesce(lead(update_ts) OVER (PARTITION BY _id ORDER BY update_ts), TIMESTAMP '2099-12-31 00:00:00') AS active_to
  FROM v
)
SELECT o._id AS order_key, o.date AS order_ts, o.restaurant.id AS restaurant_id,
       CASE WHEN o.restaurant.id IS NULL THEN 'no_restaurant'
            WHEN NOT EXISTS (SELECT 1 FROM v WHERE v._id = o.restaurant.id) THEN 'unknown_restaurant'
            ELSE 'no_version_at_date' END AS reason
FROM o
WHERE NOT EXISTS (SELECT 1 FROM r WHERE r.restaurant_id = o.restaurant.id AND r.active_from <= o.date AND o.date < r.active_to)
