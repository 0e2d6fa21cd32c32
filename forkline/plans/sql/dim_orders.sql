WITH o AS (
  SELECT * FROM order_docs QUALIFY row_number() OVER (PARTITION BY _id ORDER BY update_ts DESC) = 1
), v AS (SELECT DISTINCT _id, update_ts FROM restaurant_docs),
r AS (
  SELECT _id AS restaurant_id, update_ts AS active_from,
         coalesce(lead(update_ts) OVER (PARTITION BY _id ORDER BY update_ts), TIMESTAMP '2099-12-31 00:00:00') AS active_to
  FROM v
), u AS (SELECT DISTINCT _id FROM user_docs)
SELECT o._id AS order_key, o.final_status AS order_status, o.date AS order_ts, r.restaurant_id,
       r.active_from AS restaurant_active_from, u._id AS user_id
FROM o JOIN r ON r.restaurant_id = o.restaurant.id AND r.active_from <= o.date AND o.date < r.active_to
LEFT JOIN u ON u._id = o.user.id
