WITH v AS (SELECT DISTINCT _id, update_ts, date, final_status, restaurant.id AS rid, "user".id AS uid FROM order_docs),
f AS (SELECT _id, min(update_ts) AS first_ts FROM restaurant_docs GROUP BY _id),
u AS (SELECT DISTINCT _id FROM user_docs),
x AS (SELECT v.*, f.first_ts, f._id IS NOT NULL AS known_r, u._id IS NOT NULL AS known_u
      FROM v LEFT JOIN f ON f._id = v.rid LEFT JOIN u ON u._id = v.uid)
SELECT _id, update_ts, 'unknown_status' AS problem FROM x WHERE final_status NOT IN ('OPEN', 'CLOSED', 'CANCELLED') OR final_status IS NULL
UNION ALL SELECT _id, update_ts, 'missing_restaurant' FROM x WHERE rid IS NULL
UNION ALL SELECT _id, update_ts, 'unknown_restaurant' FROM x WHERE rid IS NOT NULL AND NOT known_r
UNION ALL SELECT _id, update_ts, 'before_restaurant' FROM x WHERE known_r AND date < first_ts
UNION ALL SELECT _id, update_ts, 'missing_user' FROM x WHERE uid IS NULL
UNION ALL SELECT _id, update_ts, 'unknown_user' FROM x WHERE uid IS NOT NULL AND NOT known_u
UNION ALL SELECT _id, update_ts, 'change_before_order' FROM x WHERE update_ts < date
