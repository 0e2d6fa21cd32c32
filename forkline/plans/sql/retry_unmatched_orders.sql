-- Day-by-day statement of the rule: at the end of day d, an order's latest version loaded so far
-- (update_ts day <= d) is matched when its restaurant has a row loaded by then
-- (update_ts day + 1 <= d) with update_ts <= the order time.
WITH v AS (SELECT DISTINCT _id, update_ts, date, restaurant.id AS rid FROM order_docs),
days AS (SELECT DISTINCT CAST(update_ts AS DATE) AS d FROM order_docs
         UNION SELECT DISTINCT CAST(update_ts AS DATE) + 1 FROM restaurant_docs),
st AS (
  SELECT v._id, days.d, arg_max({'rid': v.rid, 'date': v.date}, v.update_ts) AS cur
  FROM v JOIN days ON CAST(v.update_ts AS DATE) <= days.d GROUP BY v._id, days.d
), m AS (
  SELECT _id, d, EXISTS (SELECT 1 FROM restaurant_docs r WHERE r._id = cur.rid AND r.update_ts <= cur.date
                           AND CAST(r.update_ts AS DATE) + 1 <= d) AS matched FROM st
), f AS (SELECT _id, min(d) AS first_unmatched_day FROM m WHERE NOT matched GROUP BY _id)
SELECT f._id AS order_key, f.first_unmatched_day, min(m.d) AS matched_day
FROM f JOIN m ON m._id = f._id AND m.d > f.first_unmatched_day AND m.matched
GROUP BY f._id, f.first_unmatched_day
