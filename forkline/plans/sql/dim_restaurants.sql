WITH v AS (
  SELECT DISTINCT _id, update_ts, name FROM restaurant_docs
)
SELECT _id AS restaurant_id, name AS restaurant_name, update_ts AS active_from,
       coalesce(lead(update_ts) OVER (PARTITION BY _id ORDER BY update_ts), TIMESTAMP '2099-12-31 00:00:00') AS active_to
FROM v
