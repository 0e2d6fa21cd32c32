WITH v AS (SELECT DISTINCT _id, update_ts FROM order_docs),
n AS (SELECT _id, update_ts, row_number() OVER (ORDER BY update_ts, _id) AS p FROM v)
SELECT _id AS object_id, update_ts, ceil(p / 1000)::INTEGER AS loaded_in_run FROM n
QUALIFY row_number() OVER (PARTITION BY _id ORDER BY update_ts DESC) = 1
