WITH v AS (SELECT DISTINCT _id, update_ts, final_status FROM order_docs
           WHERE update_ts > TIMESTAMP '1980-01-01 00:00:00' OR (update_ts = TIMESTAMP '1980-01-01 00:00:00' AND _id > ''))
SELECT _id, update_ts, final_status, row_number() OVER (ORDER BY update_ts, _id)::INTEGER AS position
FROM v ORDER BY update_ts, _id LIMIT 1000
