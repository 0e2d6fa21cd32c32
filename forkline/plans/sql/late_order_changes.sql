WITH v AS (SELECT DISTINCT _id, update_ts, date, final_status FROM order_docs)
SELECT _id, update_ts, final_status, trunc(epoch_us(update_ts - date) / 3600000000)::BIGINT AS hours_late
FROM v WHERE update_ts > date + INTERVAL 24 HOURS
