WITH o AS (SELECT * FROM order_docs QUALIFY row_number() OVER (PARTITION BY _id ORDER BY update_ts DESC) = 1),
c AS (SELECT _id, min(update_ts) AS closed_at FROM order_docs WHERE final_status = 'CLOSED' GROUP BY _id)
SELECT o._id AS order_key, o.date AS order_ts, c.closed_at,
       trunc(epoch_us(c.closed_at - o.date) / 1000000)::BIGINT AS duration_seconds
FROM o JOIN c USING (_id) WHERE o.final_status = 'CLOSED'
