WITH e AS (
  SELECT id, event_ts, max(event_ts) OVER (ORDER BY id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_max FROM outbox
)
SELECT id, event_ts, prior_max, trunc(epoch_us(prior_max - event_ts) / 1000000)::BIGINT AS lag_seconds
FROM e WHERE prior_max - event_ts > INTERVAL 1 HOUR
