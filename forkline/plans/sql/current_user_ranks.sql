WITH e AS (
  SELECT id, event_ts, (event_value ->> 'user_id')::BIGINT AS user_id, (event_value ->> 'rank_id')::BIGINT AS rank_id
  FROM outbox WHERE event_type = 'user_rank' AND json_valid(event_value) AND json_type(event_value) = 'OBJECT'
), c AS (
  SELECT * FROM e WHERE user_id IS NOT NULL AND rank_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY event_ts DESC, id DESC) = 1
)
SELECT c.user_id, c.rank_id, r.name AS rank_name, c.event_ts AS reached_at FROM c LEFT JOIN loyalty_ranks r ON r.id = c.rank_id
