SELECT date_trunc('month', event_ts)::DATE AS month, event_value ->> 'reason' AS reason, count(*) AS events,
       sum((event_value ->> 'delta')::DECIMAL(19,5))::DECIMAL(38,5) AS total_delta,
       count(DISTINCT (event_value ->> 'user_id')::BIGINT) AS accounts
FROM outbox WHERE event_type = 'user_balance_change' AND json_valid(event_value) AND json_type(event_value) = 'OBJECT'
GROUP BY 1, 2
