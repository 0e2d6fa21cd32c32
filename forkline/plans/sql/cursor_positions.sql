SELECT 'outbox' AS workflow_key, NULL::TIMESTAMP AS last_ts, NULL::VARCHAR AS last_key, (SELECT max(id) FROM outbox) AS last_id
UNION ALL
SELECT 'restaurants', (SELECT max(update_ts) FROM restaurant_docs),
       (SELECT max(_id) FROM restaurant_docs WHERE update_ts = (SELECT max(update_ts) FROM restaurant_docs)), NULL
UNION ALL
SELECT 'users', (SELECT max(update_ts) FROM user_docs),
       (SELECT max(_id) FROM user_docs WHERE update_ts = (SELECT max(update_ts) FROM user_docs)), NULL
UNION ALL
SELECT 'orders', (SELECT max(update_ts) FROM order_docs),
       (SELECT max(_id) FROM order_docs WHERE update_ts = (SELECT max(update_ts) FROM order_docs)), NULL
