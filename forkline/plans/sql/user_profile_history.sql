WITH v AS (SELECT DISTINCT _id, update_ts, name, login FROM user_docs)
SELECT _id AS user_id, name, login, update_ts AS valid_from,
       lead(update_ts) OVER (PARTITION BY _id ORDER BY update_ts) AS valid_to
FROM v
