WITH d AS (SELECT * FROM user_docs QUALIFY row_number() OVER (PARTITION BY _id ORDER BY update_ts DESC, name DESC NULLS LAST, login DESC NULLS LAST) = 1)
SELECT _id AS object_id,
       to_json({'_id': {'$oid': _id}, 'update_ts': {'$date': strftime(update_ts, '%Y-%m-%d %H:%M:%S.%f')}, 'name': name, 'login': login}) AS object_value,
       update_ts
FROM d
