WITH d AS (SELECT * FROM restaurant_docs QUALIFY row_number() OVER (PARTITION BY _id ORDER BY update_ts DESC) = 1)
SELECT _id AS object_id,
       to_json({'_id': {'$oid': _id}, 'update_ts': {'$date': strftime(update_ts, '%Y-%m-%d %H:%M:%S.%f')}, 'name': name,
                'menu': CASE WHEN menu IS NOT NULL THEN [CASE WHEN m IS NOT NULL THEN {'_id': {'$oid': m._id}, 'name': m.name, 'price': m.price, 'category': m.category} END FOR m IN menu] END}) AS object_value,
       update_ts
FROM d
