WITH d AS (SELECT * FROM order_docs QUALIFY row_number() OVER (PARTITION BY _id ORDER BY update_ts DESC) = 1)
SELECT _id AS object_id,
       to_json({'_id': {'$oid': _id}, 'update_ts': {'$date': strftime(update_ts, '%Y-%m-%d %H:%M:%S.%f')},
                'date': CASE WHEN date IS NOT NULL THEN {'$date': strftime(date, '%Y-%m-%d %H:%M:%S.%f')} END,
                'restaurant': CASE WHEN restaurant IS NOT NULL THEN {'id': CASE WHEN restaurant.id IS NOT NULL THEN {'$oid': restaurant.id} END} END,
                'user': CASE WHEN "user" IS NOT NULL THEN {'id': CASE WHEN "user".id IS NOT NULL THEN {'$oid': "user".id} END} END,
                'final_status': final_status,
                'order_items': CASE WHEN order_items IS NOT NULL THEN [CASE WHEN i IS NOT NULL THEN {'id': CASE WHEN i.id IS NOT NULL THEN {'$oid': i.id} END, 'name': i.name, 'price': i.price, 'quantity': i.quantity} END FOR i IN order_items] END,
                'statuses': CASE WHEN statuses IS NOT NULL THEN [CASE WHEN s IS NOT NULL THEN {'status': s.status, 'dttm': CASE WHEN s.dttm IS NOT NULL THEN {'$date': strftime(s.dttm, '%Y-%m-%d %H:%M:%S.%f')} END} END FOR s IN statuses] END,
                'cost': cost, 'payment': payment, 'bonus_payment': bonus_payment, 'bonus_grant': bonus_grant}) AS object_value,
       update_ts
FROM d
