WITH o AS (SELECT * FROM order_docs QUALIFY row_number() OVER (PARTITION BY _id ORDER BY update_ts DESC) = 1),
p AS (SELECT DISTINCT _id, unnest(order_items).id AS product_id FROM o WHERE final_status = 'CLOSED')
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS orders
FROM p a JOIN p b ON a._id = b._id AND a.product_id < b.product_id
WHERE a.product_id IS NOT NULL AND b.product_id IS NOT NULL
GROUP BY 1, 2
