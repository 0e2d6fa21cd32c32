SELECT 'restaurants' AS collection, (SELECT count(*) FROM restaurant_docs) AS row_count,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM restaurant_docs)) AS distinct_rows,
       (SELECT count(DISTINCT _id) FROM restaurant_docs) AS documents,
       (SELECT count(*) FROM restaurant_docs) - (SELECT count(*) FROM (SELECT DISTINCT * FROM restaurant_docs)) AS repeated_rows
UNION ALL
SELECT 'users', (SELECT count(*) FROM user_docs), (SELECT count(*) FROM (SELECT DISTINCT * FROM user_docs)),
       (SELECT count(DISTINCT _id) FROM user_docs),
       (SELECT count(*) FROM user_docs) - (SELECT count(*) FROM (SELECT DISTINCT * FROM user_docs))
UNION ALL
SELECT 'orders', (SELECT count(*) FROM order_docs), (SELECT count(*) FROM (SELECT DISTINCT * FROM order_docs)),
       (SELECT count(DISTINCT _id) FROM order_docs),
       (SELECT count(*) FROM order_docs) - (SELECT count(*) FROM (SELECT DISTINCT * FROM order_docs))
