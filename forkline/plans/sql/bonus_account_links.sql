SELECT order_user_id, count(*) AS accounts, min(id) AS min_account_id,
       order_user_id IN (SELECT _id FROM user_docs) AS known_user
FROM bonus_users GROUP BY 1
