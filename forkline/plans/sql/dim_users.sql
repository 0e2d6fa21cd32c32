SELECT _id AS user_id, name AS user_name, login AS user_login FROM user_docs
QUALIFY row_number() OVER (PARTITION BY _id ORDER BY update_ts DESC, name DESC NULLS LAST, login DESC NULLS LAST) = 1
