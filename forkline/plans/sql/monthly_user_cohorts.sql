WITH o AS (SELECT * FROM order_docs QUALIFY row_number() OVER (PARTITION BY _id ORDER BY update_ts DESC) = 1),
a AS (SELECT DISTINCT "user".id AS user_id, date_trunc('month', date)::DATE AS month FROM o
      WHERE final_status = 'CLOSED' AND "user".id IS NOT NULL),
c AS (SELECT user_id, min(month) AS cohort_month FROM a GROUP BY 1),
s AS (SELECT cohort_month, count(*) AS cohort_size FROM c GROUP BY 1)
SELECT c.cohort_month, date_diff('month', c.cohort_month, a.month)::INTEGER AS month_offset,
       count(*) AS active_users, any_value(s.cohort_size) AS cohort_size
FROM a JOIN c USING (user_id) JOIN s USING (cohort_month) GROUP BY 1, 2
