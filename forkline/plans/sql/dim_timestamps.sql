SELECT DISTINCT date AS ts, year(date)::INTEGER AS year, month(date)::INTEGER AS month, day(date)::INTEGER AS day,
       strftime(date, '%H:%M:%S') AS time, CAST(date AS DATE) AS date
FROM order_docs WHERE date IS NOT NULL
