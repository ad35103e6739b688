WITH {ACTIVITY},
names AS (SELECT DISTINCT user_name FROM activity WHERE user_name IS NOT NULL)
SELECT user_name, CAST(row_number() OVER (ORDER BY user_name) AS INTEGER) AS rank
FROM names
