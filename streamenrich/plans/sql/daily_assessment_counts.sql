-- Per UTC day of a test's first tap: tests started, completed and distinct customers.
WITH taps AS (SELECT DISTINCT tap_id, test_id, customer, step_time FROM step_taps),
tests AS (
  SELECT test_id, min(step_time) AS started_at, count(*) >= 30 AS complete,
         first(customer ORDER BY step_time, tap_id) FILTER (WHERE customer IS NOT NULL) AS customer
  FROM taps GROUP BY test_id)
SELECT CAST(timezone('UTC', started_at) AS DATE) AS test_date, count(*) AS started,
       count(*) FILTER (WHERE complete) AS completed, count(DISTINCT customer) AS customers
FROM tests GROUP BY 1
