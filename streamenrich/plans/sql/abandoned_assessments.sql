-- Tests with fewer than 30 distinct taps and how far they got.
WITH taps AS (SELECT DISTINCT tap_id, test_id, customer, step_time FROM step_taps)
SELECT test_id,
       first(customer ORDER BY step_time, tap_id) FILTER (WHERE customer IS NOT NULL) AS customer,
       CAST(count(*) AS INTEGER) AS steps, min(step_time) AS started_at,
       max(step_time) AS last_step_at
FROM taps GROUP BY test_id HAVING count(*) < 30
