-- Tests with at least 30 distinct taps: first tap, 30th tap by (step_time, tap_id), duration.
WITH taps AS (SELECT DISTINCT tap_id, test_id, customer, step_time FROM step_taps),
stepped AS (
  SELECT *, row_number() OVER (PARTITION BY test_id ORDER BY step_time, tap_id) AS step
  FROM taps)
SELECT test_id,
       first(customer ORDER BY step_time, tap_id) FILTER (WHERE customer IS NOT NULL) AS customer,
       min(step_time) AS started_at,
       max(step_time) FILTER (WHERE step = 30) AS finished_at,
       epoch_ms(max(step_time) FILTER (WHERE step = 30)) - epoch_ms(min(step_time)) AS duration_ms
FROM stepped GROUP BY test_id HAVING count(*) >= 30
