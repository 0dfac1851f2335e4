-- Per customer: tests, completed, abandoned, first and last tap, lower median duration.
WITH taps AS (SELECT DISTINCT tap_id, test_id, customer, step_time FROM step_taps),
stepped AS (
  SELECT *, row_number() OVER (PARTITION BY test_id ORDER BY step_time, tap_id) AS step
  FROM taps),
tests AS (
  SELECT test_id,
         first(customer ORDER BY step_time, tap_id) FILTER (WHERE customer IS NOT NULL) AS customer,
         min(step_time) AS started_at, max(step_time) AS last_step_at, count(*) AS steps,
         epoch_ms(max(step_time) FILTER (WHERE step = 30)) - epoch_ms(min(step_time)) AS duration_ms
  FROM stepped GROUP BY test_id)
SELECT customer, count(*) AS tests, count(*) FILTER (WHERE steps >= 30) AS completed,
       count(*) FILTER (WHERE steps < 30) AS abandoned,
       min(started_at) AS first_test_at, max(last_step_at) AS last_test_at,
       quantile_disc(duration_ms, 0.5) FILTER (WHERE steps >= 30) AS median_duration_ms
FROM tests WHERE customer IS NOT NULL GROUP BY customer
