-- Completed tests numbered per customer by (finished_at, test_id); the fourth and later.
WITH taps AS (SELECT DISTINCT tap_id, test_id, customer, step_time FROM step_taps),
stepped AS (
  SELECT *, row_number() OVER (PARTITION BY test_id ORDER BY step_time, tap_id) AS step
  FROM taps),
done AS (
  SELECT test_id,
         first(customer ORDER BY step_time, tap_id) FILTER (WHERE customer IS NOT NULL) AS customer,
         min(step_time) AS started_at,
         max(step_time) FILTER (WHERE step = 30) AS finished_at,
         epoch_ms(max(step_time) FILTER (WHERE step = 30)) - epoch_ms(min(step_time)) AS duration_ms
  FROM stepped GROUP BY test_id HAVING count(*) >= 30),
numbered AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY customer ORDER BY finished_at, test_id)
                 AS INTEGER) AS assessment_no
  FROM done WHERE customer IS NOT NULL)
SELECT * FROM numbered WHERE assessment_no >= 4
