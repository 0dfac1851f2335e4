-- Mean, sample deviation and maximum of the 29 gaps of each completed test's first 30 taps.
WITH taps AS (SELECT DISTINCT tap_id, test_id, customer, step_time FROM step_taps),
stepped AS (
  SELECT *, row_number() OVER w AS step,
         (epoch_us(step_time) - epoch_us(lag(step_time) OVER w)) / 1e6 AS gap
  FROM taps WINDOW w AS (PARTITION BY test_id ORDER BY step_time, tap_id))
SELECT test_id,
       first(customer ORDER BY step_time, tap_id) FILTER (WHERE customer IS NOT NULL) AS customer,
       avg(gap) FILTER (WHERE step BETWEEN 2 AND 30) AS mean_gap_s,
       stddev_samp(gap) FILTER (WHERE step BETWEEN 2 AND 30) AS sd_gap_s,
       max(gap) FILTER (WHERE step BETWEEN 2 AND 30) AS max_gap_s
FROM stepped GROUP BY test_id HAVING count(*) >= 30
