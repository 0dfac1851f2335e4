-- Each customer's taps split into sessions at gaps of more than 30 minutes.
WITH taps AS (SELECT DISTINCT tap_id, test_id, customer, step_time FROM step_taps
              WHERE customer IS NOT NULL),
flagged AS (
  SELECT *, CASE WHEN lag(step_time) OVER w IS NULL
                   OR step_time - lag(step_time) OVER w > INTERVAL 30 MINUTE THEN 1 ELSE 0 END AS opens
  FROM taps WINDOW w AS (PARTITION BY customer ORDER BY step_time, tap_id)),
numbered AS (
  SELECT *, sum(opens) OVER (PARTITION BY customer ORDER BY step_time, tap_id
                             ROWS UNBOUNDED PRECEDING) AS session
  FROM flagged)
SELECT customer, min(step_time) AS session_start, max(step_time) AS session_end,
       count(*) AS taps, count(DISTINCT test_id) AS tests
FROM numbered GROUP BY customer, session
