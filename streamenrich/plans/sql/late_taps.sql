-- Per UTC day of step_time: distinct taps, taps received more than 600 s late, largest delay.
WITH taps AS (SELECT DISTINCT tap_id, step_time, received_at FROM step_taps)
SELECT CAST(timezone('UTC', step_time) AS DATE) AS tap_date, count(*) AS taps,
       count(*) FILTER (WHERE (epoch_us(received_at) - epoch_us(step_time)) / 1e6 > 600) AS late_taps,
       max((epoch_us(received_at) - epoch_us(step_time)) / 1e6) AS max_delay_s
FROM taps GROUP BY 1
