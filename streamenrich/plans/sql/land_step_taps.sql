-- Distinct taps with a customer, and their UTC tap date.
SELECT DISTINCT tap_id, test_id, customer, step_time, received_at,
       CAST(timezone('UTC', step_time) AS DATE) AS tap_date
FROM step_taps WHERE customer IS NOT NULL
