-- Scorable tests whose number of attached landed scores is not exactly one.
WITH landed AS (
WITH records AS (SELECT DISTINCT topic, partition, "offset", timestamp, value FROM risk_events),
parsed AS (
  SELECT partition, "offset", timestamp,
         CASE WHEN json_valid(t) AND json_type(t) = 'OBJECT' THEN t END AS j
  FROM (SELECT *, try(decode(value)) AS t FROM records)),
fields AS (
  SELECT partition, "offset", timestamp, json_extract_string(j, '$.customer') AS customer,
         json_extract_string(j, '$.score') AS s, json_extract_string(j, '$.riskDate') AS d
  FROM parsed)
SELECT partition, "offset", timestamp, customer, try_cast(trim(s) AS DOUBLE) AS score,
       try_strptime(replace(d, 'Z', '+00:00'),
                    ['%Y-%m-%dT%H:%M:%S.%g%z', '%Y-%m-%dT%H:%M:%S%z'])
         AS risk_date
FROM fields
WHERE customer IS NOT NULL
  AND regexp_full_match(s, '\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*')
  AND isfinite(try_cast(trim(s) AS DOUBLE))
  AND regexp_full_match(d, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{3})?Z')
  AND try_strptime(replace(d, 'Z', '+00:00'),
                   ['%Y-%m-%dT%H:%M:%S.%g%z', '%Y-%m-%dT%H:%M:%S%z'])
      IS NOT NULL
),
taps AS (SELECT DISTINCT tap_id, test_id, customer, step_time FROM step_taps),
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
  FROM done WHERE customer IS NOT NULL),
scorable AS (SELECT * FROM numbered WHERE assessment_no >= 4),
matched AS (SELECT l.partition, l."offset", l.customer, l.score, l.risk_date,
       arg_max(t.test_id, (t.finished_at, t.test_id)) AS test_id,
       max(t.finished_at) AS finished_at,
       arg_max(t.assessment_no, (t.finished_at, t.test_id)) AS assessment_no
FROM landed l LEFT JOIN scorable t ON t.customer = l.customer AND t.finished_at <= l.risk_date
GROUP BY l.partition, l."offset", l.customer, l.score, l.risk_date),
attached AS (SELECT test_id, count(DISTINCT (score, risk_date)) AS n FROM matched WHERE test_id IS NOT NULL GROUP BY test_id)
SELECT t.test_id, t.customer, t.finished_at, t.assessment_no, coalesce(a.n, 0) AS scores
FROM scorable t LEFT JOIN attached a ON a.test_id = t.test_id
WHERE coalesce(a.n, 0) <> 1
