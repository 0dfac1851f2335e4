-- Latest profile, test counts and latest landed score of every known customer.
WITH profile_texts AS (SELECT partition, "offset", timestamp, try(decode(value)) AS t FROM change_feed),
profile_envelopes AS (
  SELECT partition, "offset", timestamp,
         CASE WHEN json_valid(t) AND json_type(t) = 'OBJECT' THEN t END AS j FROM profile_texts),
profile_payloads AS (
  SELECT partition, "offset", timestamp,
         CASE WHEN json_type(j, '$.zSetEntries') = 'ARRAY'
              THEN json_extract_string(j, '$.zSetEntries[0].element') END AS element
  FROM profile_envelopes),
profile_objects AS (
  SELECT partition, "offset", timestamp,
         CASE WHEN regexp_full_match(element, '([A-Za-z0-9+/]{4})*([A-Za-z0-9+/]{2}==|[A-Za-z0-9+/]{3}=)?')
              THEN try(decode(from_base64(element))) END AS p
  FROM profile_payloads),
profiles AS (
  SELECT partition, "offset", timestamp, json_extract_string(p, '$.customerName') AS customerName,
         json_extract_string(p, '$.email') AS email, json_extract_string(p, '$.phone') AS phone,
         json_extract_string(p, '$.birthDay') AS birthDay
  FROM profile_objects WHERE json_valid(p) AND json_type(p) = 'OBJECT'),
complete AS (SELECT * FROM profiles WHERE email IS NOT NULL AND birthDay IS NOT NULL),
landed AS (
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
tests AS (
  SELECT test_id,
         first(customer ORDER BY step_time, tap_id) FILTER (WHERE customer IS NOT NULL) AS customer,
         min(step_time) AS started_at, max(step_time) AS last_step_at, count(*) AS steps,
         epoch_ms(max(step_time) FILTER (WHERE step = 30)) - epoch_ms(min(step_time)) AS duration_ms
  FROM stepped GROUP BY test_id),
summary AS (SELECT customer, count(*) AS tests, count(*) FILTER (WHERE steps >= 30) AS completed,
       count(*) FILTER (WHERE steps < 30) AS abandoned,
       min(started_at) AS first_test_at, max(last_step_at) AS last_test_at,
       quantile_disc(duration_ms, 0.5) FILTER (WHERE steps >= 30) AS median_duration_ms
FROM tests WHERE customer IS NOT NULL GROUP BY customer),
upsert AS (SELECT email,
       arg_max_null(customerName, (timestamp, partition, "offset")) AS customer_name,
       arg_max_null(phone, (timestamp, partition, "offset")) AS phone,
       arg_max_null(birthDay, (timestamp, partition, "offset")) AS birth_day,
       split_part(arg_max_null(birthDay, (timestamp, partition, "offset")), '-', 1) AS birth_year,
       max(timestamp) AS updated_at
FROM complete GROUP BY email),
latest AS (SELECT customer, arg_max(score, (risk_date, partition, "offset")) AS score,
       max(risk_date) AS risk_date, count(*) AS scores
FROM landed GROUP BY customer)
SELECT u.email, u.birth_year, coalesce(s.tests, 0) AS tests, coalesce(s.completed, 0) AS completed,
       l.score AS latest_score, l.risk_date AS latest_risk_date
FROM upsert u LEFT JOIN summary s ON s.customer = u.email LEFT JOIN latest l ON l.customer = u.email
