-- Customers by the month of their first complete profile, and how many reached each further step.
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
), tests AS (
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
), customers AS (
  SELECT lower(regexp_replace(email, '^\s+|\s+$', '', 'g')) AS name, min(timestamp) AS created,
         bool_or(email IN (SELECT customer FROM landed)) AS charted
  FROM complete GROUP BY 1),
steps AS (
  SELECT name, created, charted,
         name IN (SELECT lower(regexp_replace(customer, '^\s+|\s+$', '', 'g')) FROM step_taps WHERE customer IS NOT NULL) AS tested,
         (SELECT count(*) FROM tests WHERE lower(regexp_replace(customer, '^\s+|\s+$', '', 'g')) = name) AS n,
         name IN (SELECT lower(regexp_replace(customer, '^\s+|\s+$', '', 'g')) FROM landed) AS scored
  FROM customers)
SELECT date_trunc('month', created)::DATE AS month, count(*) AS created,
       count(*) FILTER (WHERE tested) AS tested, count(*) FILTER (WHERE tested AND n > 0) AS completed,
       count(*) FILTER (WHERE tested AND n >= 4) AS eligible,
       count(*) FILTER (WHERE tested AND n >= 4 AND scored) AS scored,
       count(*) FILTER (WHERE tested AND n >= 4 AND scored AND charted) AS charted
FROM steps GROUP BY 1
