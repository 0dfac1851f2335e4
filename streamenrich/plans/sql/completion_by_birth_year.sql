-- Share of started tests reaching 30 steps, per birth year of the latest profile.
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
upsert AS (SELECT email,
       arg_max_null(customerName, (timestamp, partition, "offset")) AS customer_name,
       arg_max_null(phone, (timestamp, partition, "offset")) AS phone,
       arg_max_null(birthDay, (timestamp, partition, "offset")) AS birth_day,
       split_part(arg_max_null(birthDay, (timestamp, partition, "offset")), '-', 1) AS birth_year,
       max(timestamp) AS updated_at
FROM complete GROUP BY email)
SELECT u.birth_year, count(*) AS tests, count(*) FILTER (WHERE t.steps >= 30) AS completed,
       count(*) FILTER (WHERE t.steps >= 30) / count(*) AS completion_rate,
       count(DISTINCT u.email) AS customers
FROM tests t JOIN upsert u ON t.customer = u.email GROUP BY u.birth_year
