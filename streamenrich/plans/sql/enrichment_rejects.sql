-- Change and risk records the enrichment drops, with the first reason that applies.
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
score_objects AS (
  SELECT partition, "offset", timestamp,
         CASE WHEN json_valid(t) AND json_type(t) = 'OBJECT' THEN t END AS j
  FROM (SELECT partition, "offset", timestamp, try(decode(value)) AS t FROM risk_events)),
change_steps AS (
  SELECT partition, "offset", t, CASE WHEN json_valid(t) AND json_type(t) = 'OBJECT' THEN t END AS j
  FROM (SELECT partition, "offset", try(decode(value)) AS t FROM change_feed)),
change_payloads AS (
  SELECT partition, "offset", j,
         CASE WHEN json_type(j, '$.zSetEntries') = 'ARRAY' THEN json_array_length(j, '$.zSetEntries')
              ELSE 0 END AS n,
         CASE WHEN regexp_full_match(json_extract_string(j, '$.zSetEntries[0].element'), '([A-Za-z0-9+/]{4})*([A-Za-z0-9+/]{2}==|[A-Za-z0-9+/]{3}=)?')
              THEN try(decode(from_base64(json_extract_string(j, '$.zSetEntries[0].element')))) END AS p
  FROM change_steps),
change_profiles AS (
  SELECT *, CASE WHEN json_valid(p) AND json_type(p) = 'OBJECT' THEN p END AS pj
  FROM change_payloads),
change_reasons AS (
  SELECT 'change_feed' AS source, partition, "offset",
         CASE WHEN j IS NULL THEN 'unparsable_value'
              WHEN n = 0 THEN 'no_entries'
              WHEN p IS NULL THEN 'bad_base64'
              WHEN pj IS NULL THEN 'not_a_profile'
              WHEN json_extract_string(pj, '$.email') IS NULL THEN 'missing_email'
              WHEN json_extract_string(pj, '$.birthDay') IS NULL THEN 'missing_birth_day' END AS reason
  FROM change_profiles),
risk_reasons AS (
  SELECT 'risk_events' AS source, partition, "offset",
         CASE WHEN j IS NULL THEN 'unparsable_value'
              WHEN json_extract_string(j, '$.customer') IS NULL THEN 'missing_customer'
              WHEN json_extract_string(j, '$.customer') NOT IN (SELECT email FROM complete)
              THEN 'no_profile' END AS reason
  FROM score_objects)
SELECT * FROM change_reasons WHERE reason IS NOT NULL
UNION ALL
SELECT * FROM risk_reasons WHERE reason IS NOT NULL
