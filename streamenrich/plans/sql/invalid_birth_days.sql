-- Complete profiles whose birth day is not a real yyyy-MM-dd date.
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
complete AS (SELECT * FROM profiles WHERE email IS NOT NULL AND birthDay IS NOT NULL)
SELECT partition, "offset", email, birthDay, split_part(birthDay, '-', 1) AS birth_year_output
FROM complete
WHERE NOT (regexp_full_match(birthDay, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
           AND try_strptime(birthDay, '%Y-%m-%d') IS NOT NULL)
