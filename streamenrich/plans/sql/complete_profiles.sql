-- Decoded profiles with both an email and a birth day.
SELECT * FROM (
WITH texts AS (SELECT partition, "offset", try(decode(value)) AS t FROM change_feed),
envelopes AS (SELECT partition, "offset",
                     CASE WHEN json_valid(t) AND json_type(t) = 'OBJECT' THEN t END AS j FROM texts),
members AS (
  SELECT partition, "offset",
         CASE WHEN json_type(j, '$.zSetEntries') = 'ARRAY'
              THEN json_extract_string(j, '$.zSetEntries[0].element') END AS element
  FROM envelopes),
payloads AS (
  SELECT partition, "offset",
         CASE WHEN regexp_full_match(element, '([A-Za-z0-9+/]{4})*([A-Za-z0-9+/]{2}==|[A-Za-z0-9+/]{3}=)?')
              THEN try(decode(from_base64(element))) END AS p
  FROM members),
profiles AS (SELECT partition, "offset",
                    CASE WHEN json_valid(p) AND json_type(p) = 'OBJECT' THEN p END AS j FROM payloads)
SELECT partition, "offset", json_extract_string(j, '$.customerName') AS customerName,
       json_extract_string(j, '$.email') AS email, json_extract_string(j, '$.phone') AS phone,
       json_extract_string(j, '$.birthDay') AS birthDay
FROM profiles
) WHERE email IS NOT NULL AND birthDay IS NOT NULL
