-- Emails linked by a shared non-empty phone or equal trimmed lower-cased email, by component.
WITH RECURSIVE texts AS (SELECT partition, "offset", try(decode(value)) AS t FROM change_feed),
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
                    CASE WHEN json_valid(p) AND json_type(p) = 'OBJECT' THEN p END AS j FROM payloads),
decoded AS (SELECT partition, "offset", json_extract_string(j, '$.customerName') AS customerName,
       json_extract_string(j, '$.email') AS email, json_extract_string(j, '$.phone') AS phone,
       json_extract_string(j, '$.birthDay') AS birthDay
FROM profiles),
nodes AS (SELECT DISTINCT email FROM decoded WHERE email IS NOT NULL),
keys AS (
  SELECT DISTINCT email, 'phone:' || phone AS link FROM decoded
  WHERE email IS NOT NULL AND phone IS NOT NULL AND phone <> ''
  UNION
  SELECT DISTINCT email, 'email:' || lower(regexp_replace(email, '^\s+|\s+$', '', 'g')) FROM decoded
  WHERE email IS NOT NULL),
edges AS (SELECT DISTINCT a.email AS src, b.email AS dst FROM keys a JOIN keys b ON a.link = b.link),
reach(root, email) AS (
  SELECT email, email FROM nodes
  UNION
  SELECT r.root, e.dst FROM reach r JOIN edges e ON e.src = r.email),
labels AS (SELECT email, min(root) AS cluster_id FROM reach GROUP BY email)
SELECT email, cluster_id, count(*) OVER (PARTITION BY cluster_id) AS cluster_size FROM labels
