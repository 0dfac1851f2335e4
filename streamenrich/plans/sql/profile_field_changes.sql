-- Each change of phone, birth day or name between consecutive profile versions.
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
writes AS (SELECT DISTINCT partition, "offset", timestamp, email, customerName, phone, birthDay
           FROM complete),
flagged AS (
  SELECT *, CASE WHEN row_number() OVER w = 1
                   OR NOT (customerName IS NOT DISTINCT FROM lag(customerName) OVER w
                           AND phone IS NOT DISTINCT FROM lag(phone) OVER w
                           AND birthDay IS NOT DISTINCT FROM lag(birthDay) OVER w)
                 THEN 1 ELSE 0 END AS opens
  FROM writes WINDOW w AS (PARTITION BY email ORDER BY timestamp, partition, "offset")),
numbered AS (
  SELECT *, sum(opens) OVER (PARTITION BY email ORDER BY timestamp, partition, "offset"
                             ROWS UNBOUNDED PRECEDING) AS version
  FROM flagged),
versions AS (
  SELECT email, CAST(version AS INTEGER) AS version, customerName AS customer_name, phone,
         birthDay AS birth_day, timestamp AS valid_from
  FROM numbered WHERE opens = 1),
history AS (
  SELECT *, lead(valid_from) OVER (PARTITION BY email ORDER BY version) AS valid_to FROM versions),
pairs AS (
  SELECT *, lag(phone) OVER v AS old_phone, lag(birth_day) OVER v AS old_birth_day,
         lag(customer_name) OVER v AS old_customer_name
  FROM history WINDOW v AS (PARTITION BY email ORDER BY version))
SELECT email, version, field, old_value, new_value, changed_at FROM (
  SELECT email, version, 'phone' AS field, old_phone AS old_value, phone AS new_value,
         valid_from AS changed_at FROM pairs WHERE version > 1 AND old_phone IS DISTINCT FROM phone
  UNION ALL
  SELECT email, version, 'birth_day', old_birth_day, birth_day, valid_from
  FROM pairs WHERE version > 1 AND old_birth_day IS DISTINCT FROM birth_day
  UNION ALL
  SELECT email, version, 'customer_name', old_customer_name, customer_name, valid_from
  FROM pairs WHERE version > 1 AND old_customer_name IS DISTINCT FROM customer_name)
