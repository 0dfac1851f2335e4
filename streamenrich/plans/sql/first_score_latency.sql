-- Time from each customer's first complete profile write to the first landed score.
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
)
SELECT p.email, p.first_profile_at, s.first_score_at,
       (epoch_us(s.first_score_at) - epoch_us(p.first_profile_at)) / 1e6 AS latency_s
FROM (SELECT email, min(timestamp) AS first_profile_at FROM complete GROUP BY email) p
JOIN (SELECT customer, min(risk_date) AS first_score_at FROM landed GROUP BY customer) s
  ON p.email = s.customer
