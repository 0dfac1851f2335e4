-- Landed scores as risk-topic records keyed by customer, risk date in UTC with milliseconds.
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
)
SELECT customer AS key,
       '{"customer":' || to_json(customer) || ',"score":' || CAST(score AS VARCHAR)
       || ',"riskDate":"' || strftime(timezone('UTC', risk_date), '%Y-%m-%dT%H:%M:%S.%g') || 'Z"}' AS value
FROM landed
