-- Producer retries collapsed by (customer, score text, riskDate), with copies and first row.
WITH parsed AS (
  SELECT partition, "offset",
         CASE WHEN json_valid(t) AND json_type(t) = 'OBJECT' THEN t END AS j
  FROM (SELECT partition, "offset", try(decode(value)) AS t FROM risk_events)),
events AS (
  SELECT partition, "offset", json_extract_string(j, '$.customer') AS customer,
         json_extract_string(j, '$.score') AS score, json_extract_string(j, '$.riskDate') AS riskDate
  FROM parsed)
SELECT customer, score, riskDate, count(*) AS copies,
       arg_min(partition, (partition, "offset")) AS first_partition,
       arg_min("offset", (partition, "offset")) AS first_offset
FROM events WHERE customer IS NOT NULL AND riskDate IS NOT NULL
GROUP BY customer, score, riskDate
