-- One row per customer with the risk history as lists in sequence order.
WITH parsed AS (
  SELECT partition, "offset",
         CASE WHEN json_valid(t) AND json_type(t) = 'OBJECT' THEN t END AS j
  FROM (SELECT partition, "offset", try(decode(value)) AS t FROM risk_events)),
events AS (
  SELECT partition, "offset", json_extract_string(j, '$.customer') AS customer,
         json_extract_string(j, '$.score') AS score, json_extract_string(j, '$.riskDate') AS riskDate
  FROM parsed),
deduped AS (SELECT customer, score, riskDate, count(*) AS copies,
       arg_min(partition, (partition, "offset")) AS first_partition,
       arg_min("offset", (partition, "offset")) AS first_offset
FROM events WHERE customer IS NOT NULL AND riskDate IS NOT NULL
GROUP BY customer, score, riskDate),
typed AS (
  SELECT customer, first_partition, first_offset,
         try_cast(trim(score) AS DOUBLE) AS score,
         try_strptime(replace(riskDate, 'Z', '+00:00'),
                      ['%Y-%m-%dT%H:%M:%S.%g%z', '%Y-%m-%dT%H:%M:%S%z']) AS risk_date
  FROM deduped
  WHERE regexp_full_match(score, '\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*') AND isfinite(try_cast(trim(score) AS DOUBLE))
    AND regexp_full_match(riskDate,
                          '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{3})?Z')),
trend AS (
  SELECT customer, risk_date, score,
         CAST(row_number() OVER w AS INTEGER) AS seq,
         lag(score) OVER w AS prev_score,
         score - lag(score) OVER w AS delta,
         avg(score) OVER (w ROWS UNBOUNDED PRECEDING) AS running_mean
  FROM typed WHERE risk_date IS NOT NULL
  WINDOW w AS (PARTITION BY customer ORDER BY risk_date, first_partition, first_offset))
SELECT customer, CAST(count(*) AS INTEGER) AS n, list(risk_date ORDER BY seq) AS risk_dates,
       list(score ORDER BY seq) AS scores
FROM trend GROUP BY customer
