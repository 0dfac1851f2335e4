-- The three declared text fields of every risk record, with its partition and offset.
WITH texts AS (SELECT partition, "offset", try(decode(value)) AS t FROM risk_events),
objects AS (SELECT partition, "offset",
                   CASE WHEN json_valid(t) AND json_type(t) = 'OBJECT' THEN t END AS j FROM texts)
SELECT partition, "offset", json_extract_string(j, '$.customer') AS customer,
       json_extract_string(j, '$.score') AS score, json_extract_string(j, '$.riskDate') AS riskDate
FROM objects
