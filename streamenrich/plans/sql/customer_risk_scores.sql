-- customer and score text of every risk record; null rows for values that are not objects.
WITH texts AS (SELECT try(decode(value)) AS t FROM risk_events),
objects AS (SELECT CASE WHEN json_valid(t) AND json_type(t) = 'OBJECT' THEN t END AS j FROM texts)
SELECT json_extract_string(j, '$.customer') AS customer, json_extract_string(j, '$.score') AS score
FROM objects
