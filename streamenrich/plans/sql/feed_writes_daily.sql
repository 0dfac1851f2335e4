-- Landed change records per UTC day, kind of write and set name or key prefix.
WITH records AS (SELECT DISTINCT topic, partition, "offset", timestamp, value FROM change_feed),
objects AS (
  SELECT partition, "offset", timestamp, t FROM (SELECT *, try(decode(value)) AS t FROM records)
  WHERE json_valid(t) AND json_type(t) = 'OBJECT'),
landed AS (
  SELECT partition, "offset", timestamp,
         CASE WHEN regexp_full_match(json_extract_string(t, '$.key'), '([A-Za-z0-9+/]{4})*([A-Za-z0-9+/]{2}==|[A-Za-z0-9+/]{3}=)?')
              THEN try(decode(from_base64(json_extract_string(t, '$.key')))) END AS set_key,
         json_extract_string(t, '$.existType') AS exist_type,
         json_extract_string(t, '$.value') AS value_text,
         json_extract_string(t, '$.expiredType') AS expired_type,
         json_extract_string(t, '$.expiredValue') AS expired_value,
         CASE WHEN json_type(t, '$.ch') = 'BOOLEAN' THEN CAST(json_extract(t, '$.ch') AS BOOLEAN) END AS ch,
         CASE WHEN json_type(t, '$.incr') = 'BOOLEAN' THEN CAST(json_extract(t, '$.incr') AS BOOLEAN) END AS incr,
         CASE WHEN json_type(t, '$.zSetEntries') = 'ARRAY'
              THEN CAST(json_array_length(t, '$.zSetEntries') AS INTEGER) END AS n_entries
  FROM objects),
kinds AS (
  SELECT *, CASE WHEN n_entries IS NOT NULL THEN 'sorted_set'
                 WHEN expired_type IS NOT NULL THEN 'expiration' ELSE 'string' END AS kind
  FROM landed)
SELECT CAST(timezone('UTC', timestamp) AS DATE) AS write_date, kind,
       coalesce(CASE WHEN kind = 'sorted_set' THEN set_key ELSE split_part(set_key, ':', 1) END,
                'unknown') AS set_key,
       count(*) AS records, CAST(coalesce(sum(n_entries), 0) AS BIGINT) AS entries
FROM kinds GROUP BY 1, 2, 3
