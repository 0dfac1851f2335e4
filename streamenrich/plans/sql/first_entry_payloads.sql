-- The envelope key and the first entry's base64 member decoded, per change record.
WITH texts AS (SELECT partition, "offset", try(decode(value)) AS t FROM change_feed),
envelopes AS (SELECT partition, "offset",
                     CASE WHEN json_valid(t) AND json_type(t) = 'OBJECT' THEN t END AS j FROM texts)
SELECT partition, "offset", json_extract_string(j, '$.key') AS key,
       CASE WHEN json_type(j, '$.zSetEntries') = 'ARRAY'
             AND regexp_full_match(json_extract_string(j, '$.zSetEntries[0].element'), '([A-Za-z0-9+/]{4})*([A-Za-z0-9+/]{2}==|[A-Za-z0-9+/]{3}=)?')
            THEN try(decode(from_base64(json_extract_string(j, '$.zSetEntries[0].element')))) END AS payload
FROM envelopes
