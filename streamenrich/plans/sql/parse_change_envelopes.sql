-- The eight declared envelope fields of every change record, numbers kept as their digits.
WITH texts AS (SELECT partition, "offset", try(decode(value)) AS t FROM change_feed),
envelopes AS (SELECT partition, "offset",
                     CASE WHEN json_valid(t) AND json_type(t) = 'OBJECT' THEN t END AS j FROM texts)
SELECT partition, "offset",
       json_extract_string(j, '$.key') AS key, json_extract_string(j, '$.value') AS value,
       json_extract_string(j, '$.expiredType') AS expiredType,
       json_extract_string(j, '$.expiredValue') AS expiredValue,
       json_extract_string(j, '$.existType') AS existType,
       json_extract_string(j, '$.ch') AS ch,
       CASE WHEN json_type(j, '$.incr') = 'BOOLEAN' THEN CAST(json_extract(j, '$.incr') AS BOOLEAN) END
         AS incr,
       CASE WHEN json_type(j, '$.zSetEntries') = 'ARRAY'
            THEN json_transform(json_extract(j, '$.zSetEntries'),
                                '[{"element": "VARCHAR", "score": "VARCHAR"}]') END AS zSetEntries
FROM envelopes
