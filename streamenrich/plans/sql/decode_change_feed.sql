-- One row per entry of every change record's zSetEntries array.
WITH entry_texts AS (SELECT partition, "offset", timestamp, try(decode(value)) AS t FROM change_feed),
entry_envelopes AS (
  SELECT partition, "offset", timestamp, json_extract_string(t, '$.key') AS k,
         json_extract(t, '$.zSetEntries[*]') AS arr
  FROM entry_texts WHERE json_valid(t) AND json_type(t) = 'OBJECT'
                     AND json_type(t, '$.zSetEntries') = 'ARRAY'),
raw_entries AS (
  SELECT partition, "offset", timestamp, k, unnest(arr) AS e, generate_subscripts(arr, 1) - 1 AS pos
  FROM entry_envelopes),
entries AS (
  SELECT partition, "offset", timestamp, pos,
         CASE WHEN regexp_full_match(k, '([A-Za-z0-9+/]{4})*([A-Za-z0-9+/]{2}==|[A-Za-z0-9+/]{3}=)?') THEN try(decode(from_base64(k))) END AS set_key,
         CASE WHEN regexp_full_match(json_extract_string(e, '$.element'), '([A-Za-z0-9+/]{4})*([A-Za-z0-9+/]{2}==|[A-Za-z0-9+/]{3}=)?')
              THEN try(decode(from_base64(json_extract_string(e, '$.element')))) END AS member,
         CASE WHEN regexp_full_match(json_extract_string(e, '$.score'), '\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*')
              THEN try_cast(trim(json_extract_string(e, '$.score')) AS DOUBLE) END AS score
  FROM raw_entries),
snapshot AS (
  SELECT set_key, member, arg_max_null(score, (timestamp, partition, "offset", pos)) AS score
  FROM entries WHERE set_key IS NOT NULL AND member IS NOT NULL GROUP BY set_key, member)
SELECT partition, "offset", timestamp, set_key, CAST(pos AS INTEGER) AS pos, member, score
FROM entries
